"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyframe.session import DEFAULT_CONF, OUTPUT_DIR_CONF
from tallyframe.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("tallyframe-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
                      .config("spark.ui.showConsoleProgress", "false")
                      .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.conf.set(OUTPUT_DIR_CONF, run_dir)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(run_dir, "checkpoints"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get


@pytest.fixture
def tables(spark, tmp_path):
    """Write small made-up source tables into a fresh folder; returns (write, folder)."""
    folder = str(tmp_path / "tables")

    def write(name: str, rows: list[tuple]) -> str:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
        return folder

    return write, folder
