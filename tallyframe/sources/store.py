"""Writing result tables.

``commit_table`` publishes a whole table atomically: the rows go to a fresh
version folder, and only after Spark's job commit has finished is the version
named in the table's log. Readers take the newest version named there, so a job
stopped part-way leaves no visible trace and a rerun simply commits a new
version. Nothing is deleted; pruning old versions is left to the table's owner.

``publish_partitions`` writes a partitioned table with dynamic partition
overwrite: a refresh replaces exactly the partitions present in the new data
and leaves all others as they were.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import output_root

_LOG = "_commits"


def new_run_id() -> str:
    """A fresh, sortable id for a run's own folder or a table's version."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def commit_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path``; return the version."""
    version = new_run_id()
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{path}/v_{version}")
    entry = df.sparkSession.createDataFrame([(version,)], "version string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{_LOG}")
    return version


def read_committed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the table at ``path`` as last committed."""
    try:
        version = spark.read.schema("version string").parquet(f"{path}/{_LOG}").agg(F.max("version")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        version = None
    if version is None:
        raise FileNotFoundError(f"no committed version of {path}")
    return read_version(spark, path, version, schema)


def read_version(spark: SparkSession, path: str, version: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one committed version of the table at ``path``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v_{version}")


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and read it from there.

    Use it for an intermediate result that several later steps read: the
    work below it then runs a single time and the lineage is cut, so a lost
    executor does not send Spark back to the source. A session without a
    checkpoint folder gets one below the folder that jobs write to.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{output_root(df.sparkSession)}/checkpoints")
    if partitions is not None:
        df = df.coalesce(partitions)
    return df.checkpoint(eager=True)


def write_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder as a table, and read it from there with its true size.

    For loops in which each step joins what the last one made. A checkpointed
    result keeps the size that Spark estimated for it; joins multiply the
    estimates, so the digits of that number double with every step until they
    fill the driver's memory.
    """
    context = df.sparkSession.sparkContext
    root = context.getCheckpointDir() or f"{output_root(df.sparkSession)}/checkpoints"
    path = f"{root.rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only its partitions."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
