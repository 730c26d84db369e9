"""The order table taken in as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.streaming.sales_totals import read_sales_totals, start_sales_totals


def live_sales_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the whole order table as a stream and return the daily totals after its last file."""
    folder = job_dir(spark, "ticket_sales_totals", tables_dir) + f"/run-{store.new_run_id()}"
    # a pattern, since the table may be a single file or a folder of files
    start_sales_totals(spark, f"{tables_dir.rstrip('/')}/{{ticket_purchases.parquet}}", folder).awaitTermination()
    return read_sales_totals(spark, folder)
