"""Daily sales totals kept current while the order feed arrives.

Each micro-batch is stored first: good orders by day, bad rows set aside with
the reason. Then the days that the batch touches are counted anew from all
their stored orders, so an order that is delivered again in a later batch counts
once, a late one counts on its own day, and a buyer of several batches is one
buyer. Other days are neither read nor written.

A batch writes whole partitions that belong to it or to the days it touches. If
the stream stops part-way, Spark hands out the same batch again after the
restart, and the same partitions are written over: nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.ticketing.queries import tagged_orders
from tallyframe.sources import store
from tallyframe.sources.tables import SCHEMAS

TOTALS = ("currency_code string, orders bigint, active_users bigint, tickets bigint, revenue decimal(28,2), day date")
_STORED = ("order_id bigint, user_id string, currency_code string, tickets_count int, revenue decimal(18,2), "
           "reason string, status string, day date, batch bigint")


def read_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers, tickets and revenue per day and currency, as of the last finished batch."""
    return spark.read.schema(TOTALS).parquet(f"{folder}/totals").select(
        "day", "currency_code", "orders", "active_users", "tickets", "revenue")


def read_stored_orders(spark: SparkSession, folder: str, status: str) -> DataFrame:
    """Stored rows as they were delivered: ``clean`` ones, or those in ``quarantine`` with their reason."""
    return spark.read.schema(_STORED).parquet(f"{folder}/orders").where(F.col("status") == status)


def update_totals(batch: DataFrame, number: int, folder: str) -> None:
    """Store one batch of the feed and renew the totals of the days it touches."""
    spark = batch.sparkSession
    rows = tagged_orders(batch).select(
        "order_id", "user_id", "currency_code", "tickets_count", "revenue", "reason",
        F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("status"),
        F.col("created_dt_msk").alias("day"), F.lit(number).cast("bigint").alias("batch"))
    # files by day, a busy day's rows in several
    store.publish_partitions(rows.hint("rebalance", "status", "day"), f"{folder}/orders", ["status", "day", "batch"])
    stored = read_stored_orders(spark, folder, "clean")
    days = [r.day for r in stored.where(F.col("batch") == number).select("day").distinct().collect()]
    if not days:
        return
    orders = stored.where(F.col("day").isin(days)).select(
        "day", "currency_code", "order_id", "user_id", "tickets_count", "revenue").dropDuplicates()
    buyers = orders.groupBy("day", "currency_code", "user_id").agg(
        F.count("*").alias("orders"), F.sum("tickets_count").alias("tickets"), F.sum("revenue").alias("revenue"))
    totals = buyers.groupBy("day", "currency_code").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("active_users"),
        F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    store.publish_partitions(totals.coalesce(1), f"{folder}/totals", ["day"])


def start_sales_totals(spark: SparkSession, landing: str, folder: str, available_now: bool = True,
                       max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start keeping the totals in ``folder`` current with the order files that land in ``landing``.

    With ``available_now`` the query takes every file present and stops;
    otherwise it keeps looking for new ones. Starting it again on the same
    folder goes on where it stopped.
    """
    store.publish_partitions(spark.createDataFrame([], TOTALS), f"{folder}/totals", ["day"])   # so that readers find a table
    reader = spark.readStream.schema(SCHEMAS["ticket_purchases"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(lambda batch, number: update_totals(batch, number, folder))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

