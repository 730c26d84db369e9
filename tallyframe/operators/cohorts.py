"""Cohort retention and per-user order intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import week_start


def weekly_retention(df: DataFrame, user: str = "user_id", date: str = "created_dt_msk",
                     offset: str = "elapsed") -> DataFrame:
    """Weekly cohort retention in long form.

    A user's cohort is the Monday-start week of their first row; a user
    returns at ``week_offset`` k when they have a row in the k-th week after
    it. ``offset="elapsed"`` counts calendar weeks (days / 7), which stays
    right across a year boundary; ``offset="iso_week"`` subtracts ISO week
    numbers, as a report confined to one ISO year would.

    Plan: reduce rows to distinct (user, week) with map-side aggregation,
    take the user's first week with a window per user (a user has at most
    one row per week, so no partition is large), count users per cell, then
    find each cohort's size (users whose first week it is) on the small cell
    table.
    """
    weeks = df.select(F.col(user).alias("_u"), week_start(date).alias("week")).dropDuplicates()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("_u")))
    if offset == "elapsed":
        off = (F.datediff("week", "cohort_week") / 7).cast("int")
    elif offset == "iso_week":
        off = F.weekofyear("week") - F.weekofyear("cohort_week")
    else:
        raise ValueError("offset must be 'elapsed' or 'iso_week'")
    cells = weeks.withColumn("week_offset", off)
    users = F.count("_u") if offset == "elapsed" else F.count_distinct("_u")
    cells = cells.groupBy("cohort_week", "week_offset").agg(
        users.alias("users_returned"),
        F.count_if(F.col("week") == F.col("cohort_week")).alias("_first"))
    size = F.sum("_first").over(Window.partitionBy("cohort_week")).cast("bigint")
    return (cells.withColumn("cohort_size", size)
                 .withColumn("retention_rate",
                             F.round(F.col("users_returned").cast("decimal(20,0)") * 100
                                     / F.col("cohort_size").cast("decimal(20,0)"), 2).cast("double"))
                 .select("cohort_week", "week_offset", "users_returned", "cohort_size", "retention_rate")
                 .orderBy("cohort_week", "week_offset"))


def order_intervals(df: DataFrame, user: str, ts: str, by: str) -> DataFrame:
    """Per (user, ``by``): ``orders`` and ``mean_interval_days``.

    The mean gap between consecutive orders telescopes to
    (latest - earliest) / (orders - 1), so it needs no sort: one grouped
    aggregation with map-side partial results. NULL for a single order.
    """
    span = F.timestamp_diff("MICROSECOND", F.min(ts), F.max(ts))
    n = F.count(F.lit(1))
    return (df.groupBy(user, by)
              .agg(n.alias("orders"), span.alias("_span"))
              .withColumn("mean_interval_days",
                          F.when(F.col("orders") > 1,
                                 F.col("_span").cast("double") / 1e6 / (F.col("orders") - 1) / 86400.0))
              .drop("_span"))
