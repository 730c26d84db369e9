"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources import store


def same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` of two aliased tables; NULL equals NULL, and no keys join all rows."""
    return reduce(Column.__and__, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys), F.lit(True))


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """Per group of ``by``, an array ``quantiles`` of ``value`` at each of ``shares``.

    A quantile between two values is interpolated, as by Spark's
    ``percentile``. NULL values are left out, and groups without a value. A
    NULL key is a group.

    ``percentile`` keeps every distinct value of a group in one task. Here
    equal values are counted first and the counts spread over tasks by range
    of value. The totals of the ranges tell which of them hold the wanted
    ranks, and only those are ordered. No task holds more than one range,
    even if all rows belong to one group.
    """
    by = list(by)
    x = F.col(value).cast("double")
    counts = store.materialize(
        df.select(*by, x.alias("_x")).where("_x is not null").groupBy(*by, "_x").agg(F.count("*").alias("_c"))
        .repartitionByRange(*by, "_x").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(*by, "_range").agg(F.sum("_c").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("_total", F.sum("_n").over(group)))
    places = [(F.col("_total") - 1) * F.lit(float(share)) for share in shares]
    wanted = reduce(Column.__or__, ((F.col("_before") <= F.ceil(p)) & (F.col("_before") + F.col("_n") > F.floor(p))
                                    for p in places))
    keys = [*by, "_range"]
    values = (counts.alias("c").join(ranges.where(wanted).alias("r"), same_keys("c", "r", keys))
              .select("c.*", "_before", "_total"))
    in_range = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_upto", F.col("_before") + F.sum("_c").over(in_range))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_x")))

    ends = [F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high"), F.max(p - F.floor(p)).alias("part"))
            for p in places]
    return values.groupBy(*by).agg(F.array(*ends).alias("_ends")).select(*by, F.transform(
        "_ends", lambda e: F.when(e.low == e.high, e.low).otherwise((1 - e.part) * e.low + e.part * e.high)).alias("quantiles"))
