"""Rank-sum test of two samples of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.stats import t_two_sided_p
from tallyframe.operators.quantiles import same_keys
from tallyframe.sources.store import materialize

RANK_COLUMNS = ["n_a", "n_b", "u", "superiority", "z", "p_value", "significant"]


def rank_sum_test(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney test of ``value`` between ``group == a`` and ``group == b``, per group of ``by``.

    ``u`` is the number of pairs in which the value of a is larger, equal ones
    counting half; ``superiority`` its share of all pairs; ``z`` compares it
    with what equal distributions would give, allowing for ties. All are NULL
    if a side is empty; ``z`` and what follows from it also if all values are
    equal. NULL values are left out, and groups without a value.

    Ranks need an order of all values. Equal values are counted first and the
    counts spread over tasks by range of value; each task orders its range
    only, and adds how many values lie below it.
    """
    by, x = list(by), F.col(value).cast("double")
    counts = materialize(
        df.where(F.col(group).isin(a, b) & x.isNotNull()).groupBy(*by, x.alias("_x"))
        .agg(F.count_if(F.col(group) == a).alias("_a"), F.count_if(F.col(group) == b).alias("_b"))
        .repartitionByRange(*by, "_x").withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(*by, "_range").agg(F.sum("_b").alias("_n"))       # a row for each task and group
              .withColumn("_below", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    keys = [*by, "_range"]
    smaller = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    placed = (counts.alias("c").join(F.broadcast(ranges).alias("r"), same_keys("c", "r", keys)).select("c.*", "_below")
              .withColumn("_below", F.col("_below") + F.coalesce(F.sum("_b").over(smaller), F.lit(0))))
    equal = (F.col("_a") + F.col("_b")).cast("double")
    sums = placed.groupBy(*by).agg(
        F.sum("_a").alias("n_a"), F.sum("_b").alias("n_b"),
        F.sum(F.col("_a").cast("double") * (F.col("_below") + F.col("_b") / 2)).alias("_u"),
        F.sum(equal * equal * equal - equal).alias("_ties"))
    pairs, n = F.col("n_a").cast("double") * F.col("n_b"), (F.col("n_a") + F.col("n_b")).cast("double")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.try_divide(F.col("_ties"), n * (n - 1))))
    z = F.when((pairs > 0) & (spread > 0), (F.col("_u") - pairs / 2) / spread)
    # Student's t with this many degrees of freedom is the normal distribution to seven places
    return (sums.withColumn("u", F.when(pairs > 0, F.col("_u"))).withColumn("superiority", F.try_divide("u", pairs))
            .withColumn("z", z).withColumn("p_value", t_two_sided_p("z", F.lit(1e7)))
            .withColumn("significant", F.col("p_value") < alpha).select(*by, *RANK_COLUMNS))
