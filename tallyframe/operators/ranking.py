"""Ranking without a global sort of the ranked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small


def rank_desc(df: DataFrame, value: str, out: str = "rank", distinct_bound: int | None = None) -> DataFrame:
    """Add ``out``: the ``rank()`` of ``value`` in descending order, NULLs last.

    Ties share a rank and the next rank skips, as ``rank()`` does: a row's
    rank is 1 + the number of rows with a greater value (NULL ranks after all
    values). A window ordered over all rows would move every row into one
    task; here rows are counted per distinct value (partial aggregation), only
    that table of distinct values is ordered, and the ranks are joined back on
    the value. ``distinct_bound`` is a proven bound on the number of distinct
    values; within it the ranks are broadcast, otherwise the join is a
    shuffle join that adaptive execution can still turn into a broadcast or
    split on a value shared by many rows.
    """
    counts = df.groupBy(F.col(value).alias("_rank_value")).agg(F.count(F.lit(1)).alias("_rank_rows"))
    ahead = F.sum("_rank_rows").over(Window.orderBy(F.desc_nulls_last("_rank_value"))
                                     .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("_rank_value", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias(out))
    if distinct_bound is not None:
        ranks = broadcast_if_small(ranks, rows=distinct_bound)
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value")), "left").drop("_rank_value")
