"""Bounded samples, and a stop for filters that would repeat costly expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows, chosen by a seeded hash of ``key``.

    Only keys are ordered and sent around; the rows stay where they are. Rows
    without a key are left out.
    """
    keys = (rows.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key, F.lit(seed)), key).limit(most))
    return rows.join(F.broadcast(keys), key, "left_semi")


def computed_once(column: Column) -> Column:
    """The same values, which later filters read instead of computing them again.

    Spark moves a filter toward the scan by writing out every column it uses.
    A costly column then runs once more, within an array function even once for
    each element. It moves no filter past a value that depends on the task, such
    as this condition, which always holds.
    """
    return F.when(F.spark_partition_id() >= 0, column)
