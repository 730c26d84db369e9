"""Data-quality profiling: previews, value domains, key and NULL counts.

Every operator is a single pass over its input with partial (map-side)
aggregation; several columns are profiled together by unpivoting them into
``(column_name, value)`` pairs so that one scan and one shuffle serve all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview_json(df: DataFrame, table_name: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of ``df`` as ``(table_name, row_json)``.

    The JSON object keeps NULL fields as ``null``; dates are ISO and
    wall-clock timestamps keep their microseconds.
    """
    opts = {"ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "dateFormat": "yyyy-MM-dd"}
    return (df.limit(n)
              .select(F.lit(table_name).alias("table_name"),
                      F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("row_json")))


def _as_pairs(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` text pairs."""
    cast = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot(list(keep) if keep else [], list(columns), "column_name", "value")


def value_frequency(df: DataFrame, columns: Sequence[str], count_col: str,
                    out: str = "total_orders") -> DataFrame:
    """Rows with non-NULL ``count_col`` per value of each column, most first.

    NULL is a value of its own; values compare exactly (no trimming or case
    folding). One scan and one shuffle for all columns.
    """
    pairs = _as_pairs(df, columns, keep=[count_col])
    return (pairs.groupBy("column_name", "value")
                 .agg(F.count(count_col).alias(out))
                 .orderBy("column_name", F.desc(out)))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column as ``(column_name, value)``; NULL included."""
    return _as_pairs(df, columns).distinct()


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``total_rows`` and ``filled_<col>`` (non-NULL count) per column."""
    columns = list(columns or df.columns)
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count(c).alias(f"filled_{c}") for c in columns])


def key_counts(df: DataFrame, key: str, count_nulls: bool) -> DataFrame:
    """``total_count`` (all rows, or non-NULL keys) and ``distinct_count``."""
    total = F.count(F.lit(1)) if count_nulls else F.count(key)
    return df.agg(total.alias("total_count"), F.count_distinct(key).alias("distinct_count"))


def date_range(df: DataFrame, col: str) -> DataFrame:
    """One row: ``first_date`` and ``last_date`` of ``col``, NULLs ignored."""
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def numeric_summary(df: DataFrame, value: str, by: str, name: str) -> DataFrame:
    """Mean, min, max, sample deviation and sum of ``value`` per ``by``.

    The mean is the exact decimal sum divided by the count, so it does not
    depend on how rows are partitioned.
    """
    return (df.groupBy(by)
              .agg(F.try_divide(F.sum(value), F.count(value)).cast("double").alias(f"avg_{name}"),
                   F.min(value).alias(f"min_{name}"),
                   F.max(value).alias(f"max_{name}"),
                   F.stddev_samp(F.col(value).cast("double")).alias(f"std_dev_{name}"),
                   F.sum(value).alias(f"total_{name}")))


def null_rows(df: DataFrame, col: str, select: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL, with ``select`` columns (default all)."""
    out = df.where(F.col(col).isNull())
    return out.select(*select) if select else out


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def null_cells(df: DataFrame) -> Column:
    """Aggregate expression: NULL values summed over all columns of ``df``."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        total = total + F.count_if(F.col(c).isNull())
    return total
