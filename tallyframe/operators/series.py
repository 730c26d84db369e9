"""Period series: aggregate per period, fill empty periods, compare with the previous."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import GRAINS, period_start, relative_change
from tallyframe.sources import store

_STEP = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months"}


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialise a small aggregated series once (see :func:`store.materialize`).

    Filling gaps needs the series twice (for its span and for its values);
    materialising it means the fact rows below it are read and shuffled a
    single time.
    """
    return store.materialize(df)


def period_calendar(agg: DataFrame, period: str, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every period start from the first to the last period present in ``agg``.

    With ``keys`` the span is global but the calendar is repeated for each
    key value present, giving the full key x period grid. ``agg`` is already
    aggregated per period, so it is small; the grid is generated with
    ``sequence`` rather than by joining every key to every period.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    step = F.expr(f"INTERVAL {_STEP[grain]}")
    if not keys:
        span = agg.agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
        return span.select(F.explode(F.sequence("_lo", "_hi", step)).alias(period))
    whole = Window.partitionBy()
    per_key = (agg.select(*keys, period)
                  .withColumn("_lo", F.min(period).over(whole))
                  .withColumn("_hi", F.max(period).over(whole))
                  .select(*keys, "_lo", "_hi").dropDuplicates(list(keys)))
    return per_key.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(period))


def zero_filled(agg: DataFrame, period: str, grain: str, zeros: dict[str, Column],
                keys: Sequence[str] = ()) -> DataFrame:
    """Left-join ``agg`` onto its calendar; missing measures become ``zeros``."""
    agg = materialize_small(agg)
    cal = period_calendar(agg, period, grain, keys)
    join_on = [*keys, period]
    if keys:
        cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
        cond.append(F.col(f"c.{period}") == F.col(f"a.{period}"))
        out = cal.alias("c").join(agg.alias("a"), cond, "left")
        cols = [F.col(f"c.{k}").alias(k) for k in join_on]
        others = [c for c in agg.columns if c not in join_on]
        out = out.select(*cols, *[F.col(f"a.{c}").alias(c) for c in others])
    else:
        out = cal.join(agg, on=period, how="left")
    for name, zero in zeros.items():
        out = out.withColumn(name, F.coalesce(F.col(name), zero))
    return out


def with_previous_change(df: DataFrame, period: str, measures: Sequence[str],
                         keys: Sequence[str] = (), suffix: str = "_change") -> DataFrame:
    """Add ``<measure>_change`` = relative change from the previous period.

    The window runs over an aggregated series (one row per key and period),
    never over fact rows.
    """
    w = Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)
    for m in measures:
        df = df.withColumn(f"{m}{suffix}", relative_change(F.col(m), F.lag(m).over(w)))
    return df


def _period_sequence(grain: Column, lo: Column, hi: Column) -> Column:
    """Array of period starts from ``lo`` to ``hi`` stepping by ``grain``."""
    n = (F.when(grain == "day", F.datediff(hi, lo))
          .when(grain == "week", F.floor(F.datediff(hi, lo) / 7).cast("int"))
          .when(grain == "month", F.months_between(hi, lo).cast("int"))
          .otherwise(F.floor(F.months_between(hi, lo) / 3).cast("int")))
    return F.transform(F.sequence(F.lit(0), n), lambda k: (
        F.when(grain == "day", F.date_add(lo, k))
         .when(grain == "week", F.date_add(lo, k * 7))
         .when(grain == "month", F.add_months(lo, k))
         .otherwise(F.add_months(lo, k * 3))))


def rolled_up(daily: DataFrame, day: str, grains: Sequence[str], sums: dict[str, str],
              zeros: dict[str, Column]) -> DataFrame:
    """Additive daily measures summed per ``(grain, period)`` for several grains.

    ``daily`` has one row per day (already aggregated), so expanding each
    row once per grain is cheap; one grouped aggregation then serves all
    grains. Each grain's span, from its first to its last period, is filled
    with generated periods; empty ones get ``zeros``. ``sums`` maps each
    measure to the type of its sum.
    """
    for g in grains:
        if g not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {g!r}")
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period"))
                                  for g in grains]))
    long = daily.select(periods.alias("_p"), *sums).select("_p.grain", "_p.period", *sums)
    agg = materialize_small(long.groupBy("grain", "period").agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()]))
    span = agg.groupBy("grain").agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    cal = span.select("grain", F.explode(_period_sequence(F.col("grain"), F.col("_lo"), F.col("_hi"))).alias("period"))
    out = cal.join(agg, ["grain", "period"], "left")
    for name, zero in zeros.items():
        out = out.withColumn(name, F.coalesce(F.col(name), zero))
    return out
