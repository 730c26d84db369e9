"""Cleaning: rule-based validation with reasons, de-duplication, imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.quantiles import exact_quantiles, same_keys

REASON = "reason"


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose *bad-row* condition holds, else NULL.

    A condition that evaluates to NULL does not mark the row bad.
    """
    expr = None
    for name, bad in rules:
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add a ``reason`` column: the first failed rule, NULL for a good row."""
    return df.withColumn(REASON, first_failed_rule(rules))


def dedupe_tagged(tagged: DataFrame, key: str) -> DataFrame:
    """Drop rows repeated in full; among good rows keep one row per ``key``.

    ``tagged`` carries a ``reason`` column (NULL for a good row). Should two
    different good rows share a key, the first in the order of all columns
    (NULLs first) is kept, so reruns give the same table. Bad rows are all
    kept, each distinct row once.

    Plan: one grouped aggregation. Good rows group on ``key`` alone and keep
    the smallest row; bad rows group on their whole content, which removes
    exact repeats. Partial results are combined before the shuffle, so a key
    that holds a large share of all rows sends one row per map task rather
    than every copy, and distinct bad rows spread over tasks by content
    rather than by key. No window sorts a whole key's rows in one task.
    """
    others = [c for c in tagged.columns if c not in (key, REASON)]
    row = F.struct(*[F.col(c) for c in others], F.col(REASON))
    group = F.when(F.col(REASON).isNotNull(), row)
    picked = tagged.groupBy(F.col(key), group.alias("_group")).agg(F.min(row).alias("_row"))
    fields = {c: F.col("_row").getField(c) for c in [*others, REASON]}
    return picked.select(*[F.col(key) if c == key else fields[c].alias(c) for c in tagged.columns])


def normalize_text(c) -> Column:
    """Trim, collapse inner white space to one space (case kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def median_fill(df: DataFrame, value: str, levels: Sequence[Sequence[str]],
                out: str, scale: int | None, cast: str) -> DataFrame:
    """Fill NULL ``value`` with the median of the first grouping that has one.

    ``levels`` lists groupings from the most to the least specific, e.g.
    ``[["event_id", "currency_code"], ["currency_code"]]``; an empty grouping
    stands for the whole table. A row whose key of a level has a NULL takes no
    median from that level. Medians are exact and interpolated between the two
    middle values. Adds ``out`` and ``was_filled``.

    Only rows with a NULL are joined, on the columns of all levels together
    and never on a coarse key alone; the others pass straight through.
    Medians are taken only for groups in which a value is missing. ``df`` is
    read several times: materialise it first if it is costly.
    """
    given, missing = df.where(F.col(value).isNotNull()), df.where(F.col(value).isNull())
    fine = list(dict.fromkeys(k for keys in levels for k in keys))
    lookup = missing.select(*fine).distinct() if fine else df.sparkSession.range(1)
    for i, keys in enumerate(levels):
        if not keys:
            whole = exact_quantiles(given, value, [], [0.5]).select(F.col("quantiles")[0])
            lookup = lookup.withColumn(f"_m{i}", whole.scalar())
            continue
        of_groups = given.join(lookup.select(*keys).distinct(), list(keys), "left_semi")
        medians = exact_quantiles(of_groups, value, keys, [0.5]).select(*keys, F.col("quantiles")[0].alias(f"_m{i}"))
        known = [F.col(f"l.{k}") == F.col(f"m.{k}") for k in keys]
        lookup = lookup.alias("l").join(medians.alias("m"), known, "left").select("l.*", f"_m{i}")
    imputed = F.coalesce(*[F.col(f"_m{i}") for i in range(len(levels))])
    if scale is not None:
        imputed = F.round(imputed.cast("decimal(38,6)"), scale)
    filled = (missing.alias("d").join(lookup.alias("k"), same_keys("d", "k", fine), "left")
              .select("d.*", imputed.cast(cast).alias(out)))
    return (given.withColumns({out: F.col(value).cast(cast), "was_filled": F.lit(False)})
            .unionByName(filled.withColumn("was_filled", F.col(out).isNotNull())))


FILL_STATISTICS = {"mean": F.avg, "median": F.median, "mode": F.mode}


def handle_missing(df: DataFrame, rules: Mapping[str, object], by: Sequence[str] = ()) -> DataFrame:
    """Treat NULLs column by column.

    Each rule is ``"drop"`` (remove rows where the column is NULL),
    ``("constant", value)``, or ``"mean"``, ``"median"`` or ``"mode"`` of the
    column's non-NULL values, within the groups of ``by`` when given (a NULL
    group key is a group). Drops apply first and the statistics are taken
    over the rows that remain. All statistics come from one aggregation; with
    ``by`` it is joined back on the group keys, without it the single row of
    statistics is fetched once and applied as literals. The mode breaks ties
    by the smaller value.
    """
    drops = [c for c, r in rules.items() if r == "drop"]
    out = df.na.drop(subset=drops) if drops else df
    stats = {c: r for c, r in rules.items() if isinstance(r, str) and r in FILL_STATISTICS}
    unknown = [c for c, r in rules.items()
               if not (r == "drop" or c in stats or (isinstance(r, tuple) and len(r) == 2 and r[0] == "constant"))]
    if unknown:
        raise ValueError(f"unknown missing-value rules for {unknown}")
    fills = {}
    if stats:
        def stat(c, r):
            return (F.mode(c, deterministic=True) if r == "mode" else FILL_STATISTICS[r](c)).alias(f"_fill_{c}")
        aggs = [stat(c, r) for c, r in stats.items()]
        if by:
            table = out.groupBy(*by).agg(*aggs)
            a, b = out.alias("_a"), table.alias("_b")
            cond = [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in by]
            out = a.join(b, cond, "left").select("_a.*", *[F.col(f"_b._fill_{c}") for c in stats])
            fills = {c: F.col(f"_fill_{c}") for c in stats}
        else:
            row = out.agg(*aggs).first()
            fills = {c: F.lit(row[f"_fill_{c}"]) for c in stats}
    for c, r in rules.items():
        if isinstance(r, tuple):
            fills[c] = F.lit(r[1])
    kinds = dict(out.dtypes)
    out = out.withColumns({c: F.coalesce(F.col(c), v.cast(kinds[c])) for c, v in fills.items()})
    return out.drop(*[f"_fill_{c}" for c in stats if f"_fill_{c}" in out.columns])
