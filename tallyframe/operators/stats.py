"""Statistics as Spark aggregations: Welch's t-test, distribution summaries,
histograms, Pearson correlation matrices and eta squared.

Samples are never collected: each statistic is built from counts, sums and
central moments computed with partial aggregation, and only the summary rows
are evaluated further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.stats import t_two_sided_p
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.quantiles import exact_quantiles, same_keys

WELCH_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value", "significant"]


def welch_figures(samples: DataFrame, alpha: float = 0.05, alternative: str = "two-sided") -> DataFrame:
    """Add ``t``, ``dof``, ``p_value`` and ``significant`` to rows that describe two samples each.

    A row holds ``n_a``, ``mean_a``, ``var_a`` (sample variance) and the same
    of b. With ``v = var / n``: ``t = (mean_a - mean_b) / sqrt(v_a + v_b)`` and
    ``dof = (v_a + v_b)^2 / (v_a^2/(n_a-1) + v_b^2/(n_b-1))``. The p-value is
    the chance of a t as far from 0 (``two-sided``), at least as large
    (``greater``) or at most as large (``less``). All four are NULL when a
    side has fewer than two values or both variances are 0.
    """
    if alternative not in ("two-sided", "greater", "less"):
        raise ValueError(f"unknown alternative {alternative!r}")
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    out = samples.withColumns({
        "t": F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb)),
        "dof": F.when(ok, F.pow(va + vb, 2) / (F.pow(va, 2) / (F.col("n_a") - 1) + F.pow(vb, 2) / (F.col("n_b") - 1)))})
    p = t_two_sided_p("t", "dof")
    if alternative != "two-sided":
        expected = F.col("t") >= 0 if alternative == "greater" else F.col("t") <= 0
        p = F.when(expected, p / 2).otherwise(1 - p / 2)
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") < F.lit(alpha))


def welch_t_test(df: DataFrame, value: str, group: str, a, b, alpha: float = 0.05,
                 alternative: str = "two-sided", by: Sequence[str] = ()) -> DataFrame:
    """Welch's two-sample t-test of ``value`` between ``group == a`` and ``group == b``.

    One row, or with ``by`` one for each of its groups that has a value on
    either side. See :func:`welch_figures` for the figures. One aggregation
    pass; NULL values are dropped.
    """
    x = F.col(value).cast("double")
    xa, xb = F.when(F.col(group) == F.lit(a), x), F.when(F.col(group) == F.lit(b), x)
    samples = df.where(F.col(group).isin(a, b) & x.isNotNull()).groupBy(*by).agg(
        F.count(xa).alias("n_a"), F.count(xb).alias("n_b"), F.avg(xa).alias("mean_a"), F.avg(xb).alias("mean_b"),
        F.var_samp(xa).alias("var_a"), F.var_samp(xb).alias("var_b"))
    return welch_figures(samples, alpha, alternative).select(*by, *WELCH_COLUMNS)


def distribution_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per ``by``: n, mean, sample deviation, quartiles, skewness, excess
    kurtosis and the Jarque-Bera statistic with its chi-square(2) p-value.

    Skewness ``S = m3 / m2^1.5`` and kurtosis ``K = m4 / m2^2 - 3`` use
    population moments; ``jb = n/6 (S^2 + K^2/4)`` and ``p = exp(-jb/2)``.
    Moments are NULL for fewer than two values or zero variance. Quartiles
    are exact and interpolated. ``df`` is read twice.
    """
    x = F.col(value).cast("double")
    quartiles = exact_quantiles(df, value, [by], [0.25, 0.5, 0.75])
    s = (df.where(x.isNotNull()).groupBy(by)
           .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                F.var_pop(x).alias("_m2"),
                F.skewness(x).alias("_s"), F.kurtosis(x).alias("_k")))
    s = s.alias("s").join(quartiles.alias("q"), same_keys("s", "q", [by]), "left").select("s.*", "quantiles")
    ok = (F.col("n") >= 2) & (F.col("_m2") > 0)
    s = (s.withColumn("q1", F.col("quantiles")[0]).withColumn("median", F.col("quantiles")[1])
          .withColumn("q3", F.col("quantiles")[2])
          .withColumn("skewness", F.when(ok, F.col("_s")))
          .withColumn("kurtosis", F.when(ok, F.col("_k")))
          .withColumn("jb", F.col("n") / 6.0 * (F.pow("skewness", 2) + F.pow("kurtosis", 2) / 4.0))
          .withColumn("p_value", F.exp(-F.col("jb") / 2.0)))
    return s.select(by, "n", "mean", "stddev", "q1", "median", "q3", "skewness", "kurtosis", "jb", "p_value")


def equal_width_histogram(df: DataFrame, value: str, bins: int, count_name: str = "orders",
                          by: Sequence[str] = (), bounds_source: DataFrame | None = None) -> DataFrame:
    """Counts and shares of ``value`` in ``bins`` equal-width bins over [min, max].

    Bin b covers [lo + (b-1)w, lo + bw); the maximum lands in the last bin and
    everything in bin 1 when min = max. All bins are returned, empty ones
    with 0; the count column is named ``count_name``. Without ``by`` the
    bounds are one aggregated row fetched first and the share's denominator
    is the total of the bin counts. ``bounds_source``, when given, is a
    cheaper DataFrame whose ``value`` has the same minimum and maximum as in
    ``df`` (for instance the rows before exact repeats are removed, which
    saves that pass a shuffle); the bounds are read from it. With ``by`` each group gets
    its own bounds from a grouped aggregation that is joined back on the
    group keys (broadcast only when the number of groups is small). The bin
    counts are a grouped aggregation over (group, bin) joined to the
    generated bin rows.
    """
    x = F.col(value).cast("double")
    vals = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    if by:
        return _grouped_histogram(vals, list(by), bins, count_name)
    src = vals if bounds_source is None else bounds_source.select(x.alias("_x"))
    lo, hi = src.agg(F.min("_x"), F.max("_x")).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", *[F.lit(None).cast("double").alias(c) for c in ("bin_start", "bin_end")],
                           F.lit(0).cast("bigint").alias(count_name), F.lit(None).cast("double").alias("share"))
    width = (hi - lo) / bins
    b = F.lit(1) if hi == lo else F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                          F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    c = F.coalesce("_c", F.lit(0)).cast("bigint")
    # ``bins`` rows only: the window over all of them is a small local sum
    total = F.sum(c).over(Window.partitionBy())
    return (grid.join(F.broadcast(counts), "bin", "left")
                .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
                        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
                        c.alias(count_name), F.try_divide(c.cast("double"), total.cast("double")).alias("share"))
                .orderBy("bin"))


def _grouped_histogram(vals: DataFrame, by: list[str], bins: int, count_name: str) -> DataFrame:
    bounds = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count("_x").alias("_n"))
    bounds = broadcast_if_small(bounds)
    a, b = vals.alias("_v"), bounds.alias("_b")
    same = [F.col(f"_v.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in by]
    j = a.join(b, same).select(*[F.col(f"_v.{k}").alias(k) for k in by], "_x", "_lo", "_hi")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / w).cast("int") + 1, F.lit(bins)))
    counts = j.groupBy(*by, binned.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    grid = bounds.select(*by, "_lo", "_hi", "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    g, c = grid.alias("_g"), counts.alias("_k")
    on = [F.col(f"_g.{k}").eqNullSafe(F.col(f"_k.{k}")) for k in by] + [F.col("_g.bin") == F.col("_k.bin")]
    cnt = F.coalesce(F.col("_k._c"), F.lit(0)).cast("bigint")
    return g.join(c, on, "left").select(
        *[F.col(f"_g.{k}").alias(k) for k in by], F.col("_g.bin").alias("bin"),
        (F.col("_lo") + (F.col("_g.bin") - 1) * w).alias("bin_start"), (F.col("_lo") + F.col("_g.bin") * w).alias("bin_end"),
        cnt.alias(count_name), (cnt / F.col("_n").cast("double")).alias("share"))


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of distinct ``columns``, in long form.

    Each pair uses the rows where both values are non-NULL (``n``). r is
    built from the pair's sample covariance and deviations over those rows,
    and is NULL when n < 2 or either column is constant there. One
    aggregation computes all pairs.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for y in columns[i + 1:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            tag = f"{x}__{y}"
            aggs += [F.count(xv).alias(f"n_{tag}"), F.covar_samp(xv, yv).alias(f"c_{tag}"),
                     F.stddev_samp(xv).alias(f"sx_{tag}"), F.stddev_samp(yv).alias(f"sy_{tag}")]
            pairs.append((x, y, tag))
    s = df.agg(*aggs)
    rows = []
    for x, y, tag in pairs:
        n = F.col(f"n_{tag}")
        raw = F.col(f"c_{tag}") / (F.col(f"sx_{tag}") * F.col(f"sy_{tag}"))
        # clamp rounding overshoot; only a defined r is clamped, since
        # greatest/least would turn a NULL into a bound
        r = F.when((n >= 2) & (F.col(f"sx_{tag}") > 0) & (F.col(f"sy_{tag}") > 0),
                   F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
        for a, b in ((x, y), (y, x)):
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), r.alias("r")))
    return s.select(F.explode(F.array(*rows)).alias("p")).select("p.x", "p.y", "p.n", "p.r")


def eta_squared(df: DataFrame, targets: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Share of each target's variance explained by each categorical factor.

    ``eta^2 = sum_g n_g (mean_g - mean)^2 / sum (x - mean)^2`` over rows with a
    non-NULL target; NULL if the total is 0. A NULL factor value is a group.
    Factors are unpivoted so that one grouped aggregation serves all
    (target, factor) pairs, giving each group's count, mean and sum of
    squared deviations; the total sum of squares is the within-group sums
    plus the between-group sum, so the data is read once.
    """
    cols = [F.col(f).cast("string").alias(f) for f in factors]
    long = df.select(*[F.col(t).cast("double").alias(t) for t in targets], *cols).unpivot(
        list(targets), list(factors), "factor", "level")
    long = long.unpivot(["factor", "level"], list(targets), "target", "value").where(F.col("value").isNotNull())
    groups = long.groupBy("target", "factor", "level").agg(
        F.count("value").alias("_ng"), F.avg("value").alias("_mg"), (F.var_pop("value") * F.count("value")).alias("_m2g"))
    pair = Window.partitionBy("target", "factor")
    groups = (groups.withColumn("n", F.sum("_ng").over(pair))
                    .withColumn("_m", F.sum(F.col("_ng") * F.col("_mg")).over(pair) / F.col("n")))
    between = groups.groupBy("target", "factor", "n").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("_ng") * F.pow(F.col("_mg") - F.col("_m"), 2)).alias("_ssb"),
        F.sum("_m2g").alias("_ssw"))
    sst = F.col("_ssb") + F.col("_ssw")
    eta = F.when(sst > 0, F.least(F.col("_ssb") / sst, F.lit(1.0)))
    return between.select("target", "factor", "n", "groups", eta.alias("eta_squared"))
