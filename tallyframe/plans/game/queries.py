"""Game monetisation: payer shares, purchase statistics, item popularity and
per-race activity.

A *payer* buys in-game currency (``game_players.payer``); a *buyer* has at
least one item purchase with a positive cost. Each share names its
denominator.

Scale notes. Purchases are the large table and two items hold most of them,
so per-item measures are first reduced per (item, user) and the user-level
joins are keyed by user, never by item. Items and races are fixed lookups
and are broadcast after a size check; players grow with the data and are
shuffle-joined when large.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import ratio
from tallyframe.functions.stats import chi_square_tail
from tallyframe.operators import cleaning, profiling, ranking, stats
from tallyframe.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.sources.tables import SCHEMAS, read_table, table_rows

ROWS_IN_TASK = 250_000
PURCHASE_COLUMNS = [f.name for f in SCHEMAS["game_purchases"].fields]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _paid(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "game_purchases").where(F.col("amount") > 0)


# ---------------------------------------------------------------- ingest

def _known_ids(table: DataFrame, key: str, flag: str, rows: int | None) -> DataFrame:
    """Each id of ``table`` once with a true ``flag``, for a left join from purchases.

    Few ids are broadcast. More are joined by a shuffle in which a task holds
    only its part of the ids and lets the purchases pass unsorted, so a player
    or item with very many purchases takes no more memory than others.
    """
    ids = table.select(key).where(F.col(key).isNotNull())
    rows = ids.count() if rows is None else rows
    if rows <= BROADCAST_MAX_ROWS:
        return F.broadcast(ids.distinct().withColumn(flag, F.lit(True)))
    # the ids are dealt out before repeats are removed, as a task that reads packed files may meet many millions;
    # read back without that order, they are shuffled by the join itself, which may then split common ids
    tasks = rows // ROWS_IN_TASK + 1
    distinct = store.materialize(ids.repartition(tasks, key).distinct(), tasks)
    return distinct.withColumn(flag, F.lit(True)).hint("shuffle_hash")


def tagged_purchases(purchases: DataFrame, players: DataFrame, items: DataFrame,
                     player_rows: int | None = None, item_rows: int | None = None) -> DataFrame:
    """Distinct purchase rows with ``reason`` (NULL for good), one good row per transaction.

    A row is bad when its amount is NULL or negative, or its user or item is
    unknown. Zero amounts are valid. ``player_rows`` and ``item_rows`` bound
    the key lookups for the broadcast check (they are counted otherwise).
    """
    checked = (purchases.select(*PURCHASE_COLUMNS)
                        .join(_known_ids(players, "user_id", "_known_user", player_rows), "user_id", "left")
                        .join(_known_ids(items, "item_id", "_known_item", item_rows), "item_id", "left"))
    rules = [("null_amount", F.col("amount").isNull()),
             ("negative_amount", F.col("amount") < 0),
             ("unknown_user", F.col("_known_user").isNull()),
             ("unknown_item", F.col("_known_item").isNull())]
    tagged = cleaning.tag_rows(checked, rules).select(*PURCHASE_COLUMNS, cleaning.REASON)
    # rows that share a transaction_id are copies, so removing repeated rows leaves one of each;
    # they are dealt out first, so that a task holds this many rows however large the table and its files are
    return tagged.repartition(purchases.count() // ROWS_IN_TASK + 1, *PURCHASE_COLUMNS).dropDuplicates()


def purchases_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate purchases and write the clean table and the quarantine in one pass.

    The committed table is partitioned by ``status``: ``clean`` holds the
    good rows (one per transaction_id, all six columns unchanged),
    ``quarantine`` the bad ones with their ``reason``.
    """
    path = job_dir(spark, "game_purchases", tables_dir)
    tagged = tagged_purchases(_t(spark, tables_dir, "game_purchases"), _t(spark, tables_dir, "game_players"),
                              _t(spark, tables_dir, "game_items"), table_rows(spark, tables_dir, "game_players"),
                              table_rows(spark, tables_dir, "game_items"))
    tagged = tagged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    version = store.commit_table(tagged, path, partition_by=["status"])
    return store.read_version(spark, path, version).where(F.col("status") == "clean").select(*PURCHASE_COLUMNS)


# ---------------------------------------------------------------- overview and payers

def tables_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct first-column keys and NULL cells of each game table."""
    out = None
    for name in ("game_players", "game_purchases", "game_items", "game_races"):
        df = _t(spark, tables_dir, name)
        key = df.columns[0]
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(key).alias("key_count"), profiling.null_cells(df).alias("null_cells"))
        out = part if out is None else out.unionByName(part)
    return out


def _payer_counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("players"),
                                 F.count_if(F.col("payer")).alias("payers"))


def payer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, payers and the payer share; a NULL flag is not a payer."""
    out = _payer_counts(_t(spark, tables_dir, "game_players"))
    return out.withColumn("payer_share", ratio("payers", "players"))


def payer_share_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer share per race, with the max-minus-min spread in percentage points.

    Players are counted per race id first; the ten-row race lookup is joined
    to that small table.
    """
    per_race = _payer_counts(_t(spark, tables_dir, "game_players"), "race_id")
    races = broadcast_if_small(_t(spark, tables_dir, "game_races"), rows=table_rows(spark, tables_dir, "game_races"))
    out = (per_race.join(races, "race_id", "left").groupBy("race_name")
                   .agg(F.sum("players").cast("bigint").alias("players"), F.sum("payers").cast("bigint").alias("payers"))
                   .withColumn("payer_share", ratio("payers", "players")))
    whole = Window.partitionBy()
    return out.withColumn("spread_pp", (F.max("payer_share").over(whole) - F.min("payer_share").over(whole)) * 100)


def payer_share_by_dimension(spark: SparkSession, tables_dir: str,
                             dimensions=("class_id", "country_code")) -> DataFrame:
    """Payer share per value of each dimension, with the spread within the dimension."""
    players = _t(spark, tables_dir, "game_players")
    long = players.select("payer", *[F.col(d).cast("string").alias(d) for d in dimensions]).unpivot(
        ["payer"], list(dimensions), "dimension", "value")
    out = _payer_counts(long, "dimension", "value").withColumn("payer_share", ratio("payers", "players"))
    dim = Window.partitionBy("dimension")
    return out.withColumn("spread_pp", (F.max("payer_share").over(dim) - F.min("payer_share").over(dim)) * 100)


# ---------------------------------------------------------------- purchases

def purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, extremes, mean, exact median and sample deviation of cost, zeros included."""
    a = F.col("amount")
    purchases = _t(spark, tables_dir, "game_purchases").where(a.isNotNull())
    figures = purchases.agg(
        F.count(a).alias("purchases"), F.sum(a).alias("total_amount"), F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"), F.avg(a).alias("avg_amount"), F.stddev_samp(a).alias("stddev_amount"))
    median = exact_quantiles(purchases, "amount", [], [0.5]).select(F.col("quantiles")[0]).scalar()
    return figures.select("purchases", "total_amount", "min_amount", "max_amount", "avg_amount",
                          median.alias("median_amount"), "stddev_amount")


def purchase_median_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of cost per item, with the exact purchase count.

    ``percentile_approx`` keeps a bounded quantile sketch per item and merges
    partial sketches, so an item holding most purchases costs no more memory
    than a small one. Each value is an observed amount whose rank is within
    ``1 / accuracy`` of the requested rank.
    """
    a = F.col("amount")
    q = F.percentile_approx(a, [0.25, 0.5, 0.75], accuracy)
    return (_t(spark, tables_dir, "game_purchases").where(a.isNotNull()).groupBy("item_id")
            .agg(F.count(a).alias("purchases"), q.alias("_q"))
            .select("item_id", "purchases", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def zero_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, purchases costing 0 and their share."""
    out = _t(spark, tables_dir, "game_purchases").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("amount") == 0).alias("zero_cost"))
    return out.withColumn("zero_share", ratio("zero_cost", "purchases"))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item (unsold ones with 0): purchases, buyers, their shares and the rank.

    Purchases are reduced per (item, user) first, which spreads the dominant
    items over many users; buyer shares of different items overlap. The rank
    is taken over the distinct purchase counts rather than by sorting all
    items in one task.
    """
    paid = _paid(spark, tables_dir)
    per_pair = paid.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_item = per_pair.groupBy("item_id").agg(F.sum("_n").cast("bigint").alias("purchases"),
                                               F.count("user_id").alias("buyers"))
    all_purchases, all_buyers = per_pair.agg(F.sum("_n"), F.count_distinct("user_id")).first()
    items = _t(spark, tables_dir, "game_items")
    out = items.join(per_item, "item_id", "left").select(
        "item_id", "item_name",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))
    out = out.select("item_id", "item_name", "purchases", ratio(F.col("purchases"), F.lit(all_purchases)).alias("purchase_share"),
                     "buyers", ratio(F.col("buyers"), F.lit(all_buyers)).alias("buyer_share"))
    # k distinct positive purchase counts add up to at least k(k+1)/2 purchases,
    # so with the unsold items' 0 there are at most isqrt(2P) + 1 distinct values
    bound = math.isqrt(2 * table_rows(spark, tables_dir, "game_purchases")) + 1
    return ranking.rank_desc(out, "purchases", "rank", distinct_bound=bound)


def top_item_concentration(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Share of purchases, spend and distinct buyers covered by the top ``k`` items.

    The top items are chosen on the per-item aggregate (ties to the smaller
    id) and only those ``k`` rows reach the driver; their distinct buyers
    are then counted over the purchases of just those ids, since per-item
    buyer shares cannot be added. ``k`` is a small report parameter.
    """
    paid = _paid(spark, tables_dir)
    per_item = paid.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    top = per_item.orderBy(F.desc("_n"), F.asc("item_id")).limit(k).collect()
    items = [r["item_id"] for r in top]
    all_n, all_s, all_u = paid.agg(F.count(F.lit(1)), F.sum("amount"), F.count_distinct("user_id")).first()
    top_u = paid.where(F.col("item_id").isin(items)).agg(F.count_distinct("user_id")).first()[0] if items else 0
    spark = paid.sparkSession
    row = spark.range(1).select(
        F.array(*[F.lit(i).cast("bigint") for i in items]).cast("array<bigint>").alias("items"),
        ratio(F.lit(sum(r["_n"] for r in top)), F.lit(all_n)).alias("purchase_share"),
        F.try_divide(F.lit(sum(r["_s"] for r in top)).cast("double"), F.lit(all_s).cast("double")).alias("spend_share"),
        ratio(F.lit(top_u), F.lit(all_u)).alias("buyer_share"))
    return row


# ---------------------------------------------------------------- segments

def segment_totals(players: DataFrame, paid: DataFrame, segment: str) -> DataFrame:
    """Per value of the player column ``segment``: players, buyers, payer buyers, purchases, spend.

    ``paid`` holds purchases with a positive amount. They are first reduced
    to one row per user (partial aggregation before the shuffle, so a user
    with a large share of all purchases costs one row per task), then joined
    to the players by user id on both sides unique, so the join cannot fan
    out; purchases of unknown users drop out. The sums stay additive, so a
    coarser segment can be rolled up from them.
    """
    per_user = paid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    joined = players.select("user_id", "payer", segment).join(per_user, "user_id", "left")
    buyer = F.col("_n") > 0
    return joined.groupBy(segment).agg(
        F.count(F.lit(1)).alias("players"), F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & F.col("payer")).alias("_payer_buyers"),
        F.sum("_n").alias("_purchases"), F.sum("_s").alias("_spend"))


def activity_measures(totals: DataFrame, label: str) -> DataFrame:
    """Shares and per-buyer measures from :func:`segment_totals`; NULL on a zero divisor."""
    return totals.select(
        label, F.col("players").cast("bigint").alias("players"), F.col("buyers").cast("bigint").alias("buyers"),
        ratio("buyers", "players").alias("buyer_share"),
        ratio("_payer_buyers", "buyers").alias("payer_share_buyers"),
        ratio("_purchases", "buyers").alias("purchases_per_buyer"),
        F.try_divide(F.col("_spend"), F.col("_purchases").cast("double")).alias("avg_purchase"),
        F.try_divide(F.col("_spend"), F.col("buyers").cast("double")).alias("spend_per_buyer"))


def race_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race: players, buyers, buyer share, payers among buyers, purchases and spend per buyer.

    Totals are taken per race id and only then joined to the race names (a
    name shared by two ids merges their totals).
    """
    per_race = segment_totals(_t(spark, tables_dir, "game_players"), _paid(spark, tables_dir), "race_id")
    races = broadcast_if_small(_t(spark, tables_dir, "game_races"), rows=table_rows(spark, tables_dir, "game_races"))
    by_name = per_race.join(races, "race_id", "left").groupBy("race_name").agg(
        *[F.sum(c).alias(c) for c in ("players", "buyers", "_payer_buyers", "_purchases", "_spend")])
    return activity_measures(by_name, "race_name")


def class_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of :func:`race_activity` per character class id (there is no class name table)."""
    per_class = segment_totals(_t(spark, tables_dir, "game_players"), _paid(spark, tables_dir), "class_id")
    return activity_measures(per_class, "class_id")


def race_uplift(spark: SparkSession, tables_dir: str, metric: str = "spend_per_buyer",
                baseline: str | None = None) -> DataFrame:
    """Each race's metric relative to the ``baseline`` race's.

    Without a baseline it is the race with the lowest value, ties by name. An
    unknown baseline leaves ``baseline_value`` and ``uplift`` NULL.
    """
    act = race_activity(spark, tables_dir).select("race_name", F.col(metric).alias("value"))
    first = Window.orderBy(F.asc_nulls_last("value"), F.asc_nulls_last("race_name")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    chosen = (F.first("value") if baseline is None
              else F.max(F.when(F.col("race_name") == baseline, F.col("value"))))
    out = act.withColumn("baseline_value", chosen.over(first))
    return out.withColumn("uplift", F.try_divide(F.col("value"), F.col("baseline_value")) - F.lit(1.0))


def race_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare spending between every two races, each serving once as the baseline.

    Three metrics: spend and purchases per buyer, and the amount of a
    purchase. Each pair has its means, the uplift over the baseline and a
    Welch test of the difference. Players of an unknown race form one of their
    own, and races of equal name are one.
    """
    races = broadcast_if_small(_t(spark, tables_dir, "game_races"), rows=table_rows(spark, tables_dir, "game_races"))
    players = _t(spark, tables_dir, "game_players").join(races, "race_id", "left").select("user_id", "race_name")
    bought = _paid(spark, tables_dir).select("user_id", "amount").join(players, "user_id")
    per_buyer = bought.groupBy("user_id", "race_name").agg(F.sum("amount").alias("spend_per_buyer"),
                                                           F.count("*").cast("double").alias("purchases_per_buyer"))

    def samples(values: DataFrame, column: str, metric: str) -> DataFrame:
        return values.groupBy("race_name").agg(F.lit(metric).alias("metric"), F.count(column).alias("n"),
                                               F.avg(column).alias("mean"), F.var_samp(column).alias("var"))

    each = store.materialize(samples(per_buyer, "spend_per_buyer", "spend_per_buyer")
                             .unionByName(samples(per_buyer, "purchases_per_buyer", "purchases_per_buyer"))
                             .unionByName(samples(bought, "amount", "avg_purchase")))
    side = {x: each.select("metric", *[F.col(c).alias(f"{c}_{x}") for c in ("race_name", "n", "mean", "var")]) for x in "ab"}
    pairs = side["a"].join(side["b"], "metric").where(~F.col("race_name_a").eqNullSafe(F.col("race_name_b")))
    return stats.welch_figures(pairs).select(
        "metric", F.col("race_name_a").alias("race_name"), F.col("race_name_b").alias("baseline_race"),
        F.col("mean_a").alias("value"), F.col("mean_b").alias("baseline_value"),
        (F.try_divide("mean_a", "mean_b") - 1).alias("uplift"), "t", "dof", "p_value", "significant")


def payment_independence(spark: SparkSession, tables_dir: str,
                         dimensions=("race_id", "class_id", "country_code")) -> DataFrame:
    """Chi-square tests of whether a player's race, class or country influences paying and buying.

    Players are counted per dimension value and outcome; Cramer's V tells how
    strong the influence is, from 0 to 1. The test is NULL for a single group
    or if all players share the outcome.
    """
    buyers = _paid(spark, tables_dir).select("user_id").distinct().withColumn("buyer", F.lit(True))
    players = _t(spark, tables_dir, "game_players").join(buyers, "user_id", "left").select(
        "payer", "buyer", *[F.col(d).cast("string").alias(d) for d in dimensions])
    groups = (players.unpivot(["payer", "buyer"], list(dimensions), "dimension", "value").groupBy("dimension", "value")
              .agg(F.count("*").alias("_n"), F.count_if("payer").alias("payer"), F.count_if("buyer").alias("buyer"))
              .unpivot(["dimension", "value", "_n"], ["payer", "buyer"], "outcome", "_yes"))
    whole = Window.partitionBy("outcome", "dimension")
    groups = groups.withColumn("_rate", F.sum("_yes").over(whole) / F.sum("_n").over(whole))
    expected = F.col("_n") * F.col("_rate")
    tests = groups.groupBy("outcome", "dimension").agg(
        F.sum("_n").alias("players"), F.count("*").alias("groups"),
        F.sum(F.try_divide(F.pow(F.col("_yes") - expected, F.lit(2.0)), expected * (1 - F.col("_rate")))).alias("chi2"))
    tests = (tests.withColumn("chi2", F.when(F.col("groups") > 1, F.col("chi2"))).withColumn("dof", F.col("groups") - 1)
             .withColumn("p_value", F.when(F.col("chi2").isNotNull(), chi_square_tail("chi2", "dof"))))
    return tests.select("outcome", "dimension", "players", "groups", "chi2", "dof", "p_value",
                        (F.col("p_value") < 0.05).alias("significant"), F.sqrt(F.col("chi2") / F.col("players")).alias("cramers_v"))
