"""Items that the same players buy."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table


def frequent_sets(purchases: DataFrame, least_buyers: int = 5, least_share: float = 0.002) -> DataFrame:
    """Sets of two or more items that enough players have bought, with their lift.

    A player's basket is the set of items they ever bought. Returned are all
    sets contained in at least ``least_buyers`` baskets and ``least_share`` of
    all baskets. ``lift`` compares that with what independent purchases would
    give: a set with an item that nearly everyone has comes out near 1, however
    many bought it, so dominant items need not be left out.
    """
    baskets = materialize(purchases.groupBy("user_id").agg(F.collect_set("item_id").alias("items")))
    total = baskets.count()
    least = max(least_buyers, math.ceil(least_share * total - 1e-9))
    if total < least:
        return purchases.sparkSession.createDataFrame([], "items array<bigint>, buyers bigint, support double, lift double")
    # half a basket less, so that rounding cannot raise the bound
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    found = materialize(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("buyers")))
    share = F.col("buyers") / F.lit(float(total))
    single = broadcast_if_small(found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("_share")))
    return (found.where(F.size("items") > 1).withColumn("item", F.explode("items")).join(single, "item")
            .groupBy("items", "buyers").agg(F.product("_share").alias("_chance"))
            .select("items", "buyers", share.alias("support"), (share / F.col("_chance")).alias("lift")))


def item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that players buy together more or less often than chance, to suggest bundles."""
    return frequent_sets(read_table(spark, tables_dir, "game_purchases").where(F.col("amount") > 0).select("user_id", "item_id"))
