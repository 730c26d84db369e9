"""Why orders found no walker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small
from tallyframe.plans.service.queries import _walks
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table

LOOK_BACK_DAYS = 28


def walkers_at_hand(walks: DataFrame, wanted: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Per city, district and date in ``wanted``: walkers who lately walked there, and how many were free that day.

    ``wanted`` has distinct ``city``, ``district`` and ``order_date``. A local
    walker has a walk in the district on one of the ``days`` days before the
    date; a free one has none on the date itself, anywhere. Walks are reduced to one row for each
    walker, day and district first, so repeated walks neither count nor cost.

    A walk makes its walker local from the next day on, for ``days`` days or
    until the next walk there. These spells do not overlap, so the local
    walkers of a date are the spells begun less those ended, and no row is
    made for each day of a spell.
    """
    place = ["city", "district", "order_date"]
    next_walk = F.lead("walk_date").over(Window.partitionBy("walker_id", "city", "district").orderBy("walk_date"))
    known = materialize(walks.dropna(subset=["walker_id", "walk_date"]).select("city", "district", "walk_date", "walker_id").distinct()
                        .withColumn("last", F.least(F.date_add("walk_date", days), next_walk)))
    begun_and_ended = known.select("city", "district", F.inline(F.array(
        F.struct(F.date_add("walk_date", 1).alias("order_date"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("order_date"), F.lit(-1).alias("change")))))
    # a spell is no longer than a block of days, so it ends in the block in which it began or in the next one
    block = F.floor(F.unix_date("walk_date") / days)
    busy = (known.select("walker_id", "walk_date").distinct()
            .select("walker_id", F.col("walk_date").alias("order_date"), F.explode(F.array(block, block - 1)).alias("block")))
    at_work = (known.withColumn("block", block).join(busy, ["walker_id", "block"])
               .where((F.col("order_date") > F.col("walk_date")) & (F.col("order_date") <= F.col("last")))
               .groupBy(*place).agg(F.count("*").alias("busy")))
    daily = (begun_and_ended.unionByName(at_work, allowMissingColumns=True).unionByName(wanted, allowMissingColumns=True)
             .groupBy(*place).agg(F.sum("change").alias("change"), F.coalesce(F.sum("busy"), F.lit(0)).alias("busy")))
    local = F.sum("change").over(Window.partitionBy("city", "district").orderBy("order_date"))
    return (daily.withColumn("local_walkers", local).where("local_walkers > 0").join(broadcast_if_small(wanted), place, "left_semi")
            .select(*place, "local_walkers", (F.col("local_walkers") - F.col("busy")).alias("free_walkers")))


def missed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unclosed order: were there no walkers, only busy ones, or free ones that were not assigned?"""
    orders = read_table(spark, tables_dir, "walk_requests").where(F.col("status") == "unclosed").select(
        "request_id", "city", "district", F.to_date("request_ts").alias("order_date"))
    place = ["city", "district", "order_date"]
    wanted = materialize(orders.select(*place).distinct())
    figures = broadcast_if_small(materialize(walkers_at_hand(_walks(spark, tables_dir), wanted)))
    local, free = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("local_walkers", "free_walkers"))
    reason = F.when(local == 0, "no_walkers").when(free == 0, "all_busy").otherwise("not_assigned")
    return orders.join(figures, place, "left").select(
        "request_id", *place, local.alias("local_walkers"), free.alias("free_walkers"), reason.alias("reason"))
