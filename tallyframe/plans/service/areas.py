"""Where walks cluster, and who was active in any range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.components import components
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.nearest import valid_point
from tallyframe.operators.quantiles import same_keys
from tallyframe.plans.service.queries import _walks
from tallyframe.session import job_dir
from tallyframe.sources import store

CELL_DEGREES = 0.002
FIRST_DAY, LAST_DAY = dt.date(2025, 1, 1), dt.date(2026, 5, 31)
WINDOWS = (1, 7, 30, 90)
# Size of a client summary: estimates are off by 0.8 % (one standard error).
SUMMARY_BITS = 14


# ---------------------------------------------------------------- hot spots

def hot_spots(walks: DataFrame, times_mean: float = 2.0) -> DataFrame:
    """Connected areas of map cells that are much busier than the city's average.

    A cell's density counts the walks in the 5 x 5 cells around it. Cells with
    walks whose density is at least ``times_mean`` times the mean over such
    cells are hot, and hot cells that touch, at a corner too, form one spot of
    whatever shape. Walks are summed up by cell first; what follows handles
    cells only.
    """
    cell = ["city", "cell_lat", "cell_lon"]
    located = walks.where(valid_point("lat", "lon")).select(
        "city", F.floor(F.col("lat") / CELL_DEGREES).alias("cell_lat"), F.floor(F.col("lon") / CELL_DEGREES).alias("cell_lon"),
        "revenue", "client_id")
    of_clients = store.materialize(located.groupBy(*cell, "client_id").agg(F.count("*").alias("walks"), F.sum("revenue").alias("revenue")))
    cells = store.materialize(of_clients.groupBy(*cell).agg(F.sum("walks").alias("walks"), F.sum("revenue").alias("revenue")))

    def moved(steps: Sequence[tuple[int, int]]) -> DataFrame:
        """Cells once for each step, with where the step leads."""
        to = F.array(*[F.struct((F.col("cell_lat") + i).alias("cell_lat"), (F.col("cell_lon") + j).alias("cell_lon")) for i, j in steps])
        return cells.withColumn("to", F.explode(to))

    around = moved([(i, j) for i in range(-2, 3) for j in range(-2, 3)])
    density = around.groupBy("city", F.col("to.cell_lat").alias("cell_lat"), F.col("to.cell_lon").alias("cell_lon")).agg(F.sum("walks").alias("density"))
    known = store.materialize(cells.join(density, cell))
    means = known.groupBy("city").agg((F.avg("density") * times_mean).alias("least"))
    hot = store.materialize(known.join(broadcast_if_small(means), "city").where("density >= least")
                            .withColumn("id", F.monotonically_increasing_id()))
    ids = hot.select(*cell, F.col("id").alias("b"))
    # half of the eight neighbours: the other half are the same pairs seen from the other side
    pairs = [hot.select("city", (F.col("cell_lat") + i).alias("cell_lat"), (F.col("cell_lon") + j).alias("cell_lon"), F.col("id").alias("a"))
             .join(ids, cell).select("a", "b") for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))]
    joined = components(pairs[0].union(pairs[1]).union(pairs[2]).union(pairs[3]))
    spots = store.materialize(hot.join(joined, F.col("id") == F.col("node"), "left")
                              .withColumn("spot", F.coalesce("component", "id")))
    clients = (of_clients.join(broadcast_if_small(spots.select(*cell, "spot")), cell)
               .groupBy("spot").agg(F.count_distinct("client_id").alias("clients")))
    peak = F.min(F.struct((-F.col("density")).alias("density"), "cell_lat", "cell_lon"))
    return (spots.groupBy("city", "spot").agg(peak.alias("peak"), F.count("*").alias("cells"), F.sum("walks").alias("walks"),
                                              F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
            .join(clients, "spot", "left")
            .select("city", "peak.cell_lat", "peak.cell_lon", (-F.col("peak.density")).alias("peak_density"), "cells", "walks", "revenue",
                    F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients")))


def walk_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas where walks cluster, per city, to place walkers close to demand."""
    return hot_spots(_walks(spark, tables_dir))


# ---------------------------------------------------------------- active clients

def client_summaries(walks: DataFrame) -> DataFrame:
    """Per day and city the number of walks and a summary of the clients that can be merged with others."""
    return walks.groupBy(F.col("walk_date").alias("day"), "city").agg(
        F.count("*").alias("walks"), F.hll_sketch_agg("client_id", SUMMARY_BITS).alias("clients"))


def active_clients(summaries: DataFrame, first_day: dt.date, last_day: dt.date, windows: Sequence[int]) -> DataFrame:
    """Walks and distinct clients of every window that ends on a day of the range, from summaries alone.

    A client of several days or cities counts once. A longer window is put
    together from a few of the next shorter ones, which may overlap, since
    merging a summary twice changes nothing. The row with city NULL stands for
    all cities.
    """
    everywhere = summaries.groupBy("day").agg(F.sum("walks").alias("walks"), F.hll_union_agg("clients").alias("clients"))
    daily = store.materialize(summaries.select("day", "city", "walks", "clients").unionByName(
        everywhere.select("day", F.lit(None).cast("string").alias("city"), "walks", "clients")))
    found, shorter, size = [], daily.select("day", "city", "clients"), 1
    for days in sorted(set(windows)):
        offsets = sorted({*range(0, days - size + 1, size), days - size})
        if offsets != [0]:
            shorter = store.materialize(
                shorter.withColumn("day", F.explode(F.array(*[F.date_add("day", o) for o in offsets])))
                .groupBy("day", "city").agg(F.hll_union_agg("clients").alias("clients")))
        size = days
        found.append(shorter.select("day", F.lit(days).alias("window_days"), "city", F.hll_sketch_estimate("clients").alias("clients")))
    clients = found[0]
    for more in found[1:]:
        clients = clients.unionByName(more)
    sizes = F.explode(F.array(*map(F.lit, sorted(set(windows))))).alias("window_days")
    in_windows = (daily.select("day", "city", "walks", sizes)
                  .withColumn("day", F.explode(F.expr("sequence(day, date_add(day, window_days - 1))")))
                  .groupBy("day", "window_days", "city").agg(F.sum("walks").alias("walks")))
    cities = summaries.select("city").where("city is not null").distinct().union(summaries.sparkSession.sql("select cast(null as string) as city"))
    grid = cities.select("city", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")).select("day", "city", sizes)
    keys = ["day", "window_days", "city"]
    return (grid.alias("g").join(in_windows.alias("w"), same_keys("g", "w", keys), "left").join(clients.alias("c"), same_keys("g", "c", keys), "left")
            .select("g.day", "g.window_days", "g.city", F.coalesce("w.walks", F.lit(0)).cast("bigint").alias("walks"),
                    F.coalesce("c.clients", F.lit(0)).cast("bigint").alias("clients")))


def active_clients_job(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                       windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Store a client summary per day and city, then tell the active clients of the last 1, 7, 30 and 90 days of every day."""
    path = job_dir(spark, "walk_active_clients", tables_dir)
    version = store.commit_table(client_summaries(_walks(spark, tables_dir)), path)
    return active_clients(store.read_version(spark, path, version), first_day, last_day, windows)
