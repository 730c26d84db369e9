"""Where places stand on the map, and next to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.components import components
from tallyframe.operators.nearest import cube, distance_m, look_around, nearest_in_group, valid_point
from tallyframe.plans.catering.queries import prepare_places
from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table

NEAR_M = 100.0


def nearest_competitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's nearest competitor of its category, how far it is, and how much better the place is rated.

    Districts do not matter. Of equally near competitors the one with the
    smallest id counts. The figures are NULL where the category has no other
    place, or the place no valid coordinates.
    """
    places = materialize(prepare_places(read_table(spark, tables_dir, "catering_places"))
                         .select("place_id", "category", "district", "rating", "lat", "lng"))
    near = nearest_in_group(places, "place_id", "category", "lat", "lng", keep=["rating"])
    return places.join(near.hint("merge"), "place_id", "left").select(
        "place_id", "category", "district", F.col("nearest.place_id").alias("competitor_id"), "distance_m",
        (F.col("rating") - F.col("nearest.rating")).alias("rating_gap"))


def link_entries(entries: DataFrame, near_m: float = NEAR_M) -> DataFrame:
    """Say of listed places which establishment each is, and how often that is listed.

    ``entries`` has ``listing``, ``place_id``, ``name_norm``, ``lat`` and
    ``lng``. Two entries match if they are at most ``near_m`` metres apart and
    their names differ by at most a quarter of the longer one's characters; a
    chain of matches is one establishment, known by its smallest ``place_id``
    and the listing that has it (``master_id``, ``master_listing``).
    An entry without valid coordinates matches none. Equal entries are
    compared once, and only places in the same or touching cubes at all.
    """
    spot = ["name_norm", "lat", "lng"]
    entries = materialize(entries)
    valid = entries.where(valid_point("lat", "lng") & F.col("name_norm").isNotNull())
    spots = materialize(valid.select(*spot).distinct().withColumn("id", F.monotonically_increasing_id()))
    edge = near_m * (1 + 1e-6)
    around = look_around(spots, edge).alias("a")
    there = spots.withColumn("cube", cube(F.col("lat"), F.col("lng"), edge)).alias("b")
    longer = F.greatest(F.length("a.name_norm"), F.length("b.name_norm"))
    alike = ((F.abs(F.length("a.name_norm") - F.length("b.name_norm")) * 4 <= longer)
             & (distance_m(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng")) <= near_m)
             & (F.levenshtein("a.name_norm", "b.name_norm") * 4 <= longer))
    links = around.join(there, (F.col("a.cube") == F.col("b.cube")) & (F.col("a.id") < F.col("b.id")) & alike)
    joined = components(links.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    of_spots = spots.join(joined, F.col("id") == F.col("node"), "left").select(*spot, F.coalesce("component", "id").alias("group"))
    grouped = materialize(valid.join(of_spots, spot))
    masters = grouped.groupBy("group").agg(F.min(F.struct("place_id", "listing")).alias("first"), F.count("*").alias("entries"))
    masters = masters.select("group", F.col("first.place_id").alias("master_id"), F.col("first.listing").alias("master_listing"), "entries")
    columns = ["listing", "place_id", "name_norm", "master_id", "master_listing", "entries"]
    alone = entries.where(~(valid_point("lat", "lng") & F.col("name_norm").isNotNull())).withColumns(
        {"master_id": F.col("place_id"), "master_listing": F.col("listing"), "entries": F.lit(1).cast("bigint")})
    return grouped.join(masters, "group").select(*columns).unionByName(alone.select(*columns))


def link_places_job(spark: SparkSession, entries: DataFrame, tables_dir: str) -> DataFrame:
    """Link the entries of several listings, and write a place table with one row for each establishment.

    The table holds the establishment's id, the name in its first entry and in
    how many entries it is listed. Returned are the entries.
    """
    linked = materialize(link_entries(entries))
    places = linked.groupBy("master_id", "master_listing").agg(F.min(F.struct("listing", "place_id", "name_norm"))["name_norm"].alias("name_norm"),
                                             F.count("*").alias("entries"))
    store.commit_table(places, job_dir(spark, "catering_establishments", tables_dir))
    return linked.drop("master_listing")
