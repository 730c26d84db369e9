"""Nearest neighbours on the globe, exact, without comparing all pairs.

Places are put into cubes of the space around the globe's centre, so neither
the poles nor the date line need any care. A place looks into its own cube and
those that touch it; whatever it finds there within one edge is the nearest for
certain. Places that find nothing so near look again with edges four times as
long. Those are at least a former edge apart from each other, so few of them
share a cube, and the work of each round grows with the number of places only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small, join_uneven
from tallyframe.sources.store import materialize

EARTH_M = 6_371_000.0
GROWTH = 4
# Places of one group that a cube may hold in the first round.
CROWDED = 50


def valid_point(lat: str, lng: str) -> Column:
    """Whether the coordinates are finite degrees on the globe."""
    return F.coalesce(F.col(lat).between(-90.0, 90.0) & F.col(lng).between(-180.0, 180.0), F.lit(False))


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance in metres between points given in degrees."""
    up = F.sin(F.radians(lat_b - lat_a) / 2)
    along = F.sin(F.radians(lng_b - lng_a) / 2)
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_M)


def cube(lat: Column, lng: Column, edge_m: float) -> Column:
    """The cube of ``edge_m`` metres that a point on the globe lies in."""
    lat, lng = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return F.struct(*[F.floor(value * (EARTH_M / edge_m)).alias(name) for name, value in axes.items()])


def cubes_around(own: Column) -> Column:
    """A cube and the 26 that touch it, as an array."""
    steps = F.array(*[F.struct(*[F.lit(d).cast("long").alias(a) for a, d in zip("xyz", move)])
                      for move in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))])
    return F.transform(steps, lambda s: F.struct(*[(own[a] + s[a]).alias(a) for a in "xyz"]))


def look_around(places: DataFrame, edge_m: float, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Places with valid coordinates, once for each ``cube`` of ``edge_m`` metres that they look into.

    These are 27 times as many rows, which Spark's size estimates leave out.
    So joins to them are told to shuffle: the estimate alone would have them
    collected and broadcast by the driver.
    """
    return places.withColumn("cube", F.explode(cubes_around(cube(F.col(lat), F.col(lng), edge_m)))).hint("merge")


def _first_edge(spots: DataFrame) -> float:
    """The longest edge at which no cube is crowded, or the shortest there is."""
    edges = [2 * EARTH_M / GROWTH ** k for k in range(13)]
    levels = F.array(*[F.struct(F.lit(e).alias("edge"), cube(F.col("lat"), F.col("lng"), e).alias("cube")) for e in edges])
    busiest = (spots.select("group", F.explode(levels).alias("at")).groupBy("group", "at").agg(F.count("*").alias("n"))
               .groupBy("at.edge").agg(F.max("n").alias("n")).where(F.col("n") <= CROWDED).agg(F.max("edge")).first()[0])
    return busiest or edges[-1]


def nearest_in_group(places: DataFrame, key: str, group: str, lat: str, lng: str, keep: Sequence[str] = ()) -> DataFrame:
    """For each place the nearest other one of its group.

    Returns ``key``, ``nearest`` (a struct of the neighbour's ``key`` and the
    columns in ``keep``) and ``distance_m``. Of equally near ones the smallest
    ``key`` counts; ``key`` is unique. Places without valid coordinates, without a group, or
    without another place in it give no row.
    """
    # tables of places meet by shuffles throughout: by Spark's estimates, which go by packed files, the driver would collect and broadcast them
    valid = materialize(places.where(valid_point(lat, lng) & F.col(group).isNotNull()).select(
        F.col(key).alias("key"), F.col(group).alias("group"), F.col(lat).alias("lat"), F.col(lng).alias("lng"),
        F.struct(key, *keep).alias("who")))
    spot = ["group", "lat", "lng"]
    spots = materialize(valid.groupBy(*spot).agg(F.min("who").alias("first"), F.count("*").alias("places")))

    # at a spot with several places each has another at no distance
    others = valid.join(spots.select(*spot, F.col(f"first.{key}").alias("key")).hint("merge"), [*spot, "key"], "left_anti")
    shared = spots.join(others.groupBy(*spot).agg(F.min("who").alias("second")).hint("merge"), spot)
    neighbour = F.when(F.col("key") == F.col(f"first.{key}"), F.col("second")).otherwise(F.col("first"))
    found = [join_uneven(valid, materialize(shared), spot, "places", valid.count()).where("second is not null")
             .select("key", neighbour.alias("nearest"), F.lit(0.0).alias("distance_m"))]

    lonely = spots.groupBy("group").agg(F.count("*").alias("n")).where("n = 1").select("group")
    still = materialize(spots.where("places = 1").join(broadcast_if_small(lonely), "group", "left_anti")
                        .select("group", "lat", "lng", F.col(f"first.{key}").alias("key")))
    edge = _first_edge(spots)
    while not still.isEmpty():
        around = look_around(still, edge).alias("a")
        there = spots.withColumn("cube", cube(F.col("lat"), F.col("lng"), edge)).alias("b")
        apart = distance_m(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))
        near = (around.join(there, (F.col("a.group") == F.col("b.group")) & (F.col("a.cube") == F.col("b.cube"))
                            & (F.col("a.key") != F.col(f"b.first.{key}")))
                .groupBy("a.key").agg(F.min(F.struct(apart.alias("distance_m"), F.col("b.first").alias("nearest"))).alias("best"))
                .select("key", "best.nearest", "best.distance_m"))
        # the way along the surface is never shorter than the straight one that the cubes measure
        straight = F.sin(F.col("distance_m") / (2 * EARTH_M)) * (2 * EARTH_M)
        near = materialize(near if edge >= 2 * EARTH_M else near.where(straight <= edge * (1 - 1e-9)))
        found.append(near)
        if edge >= 2 * EARTH_M:
            break
        still, edge = materialize(still.join(near.hint("merge"), "key", "left_anti")), min(edge * GROWTH, 2 * EARTH_M)
    return reduce(DataFrame.unionByName, found).withColumnRenamed("key", key)
