"""Where a category of place is scarce for the trade around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import ratio
from tallyframe.operators.nearest import cube, distance_m, look_around, valid_point
from tallyframe.plans.catering.queries import prepare_places
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table

CELL_DEGREES = 0.01
REACH_M = 1000.0


def gaps(places: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """Per map cell with a place and per category: rivals near its centre against what the trade there lets expect.

    Near are places at most ``reach_m`` metres from the cell's centre, in
    whatever cell. ``expected`` is their number times the category's share of
    all places; ``saturation``, rivals by expected, is below 1 where the
    category is scarce. A centre only meets places in the same or touching
    cubes of that size.
    """
    valid = materialize(places.where(valid_point("lat", "lng")).select("category", "rating", "lat", "lng"))
    cells = valid.select(F.floor(F.col("lat") / CELL_DEGREES).alias("cell_lat"), F.floor(F.col("lng") / CELL_DEGREES).alias("cell_lon")).distinct()
    lat, lng = ((F.col(c) + 0.5) * CELL_DEGREES for c in ("cell_lat", "cell_lon"))
    centres = materialize(cells.withColumns({"at_lat": lat, "at_lng": lng}))
    edge, cell = reach_m * (1 + 1e-6), ["cell_lat", "cell_lon"]
    around = look_around(centres, edge, "at_lat", "at_lng")
    near = (valid.withColumn("cube", cube(F.col("lat"), F.col("lng"), edge)).join(around, "cube")
            .where(distance_m(F.col("at_lat"), F.col("at_lng"), F.col("lat"), F.col("lng")) <= reach_m))
    rivals = materialize(near.groupBy(*cell, "category").agg(F.count("*").alias("rivals"), F.avg("rating").alias("rivals_rating")))
    trade = rivals.groupBy(*cell).agg(F.sum("rivals").alias("places_near"))
    # a row for each category: the result has as many for every cell
    sizes = {r.category: r.places for r in valid.groupBy("category").agg(F.count("*").alias("places")).collect()}
    if not sizes:
        shares = F.array().cast("array<struct<category: string, share: double>>")
    else:
        shares = F.array(*[F.struct(F.lit(c).cast("string").alias("category"), F.lit(n / sum(sizes.values())).alias("share")) for c, n in sizes.items()])
    grid = centres.join(trade, cell, "left").select(*cell, F.coalesce("places_near", F.lit(0)).alias("places_near"), F.explode(shares).alias("of"))
    same = (F.col("g.cell_lat") == F.col("r.cell_lat")) & (F.col("g.cell_lon") == F.col("r.cell_lon")) & F.col("g.of.category").eqNullSafe(F.col("r.category"))
    found, expected = F.coalesce("r.rivals", F.lit(0)).cast("bigint"), F.col("g.places_near") * F.col("g.of.share")
    return grid.alias("g").join(rivals.alias("r"), same, "left").select(
        "g.cell_lat", "g.cell_lon", F.col("g.of.category").alias("category"), "g.places_near", found.alias("rivals"),
        expected.alias("expected"), ratio(found, expected).alias("saturation"), "r.rivals_rating")


def opening_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show an investor which category is missing where, and how well its rivals there are rated."""
    return gaps(prepare_places(read_table(spark, tables_dir, "catering_places")))
