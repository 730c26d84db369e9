"""Catering market: cleaning the scraped place list, then category and
district profiles, price bands, correlations and factor influence.

All reports start from the prepared places (``prepare_places``): names
normalised, near-duplicates merged, implausible seat counts cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import ratio
from tallyframe.operators import cleaning, regression, stats
from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.sources.tables import read_table

PLACE_COLUMNS = ["place_id", "name", "name_norm", "category", "address", "district", "hours", "open_24h", "rating",
                 "middle_avg_bill", "chain", "seats", "lat", "lng"]

# Marker of round-the-clock opening in the scraped hours text.
ROUND_THE_CLOCK = "круглосуточно"
MAX_SEATS = 500
PRICE_EDGES = (500, 1000, 2000, 4000)


def prepare_places(raw: DataFrame, *more: str) -> DataFrame:
    """Typed, de-duplicated places, with ``more`` columns of the kept rows as they are.

    ``name_norm`` is the name trimmed, with inner white space collapsed and
    lower-cased (Unicode-aware). Rows with equal (name_norm, address) are one
    place and the row with the smallest place_id is kept; ``name`` keeps its
    case but is trimmed the same way. ``open_24h`` marks hours containing
    the round-the-clock marker; seat counts above 500 become NULL. Applying
    it to its own output changes nothing. The smallest id per place comes
    from a hash aggregation (partial per partition, so even a very large
    group is combined before the shuffle) and is kept with a semi join. That
    join is told to shuffle: there are as many ids as places, too many for the
    driver to collect and broadcast, as it would by the size of the packed files.
    """
    named = raw.withColumn("name", cleaning.normalize_text("name")).withColumn("name_norm", F.lower("name"))
    first = named.groupBy("name_norm", "address").agg(F.min("place_id").alias("place_id"))
    a, b = named.alias("a"), first.hint("merge").alias("b")
    same = [F.col("a.place_id") == F.col("b.place_id"), F.col("a.name_norm").eqNullSafe(F.col("b.name_norm")),
            F.col("a.address").eqNullSafe(F.col("b.address"))]
    kept = a.join(b, same, "left_semi")
    return kept.select(
        "place_id", "name", "name_norm", "category", "address", "district", "hours",
        F.coalesce(F.col("hours").contains(ROUND_THE_CLOCK), F.lit(False)).alias("open_24h"),
        "rating", "middle_avg_bill", "chain",
        F.when(F.col("seats") <= MAX_SEATS, F.col("seats")).cast("int").alias("seats"), "lat", "lng", *more)


def _places(spark, tables_dir) -> DataFrame:
    return prepare_places(read_table(spark, tables_dir, "catering_places"))


def places_prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the place list and commit it as a table; a rerun commits the same rows."""
    path = job_dir(spark, "catering_places", tables_dir)
    version = store.commit_table(_places(spark, tables_dir), path)
    return store.read_version(spark, path, version).select(*PLACE_COLUMNS)


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and market share per category."""
    out = _places(spark, tables_dir).groupBy("category").agg(F.count(F.lit(1)).alias("places"))
    return out.withColumn("share", ratio(F.col("places"), F.sum("places").over(Window.partitionBy())))


def category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: mean rating, median bill, median seats and round-the-clock share."""
    return _places(spark, tables_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("places"), F.avg("rating").alias("avg_rating"),
        F.median("middle_avg_bill").alias("median_bill"), F.median(F.col("seats").cast("double")).alias("median_seats"),
        ratio(F.count_if(F.col("open_24h")), F.count(F.lit(1))).alias("share_24h"))


def district_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: places, mean rating, median bill and the gaps to city-wide values."""
    places = _places(spark, tables_dir)
    city_rating, city_bill = places.agg(F.avg("rating"), F.median("middle_avg_bill")).first()
    out = places.groupBy("district").agg(F.count(F.lit(1)).alias("places"), F.avg("rating").alias("avg_rating"),
                                         F.median("middle_avg_bill").alias("median_bill"))
    return out.select("district", "places", "avg_rating", "median_bill",
                      (F.col("avg_rating") - F.lit(city_rating).cast("double")).alias("rating_gap"),
                      (F.col("median_bill") - F.lit(city_bill).cast("double")).alias("bill_gap"))


def district_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District x category counts with shares within the district and the category."""
    out = _places(spark, tables_dir).groupBy("district", "category").agg(
        F.count(F.lit(1)).alias("places"), F.count_if(F.col("chain") == 1).alias("_chains"))
    return out.select(
        "district", "category", "places",
        ratio(F.col("places"), F.sum("places").over(Window.partitionBy("district"))).alias("share_in_district"),
        ratio(F.col("places"), F.sum("places").over(Window.partitionBy("category"))).alias("share_of_category"),
        ratio("_chains", "places").alias("chain_share"))


def price_band(bill, edges=PRICE_EDGES):
    """Band label of an average bill: '<e0', 'e0-e1', ..., '>=eN'; 'unknown' for NULL."""
    expr = F.when(bill.isNull(), F.lit("unknown")).when(bill < edges[0], F.lit(f"<{edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(bill < hi, F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(f">={edges[-1]}"))


def price_band_profile(spark: SparkSession, tables_dir: str, edges=PRICE_EDGES) -> DataFrame:
    """Places, mean rating and share per band of average bill."""
    out = _places(spark, tables_dir).groupBy(price_band(F.col("middle_avg_bill"), edges).alias("band")).agg(
        F.count(F.lit(1)).alias("places"), F.avg("rating").alias("avg_rating"))
    return out.withColumn("share", ratio(F.col("places"), F.sum("places").over(Window.partitionBy())))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between rating, bill, seats and chain, in long form."""
    return stats.correlation_long(_places(spark, tables_dir), ["rating", "middle_avg_bill", "seats", "chain"])


def factor_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eta squared of rating and bill for category, district and chain."""
    return stats.eta_squared(_places(spark, tables_dir), ["rating", "middle_avg_bill"],
                             ["category", "district", "chain"])


def rating_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of place ratings: the data behind a distribution plot."""
    return stats.equal_width_histogram(_places(spark, tables_dir), "rating", bins, count_name="places")


def seats_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing seats with the median of the category and district, else of the category."""
    places = store.materialize(_places(spark, tables_dir).select("place_id", "category", "district", "seats"))
    out = cleaning.median_fill(places, "seats", [["category", "district"], ["category"]],
                               out="seats_filled", scale=0, cast="int")
    return out.select("place_id", "category", "district", "seats", "seats_filled", "was_filled")


FILLABLE = ["hours", "price", "middle_avg_bill", "seats"]


def complete_places(places: DataFrame) -> DataFrame:
    """Replace every missing value of prepared places; ``filled`` lists the columns that were.

    Missing hours become 'unknown', a missing price class the commonest one of
    the category (ties: the smallest), else of all places. A missing bill or
    seat count becomes the median of the category and district, else of the
    category, else of all places. All are taken from values that were given. A
    column without any value stays NULL.
    """
    places = store.materialize(places.select("place_id", "name", "category", "district", *FILLABLE))
    prices = places.where("price is not null").groupBy("category", "price").agg(F.count("*").alias("_n"))
    totals = prices.groupBy("price").agg(F.sum("_n").alias("_n"))
    commonest = F.min(F.struct(-F.col("_n"), "price"))["price"]
    of_category = prices.groupBy("category").agg(commonest.alias("_price"))
    out = (places.alias("p").join(of_category.alias("c"), F.col("p.category") == F.col("c.category"), "left")
           .select("p.*", "_price"))
    out = out.withColumns({"_hours": F.coalesce("hours", F.lit("unknown")),
                           "_price": F.coalesce("price", "_price", totals.agg(commonest).scalar())})
    levels = [["category", "district"], ["category"], []]
    for column, scale, kind in (("middle_avg_bill", None, "double"), ("seats", 0, "int")):
        out = store.materialize(
            cleaning.median_fill(out, column, levels, out=f"_{column}", scale=scale, cast=kind).drop("was_filled"))
    changed = F.array(*[F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in FILLABLE])
    return out.select("place_id", "name", "category", "district", *[F.col(f"_{c}").alias(c) for c in FILLABLE],
                      F.array_compact(changed).alias("filled"))


def places_complete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the complete place table, and beside it how many values of each column were filled."""
    path = job_dir(spark, "catering_places_complete", tables_dir)
    version = store.commit_table(complete_places(prepare_places(read_table(spark, tables_dir, "catering_places"), "price")), path)
    complete = store.read_version(spark, path, version)
    store.commit_table(complete.agg(*[F.count_if(F.array_contains("filled", c)).alias(c) for c in FILLABLE]), f"{path}_filled")
    return complete


def rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect on the rating of category, district, chain membership and bill, the others held equal.

    The bill counts in thousands of roubles; places without one are left out.
    """
    places = _places(spark, tables_dir).select(
        "rating", "category", "district", F.coalesce(F.col("chain") == 1, F.lit(False)).cast("int").alias("chain"),
        (F.col("middle_avg_bill") / 1000).alias("middle_avg_bill"))
    return regression.least_squares(places, "rating", ["category", "district"], "chain", "middle_avg_bill")
