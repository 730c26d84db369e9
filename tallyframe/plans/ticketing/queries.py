"""Ticket sales: data quality, preparation, unit economics, trends, cohorts
and hypothesis tests over the order feed.

Orders live in ``ticket_purchases`` (one row per order as delivered, with
repeats, refunds and a few bad rows), shows in ``ticket_events``, geography
in ``ticket_cities`` and ``ticket_regions``, and tenge-to-rouble quotes in
``fx_rates``.

Scale notes. The order table is the only large input; events grow with it,
cities, regions and rates are small and fixed. One event holds about a tenth
of all orders and nearly all orders are in roubles, so no plan partitions
fact rows by event or currency: measures are pre-aggregated per event (or
per event and user) before joining the event lookup, the lookup is broadcast
only after its size is checked, and adaptive execution splits a skewed join
partition when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.columns import period_start, ratio, relative_change, season, share_rounded, week_start
from tallyframe.operators import cleaning, cohorts, currency, profiling, series, stats
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.sources.tables import ORDER_COLUMNS, SCHEMAS, read_table, table_rows

STUDY_START = dt.date(2024, 6, 1)
STUDY_END = dt.date(2024, 10, 31)
CURRENCIES = ("rub", "kzt")
HOME_CURRENCY = "rub"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _small(spark: SparkSession, tables_dir: str, df: DataFrame, table: str) -> DataFrame:
    """Broadcast ``df``, which has at most one row per row of ``table``, if that table is small."""
    return broadcast_if_small(df, rows=table_rows(spark, tables_dir, table))


# ---------------------------------------------------------------- cleaning

def order_rules():
    """Rules that make an order row bad, in the order they are reported."""
    c = F.col
    return [
        ("null_revenue", c("revenue").isNull()),
        ("negative_tickets", c("tickets_count") < 0),
        ("unknown_currency", ~F.coalesce(c("currency_code").isin(*CURRENCIES), F.lit(False))),
        ("date_mismatch", c("created_dt_msk") != F.to_date(c("created_ts_msk"))),
        ("outside_period", ~c("created_dt_msk").between(F.lit(STUDY_START), F.lit(STUDY_END))),
    ]


def clean_orders(purchases: DataFrame, columns=None, distinct: bool = True) -> DataFrame:
    """Good orders, one row per ``order_id``, with ``columns`` (default all 13).

    A row is bad when its revenue is NULL, its ticket count negative, its
    currency not rouble or tenge, its date not the date of its timestamp or
    outside the study period. Refunds (negative revenue) and 0 tickets are
    valid. Rows that share an order_id are copies of one order, so removing
    repeated rows of the kept columns (which include order_id) leaves one
    row per order. That is a hash aggregation with map-side partial results,
    and only the kept columns are shuffled. ``distinct=False`` skips it, for
    statistics that copies cannot change (minimum, maximum, distinct counts).
    """
    keep = list(columns or ORDER_COLUMNS)
    if "order_id" not in keep:
        keep = ["order_id", *keep]
    c = F.col
    # the rules on single columns once more, in a form that Parquet can skip row groups by
    within = purchases.where(
        c("revenue").isNotNull() & c("currency_code").isin(*CURRENCIES)
        & (c("created_dt_msk").isNull() | c("created_dt_msk").between(F.lit(STUDY_START), F.lit(STUDY_END)))
        & (c("tickets_count").isNull() | (c("tickets_count") >= 0)))
    tagged = cleaning.tag_rows(within.select(*ORDER_COLUMNS), order_rules())
    good = tagged.where(F.col(cleaning.REASON).isNull()).select(*keep)
    return good.dropDuplicates() if distinct else good


def tagged_orders(purchases: DataFrame) -> DataFrame:
    """All distinct rows with ``reason`` (NULL for good), one good row per order.

    Rows that share an order_id are copies, so removing repeated rows is
    enough; it hashes rows and sorts none.
    """
    return cleaning.tag_rows(purchases.select(*ORDER_COLUMNS).dropDuplicates(), order_rules())


def _rouble_orders(spark, tables_dir, *columns, distinct: bool = True) -> DataFrame:
    """Clean orders with ``columns`` and ``revenue_rub``; orders without a rate are left out."""
    keep = ["currency_code", "created_dt_msk", "revenue", *[c for c in columns if c not in
                                                           ("currency_code", "created_dt_msk", "revenue")]]
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), keep, distinct=distinct)
    conv = currency.convert_currency(orders, _t(spark, tables_dir, "fx_rates"),
                                     rate_rows=table_rows(spark, tables_dir, "fx_rates"))
    return conv.where(F.col("rate_used").isNotNull())


def event_geography(events: DataFrame, cities: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per event (and per matching lookup row) with its city and region.

    Left joins events -> cities -> regions. Joining the fact table to this
    single lookup equals chaining the three left joins onto the facts. City
    and region keys are unique, so the result has one row per event.
    """
    return (events.select("event_id", "event_name_code", "event_type_main", "city_id")
                  .join(cities.select("city_id", "city_name", "region_id"), "city_id", "left")
                  .join(regions.select("region_id", "region_name"), "region_id", "left"))


def _geo(spark, tables_dir) -> DataFrame:
    cities = _small(spark, tables_dir, _t(spark, tables_dir, "ticket_cities"), "ticket_cities")
    regions = _small(spark, tables_dir, _t(spark, tables_dir, "ticket_regions"), "ticket_regions")
    return event_geography(_t(spark, tables_dir, "ticket_events"), cities, regions)


def _events(spark, tables_dir, *cols) -> DataFrame:
    """Event lookup columns, broadcast when the event table is small."""
    return _small(spark, tables_dir, _t(spark, tables_dir, "ticket_events").select("event_id", *cols), "ticket_events")


def _geo_lookup(spark, tables_dir, *cols) -> DataFrame:
    """Event geography columns, broadcast when the event table is small."""
    return _small(spark, tables_dir, _geo(spark, tables_dir).select("event_id", *cols), "ticket_events")


def _rub(df: DataFrame) -> DataFrame:
    return df.where(F.col("currency_code") == F.lit(HOME_CURRENCY))


# ---------------------------------------------------------------- profiling

def preview_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the order, event and city tables as JSON objects."""
    parts = [profiling.preview_json(_t(spark, tables_dir, n), n)
             for n in ("ticket_purchases", "ticket_events", "ticket_cities")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device types, currencies and event types, exactly as stored."""
    p = profiling.distinct_values(_t(spark, tables_dir, "ticket_purchases"),
                                  ["device_type_canonical", "currency_code"])
    e = profiling.distinct_values(_t(spark, tables_dir, "ticket_events"), ["event_type_main"])
    return p.unionByName(e)


def busiest_event(purchases: DataFrame):
    """The event_id with the most rows (ties to the smaller id), or None."""
    top = (purchases.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("event_id").isNotNull())
                    .orderBy(F.desc("n"), F.asc("event_id")).limit(1).first())
    return None if top is None else top["event_id"]


def event_orders_lookup(spark: SparkSession, tables_dir: str, event_id=None, n: int = 10) -> DataFrame:
    """Up to ``n`` orders of one event by order_id; default the busiest event."""
    purchases = _t(spark, tables_dir, "ticket_purchases")
    if event_id is None:
        event_id = busiest_event(purchases)
    key = F.lit(event_id).cast("bigint")
    return purchases.where(F.col("event_id") == key).orderBy("order_id").limit(n)


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys (non-NULL count) and event keys (all rows) against distinct keys."""
    p = profiling.key_counts(_t(spark, tables_dir, "ticket_purchases"), "order_id", count_nulls=False)
    e = profiling.key_counts(_t(spark, tables_dir, "ticket_events"), "event_id", count_nulls=True)
    return (p.select(F.lit("ticket_purchases").alias("table_name"), "*")
             .unionByName(e.select(F.lit("ticket_events").alias("table_name"), "*")))


def value_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per age limit, device type and ticket partner, most first."""
    return profiling.value_frequency(_t(spark, tables_dir, "ticket_purchases"),
                                     ["age_limit", "device_type_canonical", "service_name"], "order_id")


def order_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and non-NULL count of each order column."""
    return profiling.completeness(_t(spark, tables_dir, "ticket_purchases"), ORDER_COLUMNS)


def order_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order date."""
    return profiling.date_range(_t(spark, tables_dir, "ticket_purchases"), "created_dt_msk")


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min, max, sample deviation and total revenue per currency."""
    return profiling.numeric_summary(_t(spark, tables_dir, "ticket_purchases"), "revenue", "currency_code", "revenue")


def null_revenue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose revenue is missing."""
    return profiling.null_rows(_t(spark, tables_dir, "ticket_purchases"), "revenue", ["order_id", "revenue"])


def unnamed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose name is NULL."""
    return profiling.null_rows(_t(spark, tables_dir, "ticket_cities"), "city_name")


def region_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of regions."""
    return profiling.row_count(_t(spark, tables_dir, "ticket_regions"), "region_count")


def orders_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per main event type over all currencies, most first.

    Orders are counted per event before the join, so the hot event becomes
    one row and the join cannot skew.
    """
    per_event = _t(spark, tables_dir, "ticket_purchases").groupBy("event_id").agg(
        F.count("order_id").alias("_n"))
    ev = _events(spark, tables_dir, "event_type_main")
    return (per_event.join(ev, "event_id", "left")
                     .groupBy("event_type_main").agg(F.sum("_n").cast("bigint").alias("event_type_count"))
                     .orderBy(F.desc("event_type_count")))


# ---------------------------------------------------------------- unit economics

def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, average order revenue, orders, users and orders per user by currency.

    ``avg_user_orders`` truncates toward zero, as integer division does;
    ``avg_user_orders_exact`` keeps the fraction.
    """
    p = _t(spark, tables_dir, "ticket_purchases")
    out = p.groupBy("currency_code").agg(
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.count("revenue")).cast("double").alias("avg_revenue_per_order"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"))
    return (out.withColumn("avg_user_orders", F.when(F.col("total_users") > 0,
                                                     F.expr("total_orders div total_users")).cast("bigint"))
               .withColumn("avg_user_orders_exact", ratio("total_orders", "total_users"))
               .orderBy(F.desc_nulls_first("total_revenue")))


def device_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rouble revenue, orders, average revenue and revenue share per device."""
    p = _rub(_t(spark, tables_dir, "ticket_purchases"))
    out = p.groupBy("device_type_canonical").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.try_divide(F.sum("revenue"), F.count("revenue")).cast("double").alias("avg_revenue_per_order"))
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return (out.withColumn("revenue_share", share_rounded(F.col("total_revenue"), grand, 3))
               .orderBy(F.desc_nulls_first("revenue_share")))


def _event_type_base(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """Rouble measures per event, then per main event type (left join)."""
    per_event = _rub(_t(spark, tables_dir, "ticket_purchases")).groupBy("event_id").agg(
        F.sum("revenue").alias("_rev"), F.count("revenue").alias("_nrev"),
        F.count("order_id").alias("_n"), F.sum("tickets_count").alias("_tix"),
        F.count("tickets_count").alias("_ntix"))
    ev = _events(spark, tables_dir, "event_type_main", "event_name_code")
    by_type = (per_event.join(ev, "event_id", "left").groupBy("event_type_main").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("_n").cast("bigint").alias("total_orders"),
        F.try_divide(F.sum("_rev"), F.sum("_nrev")).cast("double").alias("avg_revenue_per_order"),
        F.count_distinct("event_name_code").alias("total_event_name"),
        F.try_divide(F.sum("_tix").cast("double"), F.sum("_ntix").cast("double")).alias("avg_tickets"),
        F.sum("_tix").alias("_tickets")))
    return per_event, by_type


def event_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rouble revenue, orders, average revenue, distinct events and average tickets per event type."""
    _, by_type = _event_type_base(spark, tables_dir)
    return by_type.drop("_tickets").orderBy(F.desc("total_orders"))


def event_type_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type metrics plus revenue per ticket and share of all rouble revenue.

    The share's denominator is taken before the event join, so duplicate
    event keys (which multiply joined rows) can push shares above 1.
    """
    per_event, by_type = _event_type_base(spark, tables_dir)
    total = per_event.agg(F.sum("_rev")).scalar()
    return (by_type.withColumn("avg_ticket_revenue", ratio("total_revenue", "_tickets"))
                   .withColumn("revenue_share", share_rounded(F.col("total_revenue"), total, 3))
                   .drop("_tickets").orderBy(F.desc("total_orders")))


def weekly_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rouble revenue, orders, users and revenue per order per Monday-start week."""
    p = _rub(_t(spark, tables_dir, "ticket_purchases"))
    return (p.groupBy(week_start("created_dt_msk").alias("week")).agg(
                F.sum("revenue").alias("total_revenue"),
                F.count("order_id").alias("total_orders"),
                F.count_distinct("user_id").alias("total_users"))
             .withColumn("revenue_per_order", ratio("total_revenue", "total_orders"))
             .orderBy("week"))


def top_regions(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` regions with the highest rouble revenue.

    Orders are first reduced to one row per (event, user), which keeps the
    distinct-user count exact while shrinking the joined side; the event
    geography lookup is then joined once.
    """
    pre = _rub(_t(spark, tables_dir, "ticket_purchases")).groupBy("event_id", "user_id").agg(
        F.sum("revenue").alias("_rev"), F.count("order_id").alias("_n"), F.sum("tickets_count").alias("_tix"))
    geo = _geo_lookup(spark, tables_dir, "region_name")
    out = pre.join(geo, "event_id", "left").groupBy("region_name").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("_n").cast("bigint").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"),
        F.sum("_tix").cast("bigint").alias("total_tickets"))
    out = out.withColumn("one_ticket_cost", ratio("total_revenue", "total_tickets"))
    return out.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("region_name")).limit(k)


def cohort_retention(spark: SparkSession, tables_dir: str, offset: str = "elapsed") -> DataFrame:
    """Weekly retention of rouble buyers by the week of their first rouble order."""
    return cohorts.weekly_retention(_rub(_t(spark, tables_dir, "ticket_purchases")), offset=offset)


def cohort_retention_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention with offsets taken as differences of ISO week numbers.

    This is the form a report confined to one ISO year uses; across a year
    boundary offsets wrap (a week after week 52 is week 1), which the
    default calendar-week offsets avoid.
    """
    return cohort_retention(spark, tables_dir, offset="iso_week")


# ---------------------------------------------------------------- preparation

def revenue_in_roubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's revenue in roubles at the latest rate on or before its date."""
    conv = currency.convert_currency(_t(spark, tables_dir, "ticket_purchases"), _t(spark, tables_dir, "fx_rates"),
                                     rate_rows=table_rows(spark, tables_dir, "fx_rates"))
    return conv.select("order_id", "currency_code", "created_dt_msk", "revenue", "rate_used", "revenue_rub")


def add_order_features(df: DataFrame) -> DataFrame:
    """Month, ISO weekday (1 = Monday), weekend flag, season and revenue per ticket."""
    d = F.col("created_dt_msk")
    wd = F.weekday(d) + 1
    return df.withColumns({
        "month": F.month(d),
        "weekday": wd,
        "is_weekend": wd >= 6,
        "season": season(d),
        "revenue_per_ticket": F.try_divide(F.col("revenue"), F.col("tickets_count")).cast("double"),
    })


def order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features, season and revenue per ticket for each order row."""
    f = add_order_features(_t(spark, tables_dir, "ticket_purchases"))
    return f.select("order_id", "created_dt_msk", "month", "weekday", "is_weekend", "season", "revenue_per_ticket")


ENRICHED_COLUMNS = ORDER_COLUMNS + ["event_name_code", "event_type_main", "city_id", "city_name",
                                    "region_id", "region_name"]


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row joined to its event, city and region."""
    p = _t(spark, tables_dir, "ticket_purchases")
    geo = _geo_lookup(spark, tables_dir, "event_name_code", "event_type_main", "city_id", "city_name",
                      "region_id", "region_name")
    return p.join(geo, "event_id", "left").select(*ENRICHED_COLUMNS)


def validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each quality rule, with the share of all rows.

    Rule counts are summed per event first, so the orphan check joins one
    row per event to the event keys; repeated order ids come from a second
    aggregation keyed by order_id.
    """
    p = _t(spark, tables_dir, "ticket_purchases")
    c = F.col
    per_event = p.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(c("revenue") < 0).alias("negative_revenue"),
        F.count_if(c("revenue").isNull()).alias("null_revenue"),
        F.count_if(~c("created_dt_msk").between(F.lit(STUDY_START), F.lit(STUDY_END))).alias("date_outside_period"),
        F.count_if(c("tickets_count") == 0).alias("zero_tickets"))
    keys = _t(spark, tables_dir, "ticket_events").select("event_id").where(c("event_id").isNotNull()).distinct()
    keys = _small(spark, tables_dir, keys.withColumn("_known", F.lit(True)), "ticket_events")
    counted = per_event.join(keys, "event_id", "left").agg(
        F.sum("_rows").alias("total_rows"),
        *[F.sum(r).alias(r) for r in ("negative_revenue", "null_revenue", "date_outside_period", "zero_tickets")],
        F.sum(F.when(c("_known").isNull(), c("_rows")).otherwise(0)).alias("orphan_event"))
    repeated = (p.where(c("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
                 .where(c("_k") > 1).agg(F.sum("_k"))).scalar()
    rules = ["negative_revenue", "null_revenue", "date_outside_period", "orphan_event", "repeated_order_id",
             "zero_tickets"]
    counted = counted.withColumn("repeated_order_id", repeated)
    counted = counted.select(F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                             *[F.coalesce(c(r), F.lit(0)).cast("bigint").alias(r) for r in rules])
    long = counted.unpivot(["total_rows"], rules, "rule", "violations")
    return long.select("rule", "violations", "total_rows", ratio("violations", "total_rows").alias("share"))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency: revenue with and without refunds and the refunds removed."""
    r = F.col("revenue")
    return _t(spark, tables_dir, "ticket_purchases").groupBy("currency_code").agg(
        F.sum(r).alias("gross_revenue"),
        F.sum(F.when(r >= 0, r)).alias("net_revenue"),
        F.count_if(r < 0).alias("removed_orders"),
        F.coalesce(F.sum(F.when(r < 0, r)), F.lit(0).cast("decimal(28,2)")).alias("removed_revenue"))


def revenue_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing revenue with the median of the event and currency, else of the currency."""
    p = _t(spark, tables_dir, "ticket_purchases").select("order_id", "event_id", "currency_code", "revenue")
    out = cleaning.median_fill(p, "revenue", [["event_id", "currency_code"], ["currency_code"]],
                               out="revenue_filled", scale=2, cast="decimal(18,2)")
    return out.select("order_id", "event_id", "currency_code", "revenue", "revenue_filled", "was_filled")


# ---------------------------------------------------------------- jobs that write

def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the order feed into a clean order table and a quarantine.

    Reads with the declared schema, drops rows repeated in full, tags each
    row with the first rule it breaks and keeps one good row per order_id.
    Good and bad rows are written in one pass as one committed table
    partitioned by ``status``; the clean table is its ``status=clean`` part
    and the quarantine (with ``reason``) its ``status=quarantine`` part. A
    rerun commits a new version with the same content.
    """
    path = job_dir(spark, "ticket_orders", tables_dir)
    tagged = tagged_orders(_t(spark, tables_dir, "ticket_purchases")).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    version = store.commit_table(tagged, path, partition_by=["status"])
    return read_clean_orders(spark, path, version)


def read_clean_orders(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The clean part of a committed order table (the newest version by default)."""
    table = store.read_committed(spark, path) if version is None else store.read_version(spark, path, version)
    return table.where(F.col("status") == "clean").select(*ORDER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    table = store.read_committed(spark, path)
    return table.where(F.col("status") == "quarantine").select(*ORDER_COLUMNS, "reason")


def merge_orders(path: str, batch: DataFrame, number: int) -> None:
    """Merge ``batch`` into the order table at ``path`` by order_id.

    An order of the batch replaces the stored one with the same id, new ids
    are added, and stored ids absent from the batch stay. Only the batch is
    written, as the partition ``number``; later batches have higher numbers.
    Writing one again, say after a stop part-way, replaces it.
    """
    store.publish_partitions(batch.select(*ORDER_COLUMNS).withColumn("batch", F.lit(number).cast("bigint")), path, ["batch"])


def merged_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order table at ``path``: of each order the row that the latest batch brought.

    One grouped aggregation whose partial results combine before the shuffle.
    Should a batch hold different rows for one order, the last in the order of
    all columns counts.
    """
    stored = spark.read.schema(T.StructType(SCHEMAS["ticket_purchases"].fields + [T.StructField("batch", T.LongType())])).parquet(path)
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    newest = stored.groupBy("order_id").agg(F.max(F.struct("batch", *others)).alias("row"))
    return newest.select("order_id", *[f"row.{c}" for c in others])


PREPARED_COLUMNS = ["order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "currency_code",
                    "device_type_canonical", "age_limit", "service_name", "tickets_count", "revenue",
                    "revenue_rub", "event_type_main", "city_name", "region_name", "month", "weekday",
                    "is_weekend", "season", "revenue_per_ticket"]


def prepare_orders(orders: DataFrame, rates: DataFrame, geo: DataFrame, rate_rows: int | None = None) -> DataFrame:
    """Clean orders converted to roubles, joined to the event geography lookup, with features."""
    conv = currency.convert_currency(orders, rates, rate_rows=rate_rows)
    joined = conv.join(geo.select("event_id", "event_type_main", "city_name", "region_name"), "event_id", "left")
    return add_order_features(joined).select(*PREPARED_COLUMNS)


def prepared_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation: clean and quarantine, convert, enrich, add features, write.

    The clean table is committed first (cutting the lineage), then the
    analysis table is built from it and committed.
    """
    orders = clean_orders_job(spark, tables_dir)
    geo = _geo_lookup(spark, tables_dir, "event_type_main", "city_name", "region_name")
    prepared = prepare_orders(orders, _t(spark, tables_dir, "fx_rates"), geo, table_rows(spark, tables_dir, "fx_rates"))
    path = job_dir(spark, "ticket_prepared_orders", tables_dir)
    version = store.commit_table(prepared, path)
    return store.read_version(spark, path, version).select(*PREPARED_COLUMNS)


def weekly_mart_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish weekly rouble sales partitioned by month; a refresh replaces only its months."""
    mart = weekly_dynamics(spark, tables_dir).withColumn("month", F.trunc("week", "month"))
    path = job_dir(spark, "ticket_weekly_mart", tables_dir)
    store.publish_partitions(mart, path, ["month"])
    schema = "week date, total_revenue decimal(28,2), total_orders bigint, total_users bigint, " \
             "revenue_per_order double, month date"
    return spark.read.schema(schema).parquet(path).select(
        "week", "month", "total_revenue", "total_orders", "total_users", "revenue_per_order")


# ---------------------------------------------------------------- exploration

def sales_dynamics(spark: SparkSession, tables_dir: str, grains=("day", "week", "month")) -> DataFrame:
    """Orders, rouble revenue and average order value per period, with change.

    Orders are aggregated per day once; all grains roll the daily rows up
    in one aggregation, since counts and sums are additive. Empty periods
    inside each grain's span appear with zeros.
    """
    daily = _rouble_orders(spark, tables_dir).groupBy(F.col("created_dt_msk").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_rub").alias("revenue"))
    out = series.rolled_up(daily, "day", grains, {"orders": "bigint", "revenue": "decimal(28,2)"},
                           {"orders": F.lit(0).cast("bigint"), "revenue": F.lit(0).cast("decimal(28,2)")})
    out = out.withColumn("avg_order_value", ratio("revenue", "orders"))
    out = series.with_previous_change(out, "period", ["orders", "revenue"], keys=["grain"])
    return out.select("grain", "period", "orders", "revenue", "avg_order_value", "orders_change", "revenue_change")


def volume_price_divergence(spark: SparkSession, tables_dir: str, grain: str = "week") -> DataFrame:
    """Periods (weeks by default) whose orders rose while average order value fell from the period before."""
    weekly = sales_dynamics(spark, tables_dir, grains=(grain,))
    weekly = weekly.withColumn("prev_avg_order_value", F.lag("avg_order_value").over(Window.orderBy("period")))
    return (weekly.where((F.col("orders_change") > 0) & F.col("prev_avg_order_value").isNotNull()
                         & (F.col("avg_order_value") < F.col("prev_avg_order_value")))
                  .select("period", "orders", "avg_order_value", "orders_change", "prev_avg_order_value")
                  .orderBy("period"))


EVENT_DIMENSIONS = ("event_name_code", "event_type_main", "event_type_description", "city_id", "organizers")


def seasonal_mix(spark: SparkSession, tables_dir: str, dims=("age_limit", "event_type_main")) -> DataFrame:
    """Orders per season and value of each dimension, with the share in the season.

    A dimension is an order column (such as ``age_limit``) or an event
    column (such as ``event_type_main``); values are reported as text. Event
    dimensions are counted per (event, season) first and then joined to the
    event lookup, so an event with many orders is one row in that join.
    """
    unknown = [d for d in dims if d not in ORDER_COLUMNS and d not in EVENT_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}")
    order_dims = [d for d in dims if d in ORDER_COLUMNS and d != "event_id"]
    event_dims = [d for d in dims if d not in order_dims]
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["event_id", "created_dt_msk", *order_dims])
    orders = orders.withColumn("season", season("created_dt_msk"))
    parts = [orders.groupBy("season", F.col(d).cast("string").alias("value"))
                   .agg(F.count(F.lit(1)).alias("orders")).withColumn("dimension", F.lit(d))
             for d in order_dims]
    if event_dims:
        per_event = orders.groupBy("event_id", "season").agg(F.count(F.lit(1)).alias("_n"))
        joined = per_event.join(_events(spark, tables_dir, *[d for d in event_dims if d != "event_id"]),
                                "event_id", "left")
        parts += [joined.groupBy("season", F.col(d).cast("string").alias("value"))
                        .agg(F.sum("_n").cast("bigint").alias("orders")).withColumn("dimension", F.lit(d))
                  for d in event_dims]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    total = F.sum("orders").over(Window.partitionBy("dimension", "season"))
    return both.select("dimension", "season", "value", "orders", ratio(F.col("orders"), total).alias("share"))


def category_trend(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Orders per event type and period over the full period grid, with growth.

    ``grain`` is day, week, month (default) or quarter; the period column is
    named after it.
    """
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["event_id", "created_dt_msk"])
    per_event = orders.groupBy("event_id", period_start("created_dt_msk", grain).alias(grain)).agg(
        F.count(F.lit(1)).alias("_n"))
    ev = _events(spark, tables_dir, "event_type_main")
    agg = (per_event.join(ev, "event_id", "left").groupBy("event_type_main", grain)
                    .agg(F.sum("_n").cast("bigint").alias("orders")))
    grid = series.zero_filled(agg, grain, grain, {"orders": F.lit(0).cast("bigint")}, keys=["event_type_main"])
    w = Window.partitionBy("event_type_main").orderBy(grain)
    return grid.withColumn("growth", relative_change(F.col("orders"), F.lag("orders").over(w))).select(
        "event_type_main", grain, "orders", "growth")


def average_check_shift(spark: SparkSession, tables_dir: str, base: str = "summer",
                        other: str = "autumn") -> DataFrame:
    """Average order value and revenue per ticket in two seasons per event type."""
    orders = _rouble_orders(spark, tables_dir, "event_id", "tickets_count").withColumn("season", season("created_dt_msk"))
    orders = orders.where(F.col("season").isin(base, other))
    s, r, t = F.col("season"), F.col("revenue_rub"), F.col("tickets_count")
    aggs = []
    for tag, name in (("b", base), ("o", other)):
        aggs += [F.sum(F.when(s == name, r)).alias(f"_rev_{tag}"), F.count(F.when(s == name, r)).alias(f"_n_{tag}"),
                 F.sum(F.when(s == name, t)).alias(f"_tix_{tag}")]
    per_event = orders.groupBy("event_id").agg(*aggs)
    ev = _events(spark, tables_dir, "event_type_main")
    by_type = per_event.join(ev, "event_id", "left").groupBy("event_type_main").agg(
        *[F.sum(c).alias(c) for c in per_event.columns if c != "event_id"])
    out = by_type.select(
        "event_type_main",
        ratio("_rev_b", "_n_b").alias("avg_check_base"), ratio("_rev_o", "_n_o").alias("avg_check_other"),
        ratio("_rev_b", "_tix_b").alias("ticket_revenue_base"), ratio("_rev_o", "_tix_o").alias("ticket_revenue_other"))
    def change(o, b):
        return F.try_divide(F.col(o), F.col(b)) - F.lit(1.0)

    return out.select("event_type_main", "avg_check_base", "avg_check_other",
                      change("avg_check_other", "avg_check_base").alias("check_change"),
                      "ticket_revenue_base", "ticket_revenue_other",
                      change("ticket_revenue_other", "ticket_revenue_base").alias("ticket_revenue_change"))


def user_activity(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Active buyers, orders and orders per active buyer per day (or ``grain``).

    The period column is named after the grain. Active buyers are distinct
    per period, so each grain counts them afresh rather than adding days.
    """
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["user_id", "created_dt_msk"])
    return (orders.groupBy(period_start("created_dt_msk", grain).alias(grain)).agg(
                F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("orders"))
                  .withColumn("orders_per_user", ratio("orders", "active_users")))


def regional_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, orders, users and rouble revenue per region, with shares of all orders.

    Orders are reduced per (event, user), which keeps both distinct counts
    exact, before the geography lookup is joined. Event, city and region
    keys are unique, so the join neither drops nor repeats orders and the
    totals of all orders equal the sums over the regions: the shares come
    from a window over the small region table, not from a second pass.
    """
    orders = _rouble_orders(spark, tables_dir, "event_id", "user_id")
    pre = orders.groupBy("event_id", "user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue_rub").alias("_rev"))
    geo = _geo_lookup(spark, tables_dir, "region_name")
    out = pre.join(geo, "event_id", "left").groupBy("region_name").agg(
        F.count_distinct("event_id").alias("events"), F.sum("_n").cast("bigint").alias("orders"),
        F.count_distinct("user_id").alias("users"), F.sum("_rev").cast("decimal(28,2)").alias("revenue"))
    whole = Window.partitionBy()
    return out.select("region_name", "events", "orders", "users", "revenue",
                      ratio(F.col("orders"), F.sum("orders").over(whole)).alias("orders_share"),
                      ratio(F.col("revenue"), F.sum("revenue").over(whole)).alias("revenue_share"))


BASE_PERIOD = (dt.date(2024, 6, 1), dt.date(2024, 8, 31))
OTHER_PERIOD = (dt.date(2024, 9, 1), dt.date(2024, 10, 31))


def regional_growth(spark: SparkSession, tables_dir: str, base=BASE_PERIOD, other=OTHER_PERIOD) -> DataFrame:
    """Regions ranked by order growth from the base to the other period."""
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["event_id", "created_dt_msk"])
    d = F.col("created_dt_msk")
    per_event = orders.groupBy("event_id").agg(
        F.count_if(d.between(F.lit(base[0]), F.lit(base[1]))).alias("_b"),
        F.count_if(d.between(F.lit(other[0]), F.lit(other[1]))).alias("_o"))
    geo = _geo_lookup(spark, tables_dir, "region_name")
    out = (per_event.join(geo, "event_id", "left").groupBy("region_name")
                    .agg(F.sum("_b").cast("bigint").alias("orders_base"), F.sum("_o").cast("bigint").alias("orders_other"))
                    .where((F.col("orders_base") + F.col("orders_other")) > 0))
    out = out.withColumn("growth", F.try_divide(F.col("orders_other").cast("double"),
                                                F.col("orders_base").cast("double")) - F.lit(1.0))
    return out.withColumn("growth_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("growth"))).cast("int"))


def partner_efficiency(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each partner's share of events, orders and rouble revenue; flags weak revenue per event.

    One aggregation with grouping sets gives the per-partner measures and
    the distinct events over all orders (partners share events, so that
    total is not a sum); the totals reach each partner row through a window
    over the small result.
    """
    orders = _rouble_orders(spark, tables_dir, "service_name", "event_id")
    agg = orders.groupingSets([["service_name"], []], "service_name").agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").cast("decimal(28,2)").alias("revenue"), F.grouping_id().alias("_gid"))
    whole = Window.partitionBy()

    def total(c):
        return F.max(F.when(F.col("_gid") == 1, F.col(c))).over(whole)

    out = agg.select("_gid", "service_name", "events", "orders", "revenue",
                     ratio(F.col("events"), total("events")).alias("event_share"),
                     ratio(F.col("orders"), total("orders")).alias("order_share"),
                     ratio(F.col("revenue"), total("revenue")).alias("revenue_share"))
    out = out.where(F.col("_gid") == 0).drop("_gid")
    out = out.withColumn("efficiency", F.try_divide(F.col("revenue_share"), F.col("event_share")))
    return out.withColumn("flagged", F.col("efficiency") < F.lit(threshold))


def order_intervals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and device: orders and mean days between consecutive orders."""
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["user_id", "device_type_canonical", "created_ts_msk"])
    return cohorts.order_intervals(orders, "user_id", "created_ts_msk", "device_type_canonical")


def revenue_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments, quartiles and a Jarque-Bera check of rouble revenue per device."""
    orders = store.materialize(_rouble_orders(spark, tables_dir, "device_type_canonical").select("device_type_canonical", "revenue_rub"))
    return stats.distribution_summary(orders, "revenue_rub", "device_type_canonical")


def revenue_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of rouble order revenue.

    The bin bounds are the minimum and maximum revenue, which copies of an
    order cannot change, so they are read from the clean rows before
    de-duplication (a scan without a shuffle); only the counts pass
    de-duplicates.
    """
    return stats.equal_width_histogram(_rouble_orders(spark, tables_dir), "revenue_rub", bins,
                                       bounds_source=_rouble_orders(spark, tables_dir, distinct=False))


def device_revenue_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of rouble order revenue, mobile against desktop."""
    return stats.welch_t_test(_rouble_orders(spark, tables_dir, "device_type_canonical"), "revenue_rub", "device_type_canonical",
                              "mobile", "desktop")


SINGLE_DEVICE_COLUMNS = ["user_id", "device_type_canonical", "created_ts_msk"]


def single_device_users(orders: DataFrame) -> DataFrame:
    """Per user seen on exactly one device: the device, orders and mean gap in days.

    One aggregation keyed by user: a user is single-device when the least
    and greatest device agree.
    """
    per_user = orders.groupBy("user_id").agg(
        F.min("device_type_canonical").alias("_dmin"), F.max("device_type_canonical").alias("_dmax"),
        F.count(F.lit(1)).alias("orders"),
        F.timestamp_diff("MICROSECOND", F.min("created_ts_msk"), F.max("created_ts_msk")).alias("_span"))
    return (per_user.where(F.col("_dmin") == F.col("_dmax"))
                    .select("user_id", F.col("_dmin").alias("device_type_canonical"), "orders",
                            F.when(F.col("orders") > 1, F.col("_span").cast("double") / (F.col("orders") - 1)
                                   / 86400e6).alias("mean_interval_days")))


def device_order_counts_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of orders per user, mobile-only against desktop-only users."""
    users = single_device_users(clean_orders(_t(spark, tables_dir, "ticket_purchases"), SINGLE_DEVICE_COLUMNS))
    return stats.welch_t_test(users, "orders", "device_type_canonical", "mobile", "desktop")


def device_interval_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of repeat buyers' mean days between orders, mobile against desktop."""
    users = single_device_users(clean_orders(_t(spark, tables_dir, "ticket_purchases"), SINGLE_DEVICE_COLUMNS))
    users = users.where(F.col("orders") >= 2)
    return stats.welch_t_test(users, "mean_interval_days", "device_type_canonical", "mobile", "desktop")


def device_tests_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: do mobile users order more than desktop users, and do their order intervals differ?

    Users seen on several devices, in whatever region, are left out. Orders
    are tested one-sided, mean days between a user's orders two-sided. Orders
    of unknown regions form a region of their own.
    """
    orders = clean_orders(_t(spark, tables_dir, "ticket_purchases"), ["event_id", *SINGLE_DEVICE_COLUMNS])
    device, when = F.col("device_type_canonical"), F.col("created_ts_msk")
    users = (orders.join(_geo_lookup(spark, tables_dir, "region_name"), "event_id", "left")
             .groupBy("user_id", "region_name", device)
             .agg(F.count("*").alias("orders"), F.timestamp_diff("MICROSECOND", F.min(when), F.max(when)).alias("_span")))
    of_user = Window.partitionBy("user_id")
    users = users.withColumns({"_first": F.min(device).over(of_user), "_last": F.max(device).over(of_user)})
    users = store.materialize(users.where("_first = _last").select(
        "region_name", device, "orders",
        F.when(F.col("orders") > 1, F.col("_span") / 86400e6 / (F.col("orders") - 1)).alias("interval_days")))
    tests = [stats.welch_t_test(users, measure, "device_type_canonical", "mobile", "desktop", by=["region_name"],
                                alternative=alternative)
             .withColumns({"measure": F.lit(measure), "alternative": F.lit(alternative)})
             for measure, alternative in (("orders", "greater"), ("interval_days", "two-sided"))]
    return tests[0].unionByName(tests[1]).select("measure", "region_name", "alternative", *stats.WELCH_COLUMNS)
