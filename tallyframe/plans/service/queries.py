"""Pet-walking service operations: typing the walk export, headline KPIs,
service and demand trends, channels, map density, district staffing and the
dashboard mart.

An inquiry is any ``walk_requests`` row; it is an order unless its status is
'inquiry'; an order is 'completed' or 'unclosed' (no walker found). Walks
come from a spreadsheet export (``walk_visits``) with text dates and prices;
``ingest_walks`` types them and attaches each walk's request.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import GRAINS, period_start, ratio
from tallyframe.operators import cleaning, series
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.session import job_dir
from tallyframe.sources import store
from tallyframe.sources.tables import SCHEMAS, read_table, table_rows

WALK_COLUMNS = ["request_id", "walk_date", "walker_id", "duration_min", "revenue", "lat", "lon", "city", "district",
                "client_id"]
RAW_VISIT_COLUMNS = [f.name for f in SCHEMAS["walk_visits"].fields]
CHANNELS = ("app", "messenger_a", "messenger_b", "phone", "site_chat")

_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
_MONEY_TEXT = r"^[0-9]+(,[0-9]{1,2})?$"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def parse_day_month_year(text: Column) -> Column:
    """A ``dd.mm.yyyy`` text as a date; NULL unless it is a real calendar date."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "dd.MM.yyyy"))


def parse_money(text: Column) -> Column:
    """Roubles written with a decimal comma and spaced thousands, as decimal(18,2).

    All white space (including no-break spaces) is removed first; the rest
    must be digits with at most two decimals after a comma, else NULL. So is
    an amount too long for the type.
    """
    bare = F.regexp_replace(text, r"[\s\u00a0\u202f]", "")
    return F.when(bare.rlike(_MONEY_TEXT), F.regexp_replace(bare, ",", ".").try_cast("decimal(18,2)"))


def tagged_walks(visits: DataFrame, requests: DataFrame, request_rows: int | None = None) -> DataFrame:
    """Distinct export rows, typed, with their request and a ``reason`` when bad.

    Pasted repeats (rows equal in every raw field) are dropped first. A row
    is bad when its date or price does not parse, or its request is unknown.
    ``request_rows`` bounds the request lookup for the broadcast check.
    """
    req = broadcast_if_small(requests.select("request_id", "city", "district", "client_id")
                                     .dropDuplicates(["request_id"]).withColumn("_known", F.lit(True)),
                             rows=request_rows)
    distinct = visits.select(*RAW_VISIT_COLUMNS).dropDuplicates()
    typed = (distinct.withColumn("_date", parse_day_month_year(F.col("walk_date")))
                     .withColumn("revenue", parse_money(F.col("price")))
                     .join(req, "request_id", "left"))
    rules = [("bad_date", F.col("_date").isNull()), ("bad_price", F.col("revenue").isNull()),
             ("unknown_request", F.col("_known").isNull())]
    return cleaning.tag_rows(typed, rules).drop("_known")


def ingest_walks(visits: DataFrame, requests: DataFrame, request_rows: int | None = None) -> DataFrame:
    """Typed walks with city, district and client of their request; bad rows left out."""
    good = tagged_walks(visits, requests, request_rows).where(F.col(cleaning.REASON).isNull())
    return good.drop("walk_date").withColumnRenamed("_date", "walk_date").select(*WALK_COLUMNS)


def _walks(spark, tables_dir) -> DataFrame:
    return ingest_walks(_t(spark, tables_dir, "walk_visits"), _t(spark, tables_dir, "walk_requests"),
                        table_rows(spark, tables_dir, "walk_requests"))


def visits_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the walk export and commit the walk table and the quarantine in one pass.

    The committed table is partitioned by ``status``: ``clean`` rows carry the
    typed walk columns, ``quarantine`` rows the raw text fields and the
    ``reason``.
    """
    tagged = tagged_walks(_t(spark, tables_dir, "walk_visits"), _t(spark, tables_dir, "walk_requests"),
                          table_rows(spark, tables_dir, "walk_requests"))
    table = tagged.select(
        *[F.col(c) for c in ("request_id", "walker_id", "duration_min", "revenue", "lat", "lon", "city", "district",
                             "client_id")],
        F.col("_date").alias("walk_date"), F.col("walk_date").alias("raw_walk_date"), F.col("price").alias("raw_price"),
        "reason", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"))
    path = job_dir(spark, "walk_visits", tables_dir)
    version = store.commit_table(table, path, partition_by=["status"])
    return store.read_version(spark, path, version).where(F.col("status") == "clean").select(*WALK_COLUMNS)


# ---------------------------------------------------------------- KPIs and trends

def kpi_summary(spark: SparkSession, tables_dir: str, period=None, cities=None) -> DataFrame:
    """Revenue, clients, orders served, average check, walkers and services.

    One row per city and one with city NULL for all cities, from a single
    rollup; distinct counts are computed at each level, never summed.
    Optional ``period = (from, to)`` on walk_date and ``cities`` filters.
    """
    walks = _walks(spark, tables_dir)
    if period is not None:
        walks = walks.where(F.col("walk_date").between(F.lit(period[0]), F.lit(period[1])))
    if cities is not None:
        walks = walks.where(F.col("city").isin(*cities))
    out = walks.rollup("city").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.count_distinct("client_id").alias("clients"),
        F.count_distinct("request_id").alias("orders_served"), F.count_distinct("walker_id").alias("walkers"),
        F.count(F.lit(1)).alias("services"))
    return out.select("city", "revenue", "clients", "orders_served", ratio("revenue", "orders_served").alias("avg_check"),
                      "walkers", "services")


def kpi_summary_period(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 1, 1),
                       last_day: dt.date = dt.date(2026, 5, 31), cities=None) -> DataFrame:
    """The KPIs of :func:`kpi_summary` for walks from ``first_day`` to ``last_day`` in ``cities``.

    The row for all chosen cities together, with city NULL, is there even if
    no walk matches.
    """
    walks = _walks(spark, tables_dir).where(F.col("walk_date").between(F.lit(first_day), F.lit(last_day)))
    if cities is not None:
        walks = walks.where(F.col("city").isin(*cities))
    measures = [F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                F.count_distinct("client_id").alias("clients"), F.count_distinct("request_id").alias("orders_served"),
                F.count_distinct("walker_id").alias("walkers"), F.count(F.lit(1)).alias("services")]
    per_city = walks.where(F.col("city").isNotNull()).groupBy("city").agg(*measures)
    together = walks.agg(*measures).withColumn("city", F.lit(None).cast("string"))
    return per_city.unionByName(together).select(
        "city", "revenue", "clients", "orders_served", ratio("revenue", "orders_served").alias("avg_check"),
        "walkers", "services")


def fulfilment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders against recorded walks: what is missing, what is unexpected, and the wait for the first walk.

    One row per request that was ordered or has a walk. ``wait_days`` is
    negative if the first walk is dated before the request. Walks are summed
    per request before the join, so a long order adds one row to it.
    """
    walks = _walks(spark, tables_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_walks"), F.sum("revenue").alias("_revenue"), F.min("walk_date").alias("first_walk"))
    walked = F.col("_walks").isNotNull()
    outcome = (F.when(F.col("status") == "completed", F.when(walked, "served").otherwise("missing_walks"))
                .otherwise(F.when(walked, "unexpected_walks").otherwise("not_served")))
    return (_t(spark, tables_dir, "walk_requests").join(walks, "request_id", "left")
            .where((F.col("status") != "inquiry") | walked)
            .select("request_id", "city", "district", "order_type", "status",
                    F.coalesce("_walks", F.lit(0)).cast("bigint").alias("walks"),
                    F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), "first_walk",
                    F.datediff("first_walk", F.to_date("request_ts")).alias("wait_days"), outcome.alias("outcome")))


def service_dynamics(spark: SparkSession, tables_dir: str, grains=GRAINS) -> DataFrame:
    """Revenue and completed services per day, week, month and quarter."""
    daily = _walks(spark, tables_dir).groupBy(F.col("walk_date").alias("day")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("services"))
    out = series.rolled_up(daily, "day", grains, {"revenue": "decimal(28,2)", "services": "bigint"},
                           {"revenue": F.lit(0).cast("decimal(28,2)"), "services": F.lit(0).cast("bigint")})
    return out.select("grain", "period", "revenue", "services")


def _orders(requests: DataFrame) -> Column:
    return F.col("status") != F.lit("inquiry")


def demand_dynamics(spark: SparkSession, tables_dir: str, grains=GRAINS) -> DataFrame:
    """Inquiries, orders and unclosed orders per period, with the unclosed share."""
    req = _t(spark, tables_dir, "walk_requests")
    daily = req.groupBy(F.to_date("request_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("inquiries"), F.count_if(_orders(req)).alias("orders"),
        F.count_if(F.col("status") == "unclosed").alias("unclosed"))
    zero = F.lit(0).cast("bigint")
    out = series.rolled_up(daily, "day", grains, {"inquiries": "bigint", "orders": "bigint", "unclosed": "bigint"},
                           {"inquiries": zero, "orders": zero, "unclosed": zero})
    return out.select("grain", "period", "inquiries", "orders", "unclosed",
                      ratio("unclosed", "orders").alias("unclosed_share"))


def order_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and share per order type."""
    req = _t(spark, tables_dir, "walk_requests")
    out = req.where(_orders(req)).groupBy("order_type").agg(F.count(F.lit(1)).alias("orders"))
    return out.withColumn("share", ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy())))


def channel_pivot(spark: SparkSession, tables_dir: str, channels=CHANNELS, grain: str = "month") -> DataFrame:
    """Inquiries per period and channel as columns, with 'other' and a total.

    ``grain`` is day, week (Monday start), month or quarter; the period
    column is named after it. The pivot is one aggregation of conditional
    counts (the channel values are given, so no pass discovers them);
    periods without requests inside the span appear with zeros.
    """
    req = _t(spark, tables_dir, "walk_requests")
    agg = req.groupBy(period_start(F.to_date("request_ts"), grain).alias(grain)).agg(
        *[F.count_if(F.col("channel") == F.lit(c)).alias(c) for c in channels], F.count(F.lit(1)).alias("total"))
    zero = F.lit(0).cast("bigint")
    filled = series.zero_filled(agg, grain, grain, {c: zero for c in (*channels, "total")})
    other = F.col("total") - sum((F.col(c) for c in channels), F.lit(0).cast("bigint"))
    return filled.select(grain, *[F.col(c).cast("bigint").alias(c) for c in channels],
                         other.cast("bigint").alias("other"), F.col("total").cast("bigint").alias("total"))


def channel_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: inquiry-to-order, order-to-completion and overall rates."""
    req = _t(spark, tables_dir, "walk_requests")
    out = req.groupBy("channel").agg(F.count(F.lit(1)).alias("inquiries"), F.count_if(_orders(req)).alias("orders"),
                                     F.count_if(F.col("status") == "completed").alias("completed"))
    return out.select("channel", "inquiries", "orders", "completed", ratio("orders", "inquiries").alias("order_rate"),
                      ratio("completed", "orders").alias("completion_rate"),
                      ratio("completed", "inquiries").alias("overall_rate"))


def service_density(spark: SparkSession, tables_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """Walks, revenue and clients per map cell of ``cell_deg`` degrees."""
    walks = _walks(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cell = F.lit(float(cell_deg))
    return walks.groupBy("city", F.floor(F.col("lat") / cell).cast("bigint").alias("cell_lat"),
                         F.floor(F.col("lon") / cell).cast("bigint").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("walks"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("client_id").alias("clients"))


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and district: walks and walkers, orders and unclosed orders.

    Each table is aggregated on its own and the two small results are
    outer-joined, so an order with many walks counts once.
    """
    walks = _walks(spark, tables_dir).groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("walks"), F.count_distinct("walker_id").alias("walkers"))
    req = _t(spark, tables_dir, "walk_requests")
    orders = req.groupBy("city", "district").agg(F.count_if(_orders(req)).alias("orders"),
                                                 F.count_if(F.col("status") == "unclosed").alias("unclosed"))
    a, b = walks.alias("a"), orders.alias("b")
    cond = [F.col("a.city").eqNullSafe(F.col("b.city")), F.col("a.district").eqNullSafe(F.col("b.district"))]
    joined = a.join(b, cond, "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(F.coalesce("a.city", "b.city").alias("city"), F.coalesce("a.district", "b.district").alias("district"),
                         F.coalesce("walks", zero).alias("walks"), F.coalesce("walkers", zero).alias("walkers"),
                         F.coalesce("orders", zero).alias("orders"), F.coalesce("unclosed", zero).alias("unclosed"))


def understaffed_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts with a high unclosed rate or no walker, ranked by unclosed rate."""
    s = district_summary(spark, tables_dir)
    whole = Window.partitionBy()
    s = s.select("city", "district", ratio("orders", "walkers").alias("orders_per_walker"),
                 ratio("unclosed", "orders").alias("unclosed_rate"), "walkers", "orders",
                 ratio(F.sum("unclosed").over(whole), F.sum("orders").over(whole)).alias("overall_rate"))
    flagged = ((F.col("walkers") == 0) & (F.col("orders") > 0)) | (F.col("unclosed_rate") > F.col("overall_rate"))
    return s.select("city", "district", "orders_per_walker", "unclosed_rate", "overall_rate",
                    F.coalesce(flagged, F.lit(False)).alias("flagged"),
                    F.rank().over(Window.orderBy(F.desc_nulls_last("unclosed_rate"))).cast("int").alias("rank"))


def worker_load(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Per walker and period: walks, active days, walks per active day and minutes.

    ``grain`` is day, week (Monday start), month or quarter; the period
    column is named after it.
    """
    walks = _walks(spark, tables_dir).where(F.col("walker_id").isNotNull())
    out = walks.groupBy("walker_id", period_start("walk_date", grain).alias(grain)).agg(
        F.count(F.lit(1)).alias("walks"), F.count_distinct("walk_date").alias("active_days"),
        F.sum("duration_min").cast("bigint").alias("minutes"))
    return out.select("walker_id", grain, "walks", "active_days", ratio("walks", "active_days").alias("walks_per_day"),
                      "minutes")


# ---------------------------------------------------------------- dashboard mart

MART_COLUMNS = ["grain", "period", "city", "revenue", "services", "clients", "walkers", "inquiries", "orders",
                "unclosed"]


def _newly_seen(walks: DataFrame, who: str) -> DataFrame:
    """Per day and city, how many ``who`` are seen for the first time in each grain's period: in the city, and anywhere.

    Adding these up over a period counts everyone once. Each row is compared
    only with the one before it, so it need not be repeated for every grain.
    """
    seen = walks.where(F.col(who).isNotNull()).select("day", "city", who).distinct()
    # within a struct, a missing day differs from there being no day before
    before = {"anywhere": F.lag(F.struct("day")).over(Window.partitionBy(who).orderBy("day", "city")),
              "in_city": F.lag(F.struct("day")).over(Window.partitionBy(who, "city").orderBy("day"))}
    return seen.withColumns(before).groupBy("day", "city").agg(*[
        F.count_if(F.col(level).isNull() | ~period_start(F.col(level)["day"], g).eqNullSafe(period_start("day", g))).alias(f"{who}_{level}_{g}")
        for level in before for g in GRAINS])


def dashboard_mart(walks: DataFrame, requests: DataFrame) -> DataFrame:
    """Service and demand measures per grain, period and city (NULL city = all).

    Walks and requests are first added up per day and city. Only these rows
    are repeated for the grains. Clients and walkers count on the first day on
    which a period sees them, separately for each city and for all, so every
    level has its own distinct counts.
    """
    walks = store.materialize(walks.select(F.col("walk_date").alias("day"), "city", "revenue", "client_id", "walker_id"))
    parts = [
        walks.groupBy("day", "city").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("services")),
        _newly_seen(walks, "client_id"),
        _newly_seen(walks, "walker_id"),
        requests.groupBy(F.to_date("request_ts").alias("day"), "city").agg(
            F.count("*").alias("inquiries"), F.count_if(F.col("status") != "inquiry").alias("orders"),
            F.count_if(F.col("status") == "unclosed").alias("unclosed"))]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    new = [f"{who}_{level}" for who in ("client_id", "walker_id") for level in ("anywhere", "in_city")]
    periods = F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), period_start("day", g).alias("period"),
                                          *[F.col(f"{c}_{g}").alias(c) for c in new]) for g in GRAINS]))

    def added(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def distinct(who: str) -> Column:
        return F.when(F.grouping("city") == 1, added(f"{who}_anywhere")).otherwise(added(f"{who}_in_city"))

    return (days.select("city", "revenue", "services", "inquiries", "orders", "unclosed", periods)
            .groupingSets([["grain", "period", "city"], ["grain", "period"]], "grain", "period", "city").agg(
        added("revenue").cast("decimal(28,2)").alias("revenue"), distinct("client_id").alias("clients"), distinct("walker_id").alias("walkers"),
        *[added(c).alias(c) for c in ("services", "inquiries", "orders", "unclosed")]).select(*MART_COLUMNS))


def dashboard_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard mart partitioned by grain; a refresh replaces only its grains."""
    mart = dashboard_mart(_walks(spark, tables_dir), _t(spark, tables_dir, "walk_requests"))
    path = job_dir(spark, "walk_dashboard_mart", tables_dir)
    store.publish_partitions(mart, path, ["grain"])
    schema = ("period date, city string, revenue decimal(28,2), services bigint, clients bigint, walkers bigint, "
              "inquiries bigint, orders bigint, unclosed bigint, grain string")
    return spark.read.schema(schema).parquet(path).select(*MART_COLUMNS)
