"""Hand-computed cases for the ticket-sales reports on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.plans.ticketing import queries as q

D = dt.date


def order(order_id, user="u1", day=D(2024, 6, 3), event=1, currency="rub", device="mobile", revenue="10.00",
          tickets=1, age=0, partner="p1"):
    """One made-up order row with the 13 order columns."""
    ts = dt.datetime.combine(day, dt.time(12, 0)) if day else None
    rev = Decimal(revenue) if revenue is not None else None
    return (order_id, user, day, ts, event, "нет", age, currency, device, rev, partner, tickets, Decimal("100.00"))


def test_truncated_orders_per_user(spark, tables):
    write, folder = tables
    rows = [order(i, user="a" if i < 4 else "b") for i in range(7)]
    write("ticket_purchases", rows)
    r = q.unit_economics(spark, folder).collect()[0]
    assert r["total_orders"] == 7 and r["total_users"] == 2
    assert r["avg_user_orders"] == 3 and r["avg_user_orders_exact"] == 3.5


def test_null_revenue_counts_as_order(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, revenue="10.00"), order(2, revenue=None)])
    assert q.unit_economics(spark, folder).collect()[0]["avg_revenue_per_order"] == 10.0
    assert q.weekly_dynamics(spark, folder).collect()[0]["revenue_per_order"] == 5.0


def test_partial_weeks_start_on_monday(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, day=D(2024, 6, 1)), order(2, day=D(2024, 6, 2)), order(3, day=D(2024, 6, 3))])
    got = {r["week"]: r["total_orders"] for r in q.weekly_dynamics(spark, folder).collect()}
    assert got == {D(2024, 5, 27): 2, D(2024, 6, 3): 1}


def test_cohort_sparse_cells_and_rates(spark, tables):
    write, folder = tables
    rows = [order(1, "a"), order(2, "b"), order(3, "c"), order(4, "a", day=D(2024, 6, 17)),
            order(5, "a", day=D(2024, 6, 18))]
    write("ticket_purchases", rows)
    got = {(r["week_offset"]): (r["users_returned"], r["cohort_size"], r["retention_rate"])
           for r in q.cohort_retention(spark, folder).collect()}
    assert got == {0: (3, 3, 100.0), 2: (1, 3, 33.33)}


def test_cohort_across_year_boundary(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, day=D(2024, 12, 23)), order(2, day=D(2024, 12, 30))])
    elapsed = sorted(r["week_offset"] for r in q.cohort_retention(spark, folder).collect())
    iso = sorted(r["week_offset"] for r in q.cohort_retention(spark, folder, offset="iso_week").collect())
    assert elapsed == [0, 1]
    assert iso == [-51, 0]


def test_cohort_starts_after_currency_filter(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, currency="kzt"), order(2, day=D(2024, 6, 10))])
    assert [r["cohort_week"] for r in q.cohort_retention(spark, folder).collect()] == [D(2024, 6, 10)]


def test_key_counts_treat_null_per_table(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1), order(1), order(None)])
    write("ticket_events", [(1, "e", "t", "d", 1, "o"), (1, "e", "t", "d", 1, "o"), (None, "e", "t", "d", 1, "o")])
    got = {r["table_name"]: (r["total_count"], r["distinct_count"]) for r in q.key_uniqueness(spark, folder).collect()}
    assert got == {"ticket_purchases": (2, 1), "ticket_events": (3, 1)}


def test_revenue_share_rounds_half_away_from_zero(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, device="mobile", revenue="1.00"), order(2, device="desktop", revenue="15.00")])
    got = {r["device_type_canonical"]: r["revenue_share"] for r in q.device_revenue_share(spark, folder).collect()}
    assert got == {"mobile": 0.063, "desktop": 0.938}


def test_duplicate_event_key_multiplies_revenue(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, revenue="100.00")])
    write("ticket_events", [(1, "e", "t", "d", 1, "o"), (1, "e", "t", "d", 1, "o")])
    r = q.event_type_economics(spark, folder).collect()[0]
    assert r["total_revenue"] == Decimal("200.00") and r["revenue_share"] == 2.0


def _geo_tables(write):
    write("ticket_events", [(1, "e1", "t", "d", 1, "o"), (2, "e2", "t", "d", 2, "o"), (3, "e3", "t", "d", 3, "o")])
    write("ticket_cities", [(1, "c1", 1), (2, "c2", 2), (3, "c3", 3)])
    return write("ticket_regions", [(1, "r1"), (2, "r2"), (3, "r3")])


def test_top_k_puts_null_revenue_first(spark, tables):
    write, folder = tables
    _geo_tables(write)
    write("ticket_purchases", [order(1, event=1, revenue="10.00"), order(2, event=2, revenue="5.00"),
                               order(3, event=3, revenue=None)])
    got = [(r["region_name"], r["total_revenue"]) for r in q.top_regions(spark, folder, k=2).collect()]
    assert got == [("r3", None), ("r1", Decimal("10.00"))]


def test_orphan_event_with_no_tickets(spark, tables):
    write, folder = tables
    _geo_tables(write)
    write("ticket_purchases", [order(1, event=99, tickets=0)])
    rows = q.top_regions(spark, folder).collect()
    assert len(rows) == 1 and rows[0]["region_name"] is None and rows[0]["one_ticket_cost"] is None


def test_rate_gap_uses_latest_earlier_quote(spark, tables):
    write, folder = tables
    write("fx_rates", [(D(2024, 6, 7), "kzt", 100, Decimal("20.0000"))])
    write("ticket_purchases", [order(1, day=D(2024, 6, 6), currency="kzt", revenue="1000.00"),
                               order(2, day=D(2024, 6, 9), currency="kzt", revenue="1000.00"),
                               order(3, day=D(2024, 6, 9), currency="rub", revenue="7.00")])
    got = {r["order_id"]: (r["rate_used"], r["revenue_rub"]) for r in q.revenue_in_roubles(spark, folder).collect()}
    assert got == {1: (None, None), 2: (Decimal("0.200000"), Decimal("200.00")),
                   3: (Decimal("1.000000"), Decimal("7.00"))}


def test_mean_interval_telescopes(spark, tables):
    write, folder = tables
    write("ticket_purchases", [order(1, "a", day=D(2024, 6, 1)), order(2, "a", day=D(2024, 6, 3)),
                               order(3, "a", day=D(2024, 6, 7)), order(4, "b")])
    got = {r["user_id"]: r["mean_interval_days"] for r in q.order_intervals_report(spark, folder).collect()}
    assert got == {"a": 3.0, "b": None}


def test_empty_table_profiles(spark, tables):
    write, folder = tables
    write("ticket_purchases", [])
    c = q.order_completeness(spark, folder).collect()
    assert len(c) == 1 and all(v == 0 for v in c[0])
    r = q.order_date_range(spark, folder).collect()
    assert len(r) == 1 and r[0]["first_date"] is None and r[0]["last_date"] is None
    assert q.revenue_summary(spark, folder).count() == 0


def test_clean_orders_quarantines_bad_rows(spark, tables):
    write, folder = tables
    rows = [order(1), order(1), order(2, revenue=None), order(3, tickets=-1), order(4, currency="usd"),
            order(5, day=D(2024, 5, 31)), order(6, revenue="-5.00", tickets=0)]
    write("ticket_purchases", rows)
    clean = q.clean_orders_job(spark, folder)
    assert sorted(r["order_id"] for r in clean.collect()) == [1, 6]
    from tallyframe.session import job_dir
    bad = q.read_quarantine(spark, job_dir(spark, "ticket_orders", folder))
    got = {r["order_id"]: r["reason"] for r in bad.collect()}
    assert got == {2: "null_revenue", 3: "negative_tickets", 4: "unknown_currency", 5: "outside_period"}
    again = q.clean_orders_job(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_merge_replaces_inserts_and_can_be_repeated(spark, tables):
    from tallyframe.sources.tables import SCHEMAS
    write, folder = tables
    path, schema = folder + "/merged", SCHEMAS["ticket_purchases"]
    q.merge_orders(path, spark.createDataFrame([order(1, revenue="1.00"), order(2, revenue="2.00")], schema), 0)
    batch = spark.createDataFrame([order(2, revenue="20.00"), order(3, revenue="3.00"), order(3, revenue="3.00")], schema)
    for _ in range(2):
        q.merge_orders(path, batch, 1)
        got = sorted((r["order_id"], r["revenue"]) for r in q.merged_orders(spark, path).collect())
        assert got == [(1, Decimal("1.00")), (2, Decimal("20.00")), (3, Decimal("3.00"))]


def test_weekly_mart_republish_keeps_other_months(spark, tables):
    from pyspark.sql import functions as F
    from tallyframe.session import job_dir
    from tallyframe.sources import store
    write, folder = tables
    write("ticket_purchases", [order(1, day=D(2024, 6, 3)), order(2, day=D(2024, 7, 1))])
    full = q.weekly_mart_publish_job(spark, folder)
    assert full.count() == 2
    path = job_dir(spark, "ticket_weekly_mart", folder)
    june = full.where(F.col("month") == D(2024, 6, 1)).withColumn("total_orders", F.lit(5).cast("bigint"))
    store.publish_partitions(june.select("week", "total_revenue", "total_orders", "total_users",
                                         "revenue_per_order", "month"), path, ["month"])
    after = {r["month"]: r["total_orders"] for r in
             spark.read.schema("week date, total_orders bigint, month date").parquet(path).collect()}
    assert after == {D(2024, 6, 1): 5, D(2024, 7, 1): 1}


def test_text_export_round_trip_keeps_any_text(spark, tables, tmp_path):
    from tallyframe.sources.tables import SCHEMAS
    from tallyframe.sources.text import read_delimited, write_delimited
    rows = [order(1, revenue=None), *[order(2 + i, partner=text) for i, text in enumerate(
        ['Билеты, "кассы"', "", " ", "\u0001", "\u0001\u0001x", "a\nb\\"])]]
    src = spark.createDataFrame(rows, SCHEMAS["ticket_purchases"])
    write_delimited(src, str(tmp_path / "export"))
    got, rejected = read_delimited(spark, str(tmp_path / "export"), SCHEMAS["ticket_purchases"], rejects_path=str(tmp_path / "bad"))
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0 and rejected.count() == 0


def test_validity_report_counts_each_rule(spark, tables):
    write, folder = tables
    write("ticket_events", [(1, "e", "t", "d", 1, "o")])
    write("ticket_purchases", [order(1), order(1), order(2, revenue="-1.00", event=9), order(3, revenue=None, tickets=0),
                               order(4, day=D(2024, 11, 1))])
    got = {r["rule"]: r["violations"] for r in q.validity_report(spark, folder).collect()}
    assert got == {"negative_revenue": 1, "null_revenue": 1, "date_outside_period": 1, "orphan_event": 1,
                   "repeated_order_id": 2, "zero_tickets": 1}


def test_welch_reference_values_and_symmetry(spark):
    from tallyframe.operators import stats
    rows = [("a", float(x)) for x in (1, 2, 3, 4, 5)] + [("b", float(x)) for x in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "g string, x double")
    ab = stats.welch_t_test(df, "x", "g", "a", "b").collect()[0]
    ba = stats.welch_t_test(df, "x", "g", "b", "a").collect()[0]
    assert ab["t"] == pytest.approx(-1.897367, abs=1e-6)
    assert ab["dof"] == pytest.approx(5.882353, abs=1e-6)
    assert ab["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert ba["t"] == pytest.approx(-ab["t"]) and ba["p_value"] == pytest.approx(ab["p_value"])
    one = stats.welch_t_test(df.where("g = 'b' or x = 1"), "x", "g", "a", "b").collect()[0]
    assert one["t"] is None and one["p_value"] is None and one["significant"] is None


@pytest.mark.parametrize("t,nu,p", [(1.0, 1.0, 0.5), (2.0, 2.0, 0.183503), (2.228139, 10.0, 0.05),
                                    (1.959964, 1e8, 0.05)])
def test_t_tail_probabilities(spark, t, nu, p):
    from tallyframe.functions.stats import t_two_sided_p
    df = spark.createDataFrame([(t, nu)], "t double, nu double")
    assert df.select(t_two_sided_p("t", "nu")).first()[0] == pytest.approx(p, abs=1e-6)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_preview_rows_occur_in_their_tables(spark, folder_name):
    from pyspark.sql import functions as F
    from tallyframe.sources.tables import SCHEMAS
    from tests.conftest import data_dir
    folder = data_dir(folder_name)
    preview = q.preview_samples(spark, folder)
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    for name in ("ticket_purchases", "ticket_events", "ticket_cities"):
        part = preview.where(F.col("table_name") == name)
        rows = part.select(F.from_json("row_json", SCHEMAS[name], opts).alias("r")).select("r.*")
        assert rows.count() == min(10, q._t(spark, folder, name).count())
        assert rows.exceptAll(q._t(spark, folder, name)).count() == 0
