"""Exact quantiles, significance tests, filled tables and merged versions, against values worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest

from tallyframe.functions.stats import chi_square_tail, t_two_sided_p
from tallyframe.operators import stats
from tallyframe.operators.cleaning import median_fill
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.plans.catering import queries as catering
from tallyframe.plans.game import queries as game
from tallyframe.plans.service import queries as service
from tallyframe.plans.ticketing import queries as ticketing
from tallyframe.sources import store

D, TS = dt.date, dt.datetime


def test_quantiles_of_a_group_with_most_rows(spark):
    rows = [("big" if i % 10 else None, float((i * 7919) % 3001)) for i in range(5000)] + [("one", 4.0), ("none", None)]
    got = {r.k: r.quantiles for r in exact_quantiles(spark.createDataFrame(rows, "k string, x double"), "x", ["k"], [0, 0.25, 0.5, 1]).collect()}
    for key in ("big", None):
        values = [x for k, x in rows if k == key]
        quarter = statistics.quantiles(values, n=4, method="inclusive")[0]
        assert got.pop(key) == pytest.approx([min(values), quarter, statistics.median(values), max(values)])
    assert got == {"one": [4.0] * 4}


def test_median_fill_leaves_given_rows_alone(spark):
    rows = [("a", 1, 10.0), ("a", 1, 20.0), ("a", 1, None), ("a", 2, None), ("b", 1, None), (None, 1, None)]
    table = spark.createDataFrame(rows, "k string, n int, x double")
    out = median_fill(table, "x", [["k", "n"], ["k"]], out="y", scale=None, cast="double")
    assert sorted(((r.k or "", r.n, r.y, r.was_filled) for r in out.collect()), key=str) == sorted(
        [("a", 1, 10.0, False), ("a", 1, 20.0, False), ("a", 1, 15.0, True), ("a", 2, 15.0, True),
         ("b", 1, None, False), ("", 1, None, False)], key=str)


def test_tail_probabilities(spark):
    chi = [(1, 3.841459, 0.05), (2, 5.991465, 0.05), (3, 7.814728, 0.05), (10, 18.307038, 0.05), (101, 125.458419, 0.05), (4, 0.0, 1.0)]
    for r in spark.createDataFrame(chi, "k long, x double, p double").withColumn("q", chi_square_tail("x", "k")).collect():
        assert r.q == pytest.approx(r.p, abs=1e-6)
    student = [(1.0, 1.0, 0.5), (2.0, 1.5, 1 - 1.5 / math.sqrt(4.25)), (1000.0, 1.962339, 0.05)]
    for r in spark.createDataFrame(student, "k double, t double, p double").withColumn("q", t_two_sided_p("t", "k")).collect():
        assert r.q == pytest.approx(r.p, abs=1e-6)


def test_one_sided_tests_by_group(spark):
    rows = [("r", "a", 1.0), ("r", "a", 3.0), ("r", "b", 1.0), ("r", "b", 1.0), ("s", "a", 1.0), ("s", "c", 1.0), ("t", "c", 1.0)]
    table = spark.createDataFrame(rows, "k string, g string, x double")
    # equal sizes: t = (2 - 1) / sqrt(2 / 2) = 1 with one degree of freedom, a quarter of which lies above 1
    for alternative, p in (("two-sided", 0.5), ("greater", 0.25), ("less", 0.75)):
        got = {r.k: r for r in stats.welch_t_test(table, "x", "g", "a", "b", by=["k"], alternative=alternative).collect()}
        assert set(got) == {"r", "s"} and got["s"].t is None and got["s"].n_b == 0
        assert got["r"].t == pytest.approx(1) and got["r"].p_value == pytest.approx(p, abs=1e-6)


def game_tables(write):
    write("game_races", [(1, "elf"), (2, "orc")])
    write("game_players", [(i, i in (1, 2, 3, 5), 1 if i < 5 else 2, 1, "RU", 1, D(2024, 1, 1)) for i in range(1, 9)])
    bought = [(1, 30.0), (1, 10.0), (2, 20.0), (5, 5.0), (5, 5.0), (6, 20.0), (7, 0.0), (99, 7.0)]
    return write("game_purchases", [(n, user, 10, amount, D(2024, 5, 1), None) for n, (user, amount) in enumerate(bought)])


def test_races_are_compared_both_ways(spark, tables):
    got = {(r.metric, r.race_name): r for r in game.race_comparison(spark, game_tables(tables[0])).collect()}
    assert len(got) == 6
    elf, orc = got["spend_per_buyer", "elf"], got["spend_per_buyer", "orc"]
    assert (elf.value, elf.baseline_value, elf.uplift) == (30.0, 15.0, 1.0)
    # variances 200 and 50 of two buyers each: t = 15 / sqrt(100 + 25)
    assert elf.t == pytest.approx(15 / math.sqrt(125)) and orc.t == -elf.t and orc.p_value == elf.p_value
    assert (got["avg_purchase", "elf"].value, got["purchases_per_buyer", "orc"].value) == (20.0, 1.5)


def test_influence_of_the_race_on_paying(spark, tables):
    got = {(r.outcome, r.dimension): r for r in game.payment_independence(spark, game_tables(tables[0])).collect()}
    paying = got["payer", "race_id"]
    # three of four against one of four: chi-square 2, Cramer's V sqrt(2 / 8)
    assert (paying.players, paying.groups, paying.dof, paying.significant) == (8, 2, 1, False)
    assert (paying.chi2, paying.cramers_v) == pytest.approx((2.0, 0.5)) and paying.p_value == pytest.approx(0.157299, abs=1e-6)
    assert got["buyer", "race_id"].chi2 == pytest.approx(0) and got["buyer", "race_id"].p_value == pytest.approx(1)
    assert got["payer", "class_id"].chi2 is None and got["payer", "class_id"].p_value is None


def test_places_are_completed(spark, tables):
    def place(i, category, district, hours="10-22", price="low", bill=100.0, seats=10):
        return (i, f"n{i}", category, f"a{i}", district, hours, 55.0, 37.0, 4.0, price, None, bill, 0, seats)

    folder = tables[0]("catering_places", [
        place(1, "cafe", "N", seats=11), place(2, "cafe", "N", price="high", bill=200.0, seats=12), place(3, "cafe", "N", None, None, None, None),
        place(4, "cafe", "S", hours="", bill=None), place(5, "bar", "S", price=None, bill=None, seats=None)])
    got = {r.place_id: tuple(r)[4:] for r in catering.places_complete_job(spark, folder).collect()}
    assert got == {1: ("10-22", "low", 100.0, 11, []), 2: ("10-22", "high", 200.0, 12, []),
                   3: ("unknown", "low", 150.0, 12, ["hours", "price", "middle_avg_bill", "seats"]),
                   4: ("", "low", 150.0, 10, ["middle_avg_bill"]),
                   5: ("10-22", "low", 150.0, 11, ["price", "middle_avg_bill", "seats"])}


def test_device_tests_leave_out_users_of_several_devices(spark, tables):
    write, _ = tables
    write("ticket_regions", [(1, "north"), (2, "south")])
    write("ticket_cities", [(1, "c", 1), (2, "d", 2)])
    write("ticket_events", [(n, "e", "t", "t", n, "o") for n in (1, 2)])

    def order(i, user, device, event, day):
        return (i, user, D(2024, 7, day), TS(2024, 7, day), event, "нет", 0, "rub", device, Decimal("1.00"), "p", 1, Decimal("1.00"))

    folder = write("ticket_purchases", [
        order(1, "m1", "mobile", 1, 1), order(2, "m1", "mobile", 1, 3), order(3, "m1", "mobile", 1, 5), order(4, "m2", "mobile", 1, 1),
        order(5, "d1", "desktop", 1, 1), order(6, "d2", "desktop", 1, 1), order(7, "x", "mobile", 1, 1), order(8, "x", "desktop", 2, 1)])
    got = {(r.measure, r.region_name): r for r in ticketing.device_tests_by_region(spark, folder).collect()}
    assert set(got) == {("orders", "north"), ("interval_days", "north")}
    orders, days = got["orders", "north"], got["interval_days", "north"]
    assert (orders.n_a, orders.n_b, orders.mean_a, orders.mean_b, orders.alternative) == (2, 2, 2.0, 1.0, "greater")
    assert orders.p_value == pytest.approx(0.25, abs=1e-6)
    assert (days.n_a, days.n_b, days.mean_a, days.mean_b, days.t) == (1, 0, 2.0, None, None)


def test_dashboard_counts_a_returning_client_once_a_week(spark):
    walks = spark.createDataFrame(
        [(D(2025, 3, 10), "A", Decimal("5.00"), 1, 7), (D(2025, 3, 12), "A", Decimal("6.00"), 1, 8), (D(2025, 3, 12), "B", Decimal("1.00"), 1, 8)],
        "walk_date date, city string, revenue decimal(18,2), client_id long, walker_id long")
    requests = spark.createDataFrame([(TS(2025, 3, 11, 9), "A", "inquiry"), (TS(2025, 3, 12, 9), "A", "unclosed")],
                                     "request_ts timestamp_ntz, city string, status string")
    got = {(r.grain, r.period.day, r.city): tuple(r)[3:] for r in service.dashboard_mart(walks, requests).collect()}
    assert got["week", 10, "A"] == (Decimal("11.00"), 2, 1, 2, 2, 1, 1)
    assert got["week", 10, None] == (Decimal("12.00"), 3, 1, 2, 2, 1, 1)
    assert got["day", 11, "A"] == (Decimal("0.00"), 0, 0, 0, 1, 0, 0)
    assert len(got) == 7 + 3 * 3    # seven days of a city or of all, and three rows for each longer period


def test_dashboard_equals_counting_each_period(spark, capsys):
    draw = random.Random(6)
    starts = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
              "quarter": lambda d: d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)}
    walks = [(draw.choice([None, *[D(2024, 12, 20) + dt.timedelta(days=k) for k in range(50)]]), draw.choice(["A", "B", None]), Decimal(k),
              draw.choice([None, *range(9)]), draw.choice([None, *range(4)])) for k in range(120)]
    mart = service.dashboard_mart(
        spark.createDataFrame(walks + walks[:30], "walk_date date, city string, revenue decimal(18,2), client_id long, walker_id long"),
        spark.createDataFrame([], "request_ts timestamp_ntz, city string, status string"))
    want = Counter()
    for grain, start in starts.items():
        keys = {(start(w[0]) if w[0] else None, city) for w in walks for city in ((w[1],), "all")}
        for period, city in keys:
            inside = [w for w in walks if (start(w[0]) if w[0] else None) == period and city in ("all", (w[1],))]
            want[grain, period, None if city == "all" else city[0], len({w[3] for w in inside} - {None}), len({w[4] for w in inside} - {None})] += 1
    assert Counter((r.grain, r.period, r.city, r.clients, r.walkers) for r in mart.collect()) == want
    mart.explain()
    repeated = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line or "Generate" in line]
    assert repeated and not any("client_id#" in line for line in repeated)   # only totals of days are repeated for the grains


def test_newest_committed_version_is_read(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        store.read_committed(spark, path)
    store.commit_table(spark.range(3), path)
    store.commit_table(spark.range(2), path)
    spark.range(9).write.parquet(f"{path}/v_99999999T999999-stopped")   # written, but never committed
    assert store.read_committed(spark, path).count() == 2
