"""Values that must survive import unchanged, amounts that must be exact, and reconciled orders. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyframe.operators.currency import convert_currency
from tallyframe.plans.game import queries as game
from tallyframe.plans.service import queries as service
from tallyframe.sources.tables import SCHEMAS
from tallyframe.sources.text import read_delimited, write_delimited

D, TS = dt.date, dt.datetime


def test_text_survives_export_and_import(spark, tmp_path):
    values = [" lead", "trail ", "", None, " ", 'say "hi"', '"', "back\\slash", "\\", "a,b", "line\nbreak", "\nfirst", "tab\t", "\\\"", "é漢"]
    table = spark.createDataFrame(list(enumerate(values)), "id long, text string")
    write_delimited(table, str(tmp_path / "out"))
    rows, rejected = read_delimited(spark, str(tmp_path / "out"), table.schema, rejects_path=str(tmp_path / "bad"))
    assert dict(map(tuple, rows.collect())) == dict(enumerate(values)) and rejected.count() == 0


def test_rejected_lines_can_be_counted(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,text\n1,a\nx,b\n")
    schema = spark.createDataFrame([], "id long, text string").schema
    rows, rejected = read_delimited(spark, str(tmp_path / "in.csv"), schema, rejects_path=str(tmp_path / "bad"))
    assert rows.count() == 2 and rejected.count() == 1 and rejected.first().line == "x,b"


def test_converted_amounts_are_rounded_once(spark):
    rates = spark.createDataFrame([(D(2024, 6, 1), "kzt", 1000, Decimal("183.4567"))], SCHEMAS["fx_rates"])
    orders = spark.createDataFrame([(1, "kzt", D(2024, 6, 3), Decimal("9999999.00")), (2, "rub", D(2024, 6, 3), Decimal("5.55")),
                                    (3, "kzt", D(2024, 5, 1), Decimal("1.00"))],
                                   "id long, currency_code string, created_dt_msk date, revenue decimal(18,2)")
    got = {r.id: (r.revenue_rub, r.rate_used) for r in convert_currency(orders, rates).collect()}
    assert got == {1: (Decimal("1834566.82"), Decimal("0.183457")), 2: (Decimal("5.55"), Decimal("1.000000")), 3: (None, None)}


def walk_tables(write):
    ask = lambda i, status, city="A": (i, TS(2025, 3, 10, 9), 100 + i, city, "d", "app", "one_off", status)
    walk = lambda i, day, price, walker=7: (i, day, walker, 30, price, 1.0, 2.0)
    write("walk_requests", [ask(1, "completed"), ask(2, "completed"), ask(3, "unclosed"), ask(4, "inquiry"), ask(5, "inquiry", "B")])
    return write("walk_visits", [walk(1, "12.03.2025", "1 020,50"), walk(1, "11.03.2025", "10", 8), walk(3, "09.03.2025", "7,5"),
                                 walk(5, "20.04.2025", "1"), walk(2, "11.03.2025", "9" * 20)])


def test_overlong_price_is_set_aside(spark, tables):
    write, _ = tables
    folder = walk_tables(write)
    assert sorted(r.request_id for r in service.visits_ingest_job(spark, folder).collect()) == [1, 1, 3, 5]


def test_orders_are_reconciled_with_walks(spark, tables):
    write, _ = tables
    got = {r.request_id: (r.outcome, r.walks, r.revenue, r.wait_days) for r in service.fulfilment_check(spark, walk_tables(write)).collect()}
    assert got == {1: ("served", 2, Decimal("1030.50"), 1), 2: ("missing_walks", 0, Decimal("0.00"), None),
                   3: ("unexpected_walks", 1, Decimal("7.50"), -1), 5: ("unexpected_walks", 1, Decimal("1.00"), 41)}


def test_kpis_of_a_period_and_cities(spark, tables):
    write, _ = tables
    folder = walk_tables(write)
    march = service.kpi_summary_period(spark, folder, D(2025, 3, 10), D(2025, 3, 31)).collect()
    assert {r.city: (r.revenue, r.clients, r.orders_served, r.walkers, r.services) for r in march} == {
        "A": (Decimal("1030.50"), 1, 1, 2, 2), None: (Decimal("1030.50"), 1, 1, 2, 2)}
    none = service.kpi_summary_period(spark, folder, cities=[]).collect()
    assert [(r.city, r.revenue, r.avg_check, r.services) for r in none] == [(None, Decimal("0.00"), None, 0)]


def test_uplift_over_a_chosen_race(spark, tables):
    write, folder = tables
    write("game_races", [(1, "elf"), (2, "orc")])
    write("game_players", [(i, True, 1 + i % 2, 1, "RU", 1, D(2024, 1, 1)) for i in (1, 2)])
    write("game_purchases", [(1, 1, 10, 30.0, D(2024, 5, 1), None), (2, 2, 10, 10.0, D(2024, 5, 1), None)])
    write("game_items", [(10, "x")])
    over_orc = {r.race_name: r.uplift for r in game.race_uplift(spark, folder, baseline="orc").collect()}
    assert abs(over_orc["elf"] + 2 / 3) < 1e-9 and over_orc["orc"] == 0
