"""Hand-computed cases for the game, catering and service reports, and the text reader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from tallyframe.plans.catering import queries as catering
from tallyframe.plans.game import queries as game
from tallyframe.plans.service import queries as service
from tallyframe.sources.tables import SCHEMAS, table_path
from tallyframe.sources.text import read_delimited
from tests.conftest import data_dir

D = dt.date


def purchase(tid, user, item, amount):
    """A made-up in-game purchase."""
    return (tid, user, item, amount, D(2024, 5, 1), None)


def test_top_items_cover_distinct_buyers(spark, tables):
    write, folder = tables
    write("game_purchases", [purchase(1, 1, 10, 5.0), purchase(2, 1, 10, 5.0), purchase(3, 1, 11, 5.0),
                             purchase(4, 1, 11, 5.0), purchase(5, 2, 12, 5.0), purchase(6, 2, 12, 0.0)])
    r = game.top_item_concentration(spark, folder).collect()[0]
    assert r["items"] == [10, 11]
    assert r["purchase_share"] == pytest.approx(0.8) and r["buyer_share"] == pytest.approx(0.5)
    assert r["spend_share"] == pytest.approx(0.8)


def test_item_popularity_lists_unsold_items_and_ranks_ties(spark, tables):
    write, folder = tables
    write("game_items", [(10, "x"), (11, "y"), (12, "z")])
    write("game_purchases", [purchase(1, 1, 10, 5.0), purchase(2, 2, 11, 5.0), purchase(3, 3, 12, 0.0)])
    got = {r["item_id"]: (r["purchases"], r["buyers"], r["rank"]) for r in game.item_popularity(spark, folder).collect()}
    assert got == {10: (1, 1, 1), 11: (1, 1, 1), 12: (0, 0, 3)}


def test_purchase_ingest_quarantines_orphans_and_bad_amounts(spark, tables):
    write, folder = tables
    write("game_players", [(1, True, 1, 1, "RU", 1, D(2024, 1, 1))])
    write("game_items", [(10, "x")])
    write("game_purchases", [purchase(1, 1, 10, 0.0), purchase(1, 1, 10, 0.0), purchase(2, 9, 10, 1.0),
                             purchase(3, 1, 99, 1.0), purchase(4, 1, 10, -1.0), purchase(5, 1, 10, None)])
    assert [r["transaction_id"] for r in game.purchases_ingest_job(spark, folder).collect()] == [1]


def test_purchases_are_checked_alike_against_few_and_millions_of_players(spark):
    # made-up ids: some listed twice, some missing
    players = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id long")
    items = spark.createDataFrame([(10,), (10,), (None,)], "item_id long")
    purchases = spark.createDataFrame(
        [purchase(1, 1, 10, 0.0), purchase(1, 1, 10, 0.0), purchase(2, 9, 10, 1.0), purchase(3, 2, 99, 1.0),
         purchase(4, None, 10, 1.0), purchase(5, 2, None, 1.0)], SCHEMAS["game_purchases"])
    want = [(1, None), (2, "unknown_user"), (3, "unknown_item"), (4, "unknown_user"), (5, "unknown_item")]
    for rows in (None, 3_000_000):
        tagged = game.tagged_purchases(purchases, players, items, player_rows=rows, item_rows=rows)
        assert sorted((r["transaction_id"], r["reason"]) for r in tagged.collect()) == want


def test_approximate_quartiles_are_observed_values_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    got = {r["item_id"]: r for r in game.purchase_median_approx(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT item_id, list(amount ORDER BY amount) FROM read_parquet('"
                       f"{table_path(folder, 'game_purchases')}') WHERE amount IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {item for item, _ in rows}
    for item, values in rows:
        n = len(values)
        assert got[item]["purchases"] == n
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            exact = max(1, -(-int(p * n * 1_000_000) // 1_000_000))
            allowed = {values[i - 1] for i in range(1, n + 1) if abs(i - exact) <= max(1, 0.01 * n)}
            assert got[item][col] in allowed


def test_prepare_places_merges_near_duplicates_and_is_idempotent(spark, tables):
    write, folder = tables
    base = ("кафе", "ул. 1", "ЦАО", "ежедневно, круглосуточно", 55.0, 37.0, 4.0, None, None, 500.0, 0)
    write("catering_places", [(2, " Ёлка  Кафе ", *base, 40), (1, "ЁЛКА КАФЕ", *base, 700),
                              (3, "Другое", "кафе", "ул. 2", "ЦАО", None, 55.0, 37.0, 3.0, None, None, None, 1, None)])
    once = catering.prepare_places(spark.read.parquet(table_path(folder, "catering_places")))
    rows = {r["place_id"]: r for r in once.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["name"] == "ЁЛКА КАФЕ" and rows[1]["name_norm"] == "ёлка кафе"
    assert rows[1]["seats"] is None and rows[1]["open_24h"] is True and rows[3]["open_24h"] is False
    twice = catering.prepare_places(once)
    assert sorted(map(tuple, twice.select(*once.columns).collect())) == sorted(map(tuple, once.collect()))


def test_correlation_of_a_constant_column_is_null(spark):
    from tallyframe.operators.stats import correlation_long
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "x double, y double")
    rows = correlation_long(df, ["x", "y"]).collect()
    assert {(r["x"], r["y"]): (r["n"], r["r"]) for r in rows} == {("x", "y"): (3, None), ("y", "x"): (3, None)}


def test_eta_squared_of_a_perfect_factor_is_one(spark):
    from tallyframe.operators.stats import eta_squared
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (3.0, "b"), (None, "c")], "v double, f string")
    r = eta_squared(df, ["v"], ["f"]).collect()[0]
    assert (r["n"], r["groups"]) == (3, 2) and r["eta_squared"] == pytest.approx(1.0)


def visit(request_id, date_text, price_text, walker=1):
    """A made-up row of the spreadsheet walk export."""
    return (request_id, date_text, walker, 30, price_text, 55.75, 37.61)


def test_walk_ingest_parses_text_and_drops_pasted_repeats(spark, tables):
    write, folder = tables
    write("walk_requests", [(1, dt.datetime(2025, 1, 1, 9), 7, "Столица", "р1", "app", "one_off", "completed")])
    write("walk_visits", [visit(1, "05.02.2025", "1 020,50"), visit(1, "05.02.2025", "1 020,50"),
                          visit(1, "31.02.2025", "500,00"), visit(1, "н/д", "500,00"), visit(1, "06.02.2025", "бесплатно"),
                          visit(1, "07.02.2025", "-"), visit(2, "07.02.2025", "500,00"), visit(1, "08.02.2025", "600")])
    got = sorted((r["walk_date"], r["revenue"], r["client_id"]) for r in service.visits_ingest_job(spark, folder).collect())
    assert got == [(D(2025, 2, 5), Decimal("1020.50"), 7), (D(2025, 2, 8), Decimal("600.00"), 7)]


def test_district_summary_counts_each_table_once(spark, tables):
    write, folder = tables
    write("walk_requests", [(1, dt.datetime(2025, 1, 1, 9), 7, "c", "d1", "app", "long_term", "completed"),
                            (2, dt.datetime(2025, 1, 1, 9), 7, "c", "d2", "app", "one_off", "unclosed")])
    write("walk_visits", [visit(1, "02.01.2025", "100,00", 5), visit(1, "03.01.2025", "100,00", 6),
                          visit(1, "04.01.2025", "100,00", None)])
    got = {r["district"]: (r["walks"], r["walkers"], r["orders"], r["unclosed"])
           for r in service.district_summary(spark, folder).collect()}
    assert got == {"d1": (3, 2, 1, 0), "d2": (0, 0, 1, 1)}
    flags = {r["district"]: (r["flagged"], r["rank"]) for r in service.understaffed_districts(spark, folder).collect()}
    assert flags == {"d2": (True, 1), "d1": (False, 2)}


def test_delimited_reader_counts_unparsable_rows(spark, tmp_path):
    path = tmp_path / "orders.csv"
    header = ",".join(f.name for f in SCHEMAS["ticket_purchases"].fields)
    good = "1,u,2024-06-03,2024-06-03T12:00:00.000000,1,нет,0,rub,mobile,10.00,p,1,100.00"
    bad = "2,u,2024-06-03,2024-06-03T12:00:00.000000,1,нет,zero,rub,mobile,10.00,p,1,100.00"
    path.write_text("\n".join([header, good, bad]) + "\n", encoding="utf-8")
    rows, rejected = read_delimited(spark, str(path), SCHEMAS["ticket_purchases"])
    got = {r["order_id"]: r["age_limit"] for r in rows.collect()}
    assert got == {1: 0, 2: None}
    assert [r["order_id"] for r in rejected.collect()] == [2]


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, service.kpi_summary(spark, folder).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, service.kpi_summary(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_handle_missing_rules(spark):
    from tallyframe.operators.cleaning import handle_missing
    rows = [("g1", 1.0, "a", None, 5), ("g1", None, "a", 7, 6), ("g1", 3.0, "b", 1, None),
            ("g2", None, None, 2, 1), ("g2", 10.0, "c", None, 2)]
    df = spark.createDataFrame(rows, "g string, x double, s string, k int, d int")
    rules = {"x": "mean", "s": "mode", "k": ("constant", 0), "d": "drop"}
    grouped = {tuple(r) for r in handle_missing(df, rules, by=["g"]).collect()}
    # the g1 row without d is dropped first, so the g1 mean is taken over 1.0 alone
    assert grouped == {("g1", 1.0, "a", 0, 5), ("g1", 1.0, "a", 7, 6), ("g2", 10.0, "c", 2, 1),
                       ("g2", 10.0, "c", 0, 2)}
    whole = {tuple(r) for r in handle_missing(df, {"x": "median"}).collect()}
    assert ("g1", 3.0, "a", 7, 6) in whole and ("g2", 3.0, None, 2, 1) in whole
    with pytest.raises(ValueError):
        handle_missing(df, {"x": "guess"})


def test_grouped_histogram_bins_each_group_on_its_own_range(spark):
    from tallyframe.operators.stats import equal_width_histogram
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 10.0), ("b", 5.0), ("b", 5.0), ("c", None)],
                               "g string, x double")
    got = {(r["g"], r["bin"]): (r["bin_start"], r["orders"], r["share"])
           for r in equal_width_histogram(df, "x", 2, by=["g"]).collect()}
    assert got == {("a", 1): (0.0, 1, 1 / 3), ("a", 2): (5.0, 2, 2 / 3), ("b", 1): (5.0, 2, 1.0),
                   ("b", 2): (5.0, 0, 0.0)}


def test_dedupe_keeps_first_good_row_per_key_and_each_distinct_bad_row(spark):
    from tallyframe.operators.cleaning import dedupe_tagged

    # Made-up rows: key 1 is hot (most rows), with copies, differing good rows
    # (NULLs sort first) and many distinct bad rows; key NULL is a group too.
    rows = ([(1, "b", 3, None)] * 200 + [(1, "a", 2, None), (1, None, 9, None), (1, "a", 1, None)]
            + [(1, f"x{i % 40}", i % 40, "bad_value") for i in range(400)]
            + [(2, "z", None, None), (2, "z", None, None), (2, "z", 0, None), (None, "n", 1, None),
               (None, "m", 1, None), (3, None, None, "bad_key"), (3, None, None, "bad_key")])
    df = spark.createDataFrame(rows, "k long, s string, v int, reason string").repartition(7)
    got = [tuple(r) for r in dedupe_tagged(df, "k").collect()]

    def order(r):
        return tuple((x is not None, x) for x in r)

    good: dict = {}
    for r in rows:
        if r[3] is None and (r[0] not in good or order(r[1:]) < order(good[r[0]][1:])):
            good[r[0]] = r
    want = sorted(set(good.values()) | {r for r in rows if r[3] is not None}, key=order)
    assert sorted(got, key=order) == want
    assert len([r for r in got if r[0] == 1 and r[3] is None]) == 1


def test_class_activity_counts_buyers_per_class(spark, tables):
    write, folder = tables
    # made-up players: class 1 has a payer buyer and a non-buyer, class NULL one buyer
    write("game_players", [(1, True, 1, 1, "x", 1, D(2024, 1, 1)), (2, False, 1, 1, "x", 1, D(2024, 1, 1)),
                           (3, False, 2, None, "y", 1, D(2024, 1, 1))])
    # user 1 buys often (a hot buyer); zero amounts and unknown user 9 do not count
    write("game_purchases", [purchase(i, 1, 10, 2.0) for i in range(1, 31)]
          + [purchase(40, 2, 10, 0.0), purchase(41, 3, 11, 5.0), purchase(42, 9, 11, 7.0)])
    got = {r["class_id"]: r for r in game.class_activity(spark, folder).collect()}
    assert set(got) == {1, None}
    one = got[1]
    assert (one["players"], one["buyers"]) == (2, 1)
    assert one["buyer_share"] == pytest.approx(0.5) and one["payer_share_buyers"] == pytest.approx(1.0)
    assert one["purchases_per_buyer"] == pytest.approx(30) and one["spend_per_buyer"] == pytest.approx(60.0)
    assert one["avg_purchase"] == pytest.approx(2.0)
    assert (got[None]["buyers"], got[None]["payer_share_buyers"]) == (1, 0.0)
