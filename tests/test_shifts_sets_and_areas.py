"""Level shifts, item sets, client summaries, linked places and components against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyframe.functions.levels import level_starts
from tallyframe.operators.components import components
from tallyframe.operators.ranks import rank_sum_test
from tallyframe.plans.catering.locations import link_entries
from tallyframe.plans.game.bundles import frequent_sets
from tallyframe.plans.service.areas import active_clients, client_summaries
from tallyframe.plans.service.staffing import walkers_at_hand
from tallyframe.plans.ticketing import comparisons
from tests.conftest import data_dir


def gain(counts, lengths, starts, price):
    total = -price * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        x, d = sum(counts[a:b]), sum(lengths[a:b])
        total += x * math.log(x / d) if x else 0
    return total


def test_level_starts_equal_the_best_of_all_cuts():
    draw = random.Random(1)
    for _ in range(40):
        n = draw.randrange(1, 9)
        counts, lengths = [draw.choice([0, 3, 20, 40]) for _ in range(n)], [draw.randrange(1, 8) for _ in range(n)]
        best = max(gain(counts, lengths, [0, *cut], 4.0) for k in range(n) for cut in combinations(range(1, n), k))
        assert gain(counts, lengths, level_starts(np.array(counts), np.array(lengths), 4.0), 4.0) == pytest.approx(best)


def test_planted_shift_is_found_and_even_demand_is_one_period():
    weeks = np.array([2] + [7] * 21 + [4])
    assert level_starts(weeks * 30, weeks, 3 * math.log(23)) == [0]
    assert level_starts(np.where(np.arange(23) < 12, weeks * 10, weeks * 14), weeks, 3 * math.log(23)) == [0, 12]


def test_takeoff_periods_cover_the_study_and_all_orders(spark):
    rows = comparisons.category_takeoff(spark, data_dir("sf0.01")).collect()
    kinds = {r.event_type_main for r in rows}
    assert None in kinds
    for kind in kinds:
        own = sorted((r for r in rows if r.event_type_main == kind), key=lambda r: r.first_day)
        assert own[0].first_day == dt.date(2024, 6, 1) and own[-1].last_day == dt.date(2024, 10, 31) and own[0].change is None
        for a, b in zip(own, own[1:]):
            assert b.first_day == a.last_day + dt.timedelta(days=1) and b.first_day.weekday() == 0
            assert b.change == pytest.approx(b.orders_per_day / a.orders_per_day - 1)


def test_rank_sum_test_with_ties_equals_counting_pairs(spark):
    draw = random.Random(2)
    rows = [(m, draw.choice(["a", "a", "b", "c"]), draw.choice([None, 1.0, 2.0, 2.5, draw.random() * 4])) for m in "xy" for _ in range(150)]
    rows += [("same", g, 1.0) for g in "ab"] + [("one side", "a", 1.0)]
    got = {r.m: r for r in rank_sum_test(spark.createDataFrame(rows, "m string, g string, v double"), "v", "g", "a", "b", by=["m"]).collect()}
    for m in "xy":
        a, b = ([v for k, g, v in rows if k == m and g == side and v is not None] for side in "ab")
        u = sum((x > y) + (x == y) / 2 for x in a for y in b)
        n, ties = len(a) + len(b), sum((a + b).count(v) ** 3 - (a + b).count(v) for v in set(a + b))
        z = (u - len(a) * len(b) / 2) / math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
        assert got[m].u == u and got[m].superiority == pytest.approx(u / len(a) / len(b)) and got[m].z == pytest.approx(z)
        assert got[m].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-6)
    assert got["same"].superiority == 0.5 and got["same"].z is None and got["same"].significant is None
    assert got["one side"].n_b == 0 and got["one side"].u is None


def test_item_sets_equal_counting_all_combinations(spark):
    draw = random.Random(3)
    baskets = {u: ({1} if draw.random() < 0.9 else set()) | {i for i in range(2, 9) if draw.random() < 0.25} | ({20, 21, 22} if u % 9 == 0 else set())
               for u in range(300)}
    rows = [(u, i) for u, items in baskets.items() for i in items for _ in range(draw.randrange(1, 3))]
    full = [set(b) for b in baskets.values() if b]
    want = {}
    for size in range(2, 12):
        for items in combinations(range(1, 23), size) if size < 5 else ():
            n = sum(b >= set(items) for b in full)
            if n >= 5 and n / len(full) >= 0.03:
                want[items] = (n, n / len(full) / math.prod(sum(i in b for b in full) / len(full) for i in items))
    got = {tuple(r["items"]): r for r in frequent_sets(spark.createDataFrame(rows, "user_id long, item_id long"), least_share=0.03).collect()}
    assert {k for k in got if len(k) < 5} == set(want) and (20, 21, 22) in got
    for items, (n, lift) in want.items():
        assert got[items].buyers == n and got[items].lift == pytest.approx(lift) and got[items].support == pytest.approx(n / len(full))
    assert frequent_sets(spark.createDataFrame([], "user_id long, item_id long")).count() == 0


def test_active_clients_of_any_window(spark):
    draw, first = random.Random(4), dt.date(2025, 1, 1)
    walks = [(first + dt.timedelta(days=draw.randrange(-20, 60)), draw.choice(["A", "B"]), int(draw.paretovariate(0.3)) % 4000) for _ in range(3000)]
    summaries = client_summaries(spark.createDataFrame(walks, "walk_date date, city string, client_id long"))
    got = active_clients(summaries, first, first + dt.timedelta(days=39), (1, 7, 30, 90)).collect()
    assert len(got) == 40 * 4 * 3
    for r in got:
        inside = [w for w in walks if r.day - dt.timedelta(days=r.window_days - 1) <= w[0] <= r.day and r.city in (None, w[1])]
        exact = len({w[2] for w in inside})
        assert r.walks == len(inside) and abs(r.clients - exact) <= max(1, 0.05 * exact)


def test_walkers_at_hand_equal_counting_each_day(spark, capsys):
    draw, first = random.Random(5), dt.date(1969, 12, 1)
    day = lambda: first + dt.timedelta(days=draw.randrange(70))
    walks = [(draw.choice(["A", "B", None]), draw.choice(["n", "s", None]), day(), draw.choice([None, *range(12)])) for _ in range(150)]
    wanted = {(draw.choice(["A", "B", None]), draw.choice(["n", "s", "new", None]), draw.choice([None, day(), day(), day()])) for _ in range(500)}
    want = {}
    for city, district, date in wanted:
        local = {w for c, d, walked, w in walks if date and None not in (c, d, w) and (c, d) == (city, district) and 1 <= (date - walked).days <= 9}
        if local:
            want[city, district, date] = (len(local), len(local - {w for *_, walked, w in walks if walked == date}))
    found = walkers_at_hand(spark.createDataFrame(walks + walks[:40], "city string, district string, walk_date date, walker_id long"),
                            spark.createDataFrame(sorted(wanted, key=str), "city string, district string, order_date date"), days=9)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want and len(want) > 50
    found.explain()
    assert "sequence(" not in capsys.readouterr().out    # no row for every day on which a walker counts as local


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(200, 400)] + [(7, 7), (500, 501), (501, 502), (502, 500)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in [100, *range(200, 400)]} | {i: 500 for i in (500, 501, 502)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_places(spark):
    # made-up entries: a chain of spellings, a neighbour of another name, the same name far away, and broken coordinates
    rows = [(1, 5, "кофейня на углу", 55.75, 37.6), (2, 5, "кофейня на угле", 55.7501, 37.6), (2, 3, "кофеиня на угле", 55.7508, 37.6),
            (1, 6, "пекарня", 55.75, 37.6), (1, 7, "кофейня на углу", 55.76, 37.6), (1, 8, "ab", 55.75, 37.6), (2, 8, "a", 55.75, 37.6),
            (1, 9, "пекарня", float("nan"), 37.6), (2, 9, "пекарня", None, 37.6)]
    got = {(r.listing, r.place_id): (r.master_id, r.master_listing, r.entries)
           for r in link_entries(spark.createDataFrame(rows, "listing int, place_id long, name_norm string, lat double, lng double")).collect()}
    assert got == {(1, 5): (3, 2, 3), (2, 5): (3, 2, 3), (2, 3): (3, 2, 3), (1, 6): (6, 1, 1), (1, 7): (7, 1, 1),
                   (1, 8): (8, 1, 1), (2, 8): (8, 2, 1), (1, 9): (9, 1, 1), (2, 9): (9, 2, 1)}


def test_size_estimates_do_not_grow_with_the_rounds_of_components(spark, capsys):
    components(spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")).explain("cost")
    units = set(re.findall(r"sizeInBytes=\S+ (\w+)", capsys.readouterr().out))
    assert units and units <= {"B", "KiB", "MiB"}
