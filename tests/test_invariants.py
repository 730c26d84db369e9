"""Invariants that hold on any input: shares add up, cohorts start at 100 %,
additive measures agree across grains, de-duplication is idempotent."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.operators.cleaning import dedupe_tagged
from tallyframe.plans.catering import queries as catering
from tallyframe.plans.game import queries as game
from tallyframe.plans.service import queries as service
from tallyframe.plans.ticketing import queries as ticketing
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]

SHARE_REPORTS = [
    (catering.category_distribution, "share"),
    (service.order_type_mix, "share"),
    (game.item_popularity, "purchase_share"),
    (ticketing.revenue_histogram, "share"),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,column", SHARE_REPORTS, ids=[r.__name__ for r, _ in SHARE_REPORTS])
def test_unrounded_shares_sum_to_one(spark, folder, report, column):
    shares = [r[column] for r in report(spark, data_dir(folder)).collect() if r[column] is not None]
    assert shares and sum(shares) == pytest.approx(1.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohorts_start_at_full_retention(spark, folder):
    rows = ticketing.cohort_retention(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        assert 0 <= r["users_returned"] <= r["cohort_size"]
        if r["week_offset"] == 0:
            assert r["users_returned"] == r["cohort_size"] and r["retention_rate"] == 100.0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,measures", [(ticketing.sales_dynamics, ("orders", "revenue")),
                                             (service.service_dynamics, ("revenue", "services"))],
                         ids=["sales_dynamics", "service_dynamics"])
def test_additive_measures_agree_across_grains(spark, folder, report, measures):
    totals: dict[str, dict[str, object]] = defaultdict(lambda: defaultdict(int))
    for r in report(spark, data_dir(folder)).collect():
        for m in measures:
            totals[r["grain"]][m] += r[m] or 0
    assert len(totals) >= 2
    assert len({tuple(t[m] for m in measures) for t in totals.values()}) == 1


# Made-up tagged rows: small key and value ranges so keys repeat and rows copy.
tagged_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)),
                                 st.one_of(st.none(), st.sampled_from(["a", "b"])),
                                 st.one_of(st.none(), st.integers(0, 2)),
                                 st.one_of(st.none(), st.just("bad"))),
                       min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(rows=tagged_rows)
def test_dedupe_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, v int, reason string")
    once = dedupe_tagged(df, "k")
    twice = dedupe_tagged(once, "k")
    key = str
    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()), key=key)
    good_keys = [r["k"] for r in once.collect() if r["reason"] is None]
    assert len(good_keys) == len(set(good_keys))


def test_rank_desc_matches_rank_by_brute_force(spark):
    from tallyframe.operators.ranking import rank_desc

    # made-up values: one value shared by many rows, ties, NULLs
    values = [5] * 40 + [7, 7, 3, None, None, 0, 9] + list(range(20))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(5)
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", distinct_bound=len(values)).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        ahead = len(present) if v is None else sum(1 for w in present if w > v)
        assert got[i] == ahead + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_channel_pivot_grains_count_every_request_once(spark, duck_cache, folder):
    tables = data_dir(folder)
    requests = duck_cache(tables).execute("SELECT count(*) FROM walk_requests WHERE request_ts IS NOT NULL").fetchall()[0][0]
    weekly = service.channel_pivot(spark, tables, grain="week").collect()
    assert weekly and all(r["week"].weekday() == 0 for r in weekly)
    for grain in ("week", "month", "quarter"):
        rows = weekly if grain == "week" else service.channel_pivot(spark, tables, grain=grain).collect()
        assert sum(r["total"] for r in rows) == requests
        assert all(r["other"] >= 0 for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_worker_load_grains_agree(spark, folder):
    tables = data_dir(folder)
    totals = {}
    for grain in ("day", "week", "month", "quarter"):
        rows = service.worker_load(spark, tables, grain=grain).collect()
        assert all(1 <= r["active_days"] <= r["walks"] for r in rows)
        if grain == "day":
            assert all(r["active_days"] == 1 for r in rows)
        totals[grain] = (sum(r["walks"] for r in rows), sum(r["minutes"] or 0 for r in rows))
    assert len(set(totals.values())) == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_grains_keep_orders(spark, folder):
    tables = data_dir(folder)
    daily = ticketing.user_activity(spark, tables).collect()
    monthly = ticketing.user_activity(spark, tables, grain="month").collect()
    assert sum(r["orders"] for r in daily) == sum(r["orders"] for r in monthly)
    # a buyer active on several days of a month counts once in that month
    assert sum(r["active_users"] for r in monthly) <= sum(r["active_users"] for r in daily)
    trend_m = ticketing.category_trend(spark, tables).collect()
    trend_q = ticketing.category_trend(spark, tables, grain="quarter").collect()
    assert sum(r["orders"] for r in trend_m) == sum(r["orders"] for r in trend_q)
    assert all(r["quarter"].month in (1, 4, 7, 10) and r["quarter"].day == 1 for r in trend_q)
    monthly_div = ticketing.volume_price_divergence(spark, tables, grain="month").collect()
    assert all(r["orders_change"] > 0 and r["avg_order_value"] < r["prev_avg_order_value"] for r in monthly_div)


@pytest.mark.parametrize("folder", FOLDERS)
def test_seasonal_mix_other_dimensions_share_each_season(spark, folder):
    rows = ticketing.seasonal_mix(spark, data_dir(folder), dims=("device_type_canonical", "organizers")).collect()
    assert {r["dimension"] for r in rows} == {"device_type_canonical", "organizers"}
    per = defaultdict(float)
    for r in rows:
        per[(r["dimension"], r["season"])] += r["share"]
    assert all(v == pytest.approx(1.0) for v in per.values())
    with pytest.raises(ValueError):
        ticketing.seasonal_mix(spark, data_dir(folder), dims=("no_such_column",))
