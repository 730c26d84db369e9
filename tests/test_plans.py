"""Physical-plan checks: every report stays on JVM built-ins and never pairs all rows."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from tallyframe.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _reports():
    out = []
    for domain in ("ticketing", "game", "catering", "service"):
        mod = importlib.import_module(f"tallyframe.plans.{domain}.queries")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.endswith("_job"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                out.append((domain, name, fn))
    return out


REPORTS = _reports()


@pytest.mark.parametrize("domain,name,fn", REPORTS, ids=[f"{d}.{n}" for d, n, _ in REPORTS])
def test_plan_uses_built_ins_only(spark, domain, name, fn):
    plan = fn(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{domain}.{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark):
    from tallyframe.plans.ticketing import queries as q
    plan = q.weekly_dynamics(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(currency_code), EqualTo(currency_code,rub)]" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "FileScan parquet [order_id#" in scan
    for unused in ("cinema_circuit", "service_name", "tickets_count", "device_type_canonical"):
        assert unused not in scan


def test_small_lookups_are_broadcast(spark):
    from tallyframe.plans.ticketing import queries as q
    plan = q.top_regions(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dedupe_combines_before_the_shuffle(spark):
    from tallyframe.plans.ticketing import queries as q
    from tallyframe.sources.tables import read_table
    tagged = q.tagged_orders(read_table(spark, data_dir("sf0.01"), "ticket_purchases"))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortAggregate" not in plan
    # the plan prints the last step first: one hash aggregation on either side of the shuffle
    assert plan.index("HashAggregate") < plan.index("Exchange hashpartitioning(") < plan.rindex("HashAggregate")


PERIOD_REPORTS = ("sales_dynamics", "volume_price_divergence", "seasonal_mix", "category_trend", "average_check_shift",
                  "user_activity", "regional_profile", "regional_growth", "partner_efficiency", "order_intervals_report",
                  "revenue_distribution", "revenue_histogram", "device_revenue_test", "device_order_counts_test",
                  "device_interval_test")


@pytest.mark.parametrize("name", PERIOD_REPORTS)
def test_cleaning_rules_reach_the_scan(spark, name):
    from tallyframe.plans.ticketing import queries as q
    from tallyframe.sources.tables import read_table
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in
                 (getattr(q, name)(spark, folder), q.clean_orders(read_table(spark, folder, "ticket_purchases")))]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # a report that materialises its facts no longer shows their scan; the shared cleaning step does
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line and "ticket_purchases" in line]
    assert scans
    for scan in scans:
        assert "IsNotNull(revenue)" in scan and "GreaterThanOrEqual(created_dt_msk" in scan


def test_retention_windows_only_per_user_weeks(spark):
    from tallyframe.plans.ticketing import queries as q
    plan = q.cohort_retention(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    # distinct (user, week) pairs are aggregated map-side before any window sees them
    first_window = plan.rindex("Window [")
    assert "HashAggregate" in plan[first_window:]


AGGREGATES = ("HashAggregateExec", "SortAggregateExec", "ObjectHashAggregateExec")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _reaches_raw_scan(node) -> bool:
    """True when some path from ``node`` down to a Parquet scan passes no aggregation."""
    name = node.getClass().getSimpleName()
    if name in AGGREGATES:
        return False
    if name == "FileSourceScanExec":
        return True
    return any(_reaches_raw_scan(c) for c in _children(node))


def _windows(node):
    if node.getClass().getSimpleName() == "WindowExec":
        yield node
    for c in _children(node):
        yield from _windows(c)


@pytest.mark.parametrize("domain,name,fn", REPORTS, ids=[f"{d}.{n}" for d, n, _ in REPORTS])
def test_windows_read_aggregated_rows_only(spark, domain, name, fn):
    plan = fn(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan()
    for window in _windows(plan):
        assert not _reaches_raw_scan(window), f"{domain}.{name} windows over unaggregated scan rows"


def test_purchases_are_dealt_out_before_repeats_are_removed(spark, capsys):
    from tallyframe.plans.game import queries as q
    purchases, players, items = (read_table(spark, data_dir("sf0.01"), f"game_{t}") for t in ("purchases", "players", "items"))
    q.tagged_purchases(purchases, players, items).explain()
    # the plan prints the last step first: what follows the shuffle's line is done by the tasks that read the files
    before, reading = capsys.readouterr().out.split("REPARTITION_BY_NUM")
    repeats = re.compile(r"HashAggregate\(keys=\[[^\]]*\btransaction_id#")
    assert repeats.search(before) and not repeats.search(reading)


def test_purchases_are_not_sorted_to_find_their_player_among_millions(spark, capsys):
    from tallyframe.plans.game import queries as q
    purchases, players, items = (read_table(spark, data_dir("sf0.01"), f"game_{t}") for t in ("purchases", "players", "items"))
    q.tagged_purchases(purchases, players, items, player_rows=3_000_000, item_rows=3_000_000).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan and "Broadcast" not in plan


def test_ids_of_kept_places_are_not_broadcast(spark, capsys):
    from tallyframe.plans.catering.queries import prepare_places
    prepare_places(read_table(spark, data_dir("sf0.01"), "catering_places")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_requests_are_not_broadcast_if_there_are_millions(spark, capsys):
    from tallyframe.plans.service.queries import tagged_walks
    visits, requests = (read_table(spark, data_dir("sf0.01"), name) for name in ("walk_visits", "walk_requests"))
    tagged_walks(visits, requests, request_rows=3_000_000).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
