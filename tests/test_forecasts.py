"""The buyer forecast is useful, and blind to what comes after the cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.ticketing import forecasts
from tallyframe.plans.ticketing.queries import clean_orders
from tallyframe.sources.tables import read_table
from tests.conftest import data_dir


def area(rows, value):
    """Chance that a returning buyer has the higher value, ties counting half."""
    order = sorted(rows, key=value)
    ranks, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and value(order[j]) == value(order[i]):
            j += 1
        ranks += sum(r.returned for r in order[i:j]) * (i + j + 1) / 2
        i = j
    back = sum(r.returned for r in rows)
    return (ranks - back * (back + 1) / 2) / (back * (len(rows) - back))


def test_scores_rank_buyers_and_match_the_share_that_returns(spark):
    rows = forecasts.repeat_buyer_forecast(spark, data_dir("sf0.01")).collect()
    assert len({r.user_id for r in rows}) == len(rows) > 1000
    assert area(rows, lambda r: r.score) >= area(rows, lambda r: r.orders_before) - 0.02
    assert sum(r.score for r in rows) / len(rows) == pytest.approx(sum(r.returned for r in rows) / len(rows), abs=0.1)


def test_later_orders_change_no_score(spark):
    orders = clean_orders(read_table(spark, data_dir("sf0.001"), "ticket_purchases"), ["user_id", "created_dt_msk"])
    with_later = {r.user_id: r.score for r in forecasts.score_returns(orders, forecasts.CUTOFF, 31).collect()}
    before = orders.where(F.col("created_dt_msk") < F.lit(forecasts.CUTOFF))
    alone = {r.user_id: r.score for r in forecasts.score_returns(before, forecasts.CUTOFF, 31).collect()}
    assert with_later.keys() == alone.keys() and all(abs(alone[u] - s) < 1e-6 for u, s in with_later.items())


def test_too_little_history(spark):
    rows = [("a", dt.date(2024, 9, 20)), ("b", dt.date(2024, 9, 21))]
    orders = spark.createDataFrame(rows, "user_id string, created_dt_msk date")
    assert {r.score for r in forecasts.score_returns(orders, forecasts.CUTOFF, 31).collect()} == {0.5}
    assert forecasts.score_returns(orders.limit(0), forecasts.CUTOFF, 31).count() == 0
