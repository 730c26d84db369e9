"""Live totals over made-up order files, in any order, with repeats and a stop part-way."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.sources import store
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.sales_totals import read_sales_totals, read_stored_orders, start_sales_totals


def order(order_id, day, user="u", currency="rub", revenue="1.50", tickets=2):
    date = dt.date(2024, 7, day)
    return (order_id, user, date, dt.datetime(2024, 7, day, 10), 1, "нет", 0, currency, "mobile",
            None if revenue is None else Decimal(revenue), "p", tickets, Decimal("9.00"))


FILES = [[order(1, 1), order(2, 1, "v"), order(2, 1, "v"), order(9, 1, revenue=None)],
         [order(3, 2), order(1, 1), order(4, 2, currency="kzt", revenue="-3.00")],
         [order(5, 1, "w"), order(3, 2), order(6, 1), order(7, 3, currency="usd")]]
TOTALS = {(1, "rub"): (4, 3, 8, Decimal("6.00")), (2, "rub"): (1, 1, 2, Decimal("1.50")), (2, "kzt"): (1, 1, 2, Decimal("-3.00"))}


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["ticket_purchases"]).coalesce(1).write.mode("append").parquet(folder)


def totals(spark, folder):
    return {(r.day.day, r.currency_code): tuple(r)[2:] for r in read_sales_totals(spark, folder).collect()}


@pytest.mark.parametrize("order_of_files,most", [((0, 1, 2), None), ((2, 1, 0), 1)])
def test_neither_batches_nor_order_matter(spark, tmp_path, order_of_files, most):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "totals")
    for i in order_of_files:
        land(spark, landing, FILES[i])
    start_sales_totals(spark, landing, folder, max_files_per_batch=most).awaitTermination()
    assert totals(spark, folder) == TOTALS
    assert {(r.order_id, r.reason) for r in read_stored_orders(spark, folder, "quarantine").collect()} == {
        (9, "null_revenue"), (7, "unknown_currency")}


def test_a_stop_between_storing_and_counting_changes_nothing(spark, tmp_path, monkeypatch):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "totals")
    land(spark, landing, FILES[0])
    start_sales_totals(spark, landing, folder).awaitTermination()
    land(spark, landing, FILES[1] + FILES[2])
    publish = store.publish_partitions

    def stops(df, path, by):
        if path.endswith("totals/totals") and not df.isEmpty():
            raise RuntimeError("stopped")
        publish(df, path, by)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(store, "publish_partitions", stops)
        start_sales_totals(spark, landing, folder).awaitTermination()
    assert totals(spark, folder) == {(1, "rub"): (2, 2, 4, Decimal("3.00"))}
    start_sales_totals(spark, landing, folder).awaitTermination()
    assert totals(spark, folder) == TOTALS
