"""The order feed merges landing batches and can be restarted without doubling rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from tallyframe.plans.ticketing.queries import merged_orders
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.order_feed import start_order_feed


def order(order_id, revenue):
    """A made-up valid order."""
    day = dt.date(2024, 7, 1)
    return (order_id, "u", day, dt.datetime(2024, 7, 1, 10), 1, "нет", 0, "rub", "mobile", Decimal(revenue), "p", 1,
            Decimal("1.00"))


def test_feed_merges_batches_and_replays_safely(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "ckpt")
    schema = SCHEMAS["ticket_purchases"]
    spark.createDataFrame([order(1, "1.00"), order(2, "2.00"), order(2, "2.00")], schema).coalesce(1) \
        .write.mode("append").parquet(landing)
    start_order_feed(spark, landing, table, ckpt).awaitTermination()
    spark.createDataFrame([order(2, "20.00"), order(3, "3.00")], schema).coalesce(1).write.mode("append").parquet(landing)
    start_order_feed(spark, landing, table, ckpt).awaitTermination()
    want = {1: Decimal("1.00"), 2: Decimal("20.00"), 3: Decimal("3.00")}
    assert {r["order_id"]: r["revenue"] for r in merged_orders(spark, table).collect()} == want
    # without the record of the last batch it is replayed, and every order stays exactly once
    last = max(glob.glob(f"{ckpt}/commits/[0-9]*"))
    for name in (last, os.path.join(ckpt, "commits", f".{os.path.basename(last)}.crc")):
        os.remove(name)
    start_order_feed(spark, landing, table, ckpt).awaitTermination()
    assert {r["order_id"]: r["revenue"] for r in merged_orders(spark, table).collect()} == want
    assert merged_orders(spark, table).count() == 3
