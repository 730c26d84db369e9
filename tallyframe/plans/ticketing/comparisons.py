"""Comparisons that make no assumption about how order values are distributed, and shifts in demand."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import week_start
from tallyframe.functions.levels import level_starts
from tallyframe.operators.ranks import RANK_COLUMNS, rank_sum_test
from tallyframe.plans.ticketing.queries import (
    SINGLE_DEVICE_COLUMNS, STUDY_END, STUDY_START, _events, _rouble_orders, clean_orders, single_device_users,
)
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table

MEASURES = ["revenue", "orders", "interval_days"]


def device_rank_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do mobile orders or buyers tend to have the higher value than desktop ones? By ranks, not means.

    Measures: the rouble revenue of each order, each buyer's number of orders,
    and for repeat buyers the mean days between orders. Buyers seen on several
    devices are left out of the last two.
    """
    device = F.col("device_type_canonical").alias("device")
    revenue = _rouble_orders(spark, tables_dir, "device_type_canonical").select(
        F.lit("revenue").alias("measure"), device, F.col("revenue_rub").cast("double").alias("value"))
    users = materialize(single_device_users(clean_orders(read_table(spark, tables_dir, "ticket_purchases"), SINGLE_DEVICE_COLUMNS)))
    of_users = [users.select(F.lit(name).alias("measure"), device, F.col(column).cast("double").alias("value"))
                for name, column in (("orders", "orders"), ("interval_days", "mean_interval_days"))]
    tests = rank_sum_test(revenue.unionByName(of_users[0]).unionByName(of_users[1]), "value", "device", "mobile", "desktop", by=["measure"])
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return every.join(F.broadcast(tests), "measure", "left").na.fill(0, ["n_a", "n_b"]).select("measure", *RANK_COLUMNS)


def _weeks(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last days of the Monday weeks of a period; those at its ends may be short."""
    weeks = []
    while first <= last:
        end = min(first + dt.timedelta(days=6 - first.weekday()), last)
        weeks.append((first, end))
        first = end + dt.timedelta(days=1)
    return weeks


def category_takeoff(spark: SparkSession, tables_dir: str, cut_price: float | None = None) -> DataFrame:
    """Periods of even demand for each event type: when it took off or fell, and by how much.

    The weeks of the study are cut where the daily orders of the type change
    their level by more than chance; see :func:`tallyframe.functions.levels.level_starts`.
    A cut must gain ``cut_price`` in log-likelihood, three times the logarithm
    of the number of weeks by default. Orders are counted per event before the
    event types are looked up; what reaches Python is a row for each type.
    """
    weeks = _weeks(STUDY_START, STUDY_END)
    price = 3 * math.log(len(weeks)) if cut_price is None else cut_price
    orders = clean_orders(read_table(spark, tables_dir, "ticket_purchases"), ["event_id", "created_dt_msk"])
    first_week = week_start(F.lit(STUDY_START))
    week = (F.datediff(week_start("created_dt_msk"), first_week) / 7).cast("int")
    of_events = orders.groupBy("event_id", week.alias("week")).agg(F.count("*").alias("orders"))
    weekly = materialize(of_events.join(_events(spark, tables_dir, "event_type_main"), "event_id", "left")
                         .groupBy("event_type_main", "week").agg(F.sum("orders").alias("orders")))
    everything = np.zeros(len(weeks))
    for row in weekly.groupBy("week").agg(F.sum("orders").alias("orders")).collect():      # one row for each week
        everything[row.week] = row.orders
    days = np.array([(last - first).days + 1 for first, last in weeks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for kind, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.zeros(len(weeks))
                for entry in found:
                    counts[entry["week"]] = entry["orders"]
                starts, before = level_starts(counts, days, price), None
                for start, end in zip(starts, [*starts[1:], len(weeks)]):
                    x, level = counts[start:end].sum(), counts[start:end].sum() / days[start:end].sum()
                    rows.append((kind, weeks[start][0], weeks[end - 1][1], int(x), level, level / before - 1 if before else None,
                                 x / everything[start:end].sum() if everything[start:end].any() else None))
                    before = level
            types = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)],
                                             names=["event_type_main", "first_day", "last_day", "orders", "orders_per_day", "change", "share"])

    series = weekly.groupBy("event_type_main").agg(F.collect_list(F.struct("week", "orders")).alias("found"))
    return series.mapInArrow(run, "event_type_main string, first_day date, last_day date, orders long, "
                                  "orders_per_day double, change double, share double")
