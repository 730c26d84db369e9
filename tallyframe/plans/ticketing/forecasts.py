"""Forecasts from the order history before a cutoff date.

Nothing dated on or after the cutoff takes part in a prediction. Models learn
from an earlier cutoff, one period before, whose outcome is already known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.ticketing.queries import clean_orders
from tallyframe.sources.store import materialize
from tallyframe.sources.tables import read_table

CUTOFF = dt.date(2024, 10, 1)
LAST_DAY = dt.date(2024, 10, 31)
RECENT_DAYS = 28
BEHAVIOUR = ["log_orders", "log_recent", "log_days_since", "log_pace", "log_active_days"]


def buyer_behaviour(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per buyer with an order before ``cutoff``: their number and what it was like until then."""
    day = F.col("created_dt_msk")
    since = F.datediff(F.lit(cutoff), day)
    days = orders.where(day < F.lit(cutoff)).groupBy("user_id", day).agg(F.count("*").alias("orders"))
    buyers = days.groupBy("user_id").agg(
        F.sum("orders").alias("orders_before"), F.min(since).alias("last"), F.max(since).alias("first"),
        F.sum(F.when(since <= RECENT_DAYS, F.col("orders")).otherwise(0)).alias("recent"), F.count("*").alias("days"))
    return buyers.select(
        "user_id", "orders_before", F.log("orders_before").alias("log_orders"), F.log1p("recent").alias("log_recent"),
        F.log("last").alias("log_days_since"), F.log(F.col("orders_before") / F.col("first")).alias("log_pace"),
        F.log("days").alias("log_active_days"))


def with_return(buyers: DataFrame, orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Add ``returned``: whether the buyer orders from ``first`` to ``last``."""
    again = (orders.where(F.col("created_dt_msk").between(F.lit(first), F.lit(last)))
             .select("user_id").distinct().withColumn("_again", F.lit(True)))
    return buyers.join(again, "user_id", "left").withColumn("returned", F.col("_again").isNotNull()).drop("_again")


def score_returns(orders: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Each buyer's chance, ``score``, to order again within ``days`` days from ``cutoff`` on.

    A logistic regression on the buyer's behaviour, fitted where the answer is
    known: on the buyers and the returns of the period that ends at the cutoff.
    If that period has no buyers, or all of them acted alike, every score is
    the share that returned, moved a little toward one half.
    """
    known = orders.where(F.col("created_dt_msk") < F.lit(cutoff))
    earlier = cutoff - dt.timedelta(days=days)
    past = materialize(with_return(buyer_behaviour(known, earlier), known, earlier, cutoff - dt.timedelta(days=1))
                       .withColumn("label", F.col("returned").cast("double")))
    buyers = buyer_behaviour(known, cutoff)
    seen, back = past.agg(F.count("*"), F.sum("label")).first()
    if not seen or back in (0, seen):
        return buyers.withColumn("score", F.lit(((back or 0) + 1) / (seen + 2)))
    model = Pipeline(stages=[VectorAssembler(inputCols=BEHAVIOUR, outputCol="features"),
                             LogisticRegression(regParam=0.001, maxIter=50)]).fit(past)
    return model.transform(buyers).withColumn("score", vector_to_array("probability")[1])


def repeat_buyer_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Chance that each buyer orders again from the cutoff to the last day, and whether they did.

    ``score`` ranks buyers for a mailing; ``returned`` serves to judge it
    afterwards and has no part in it.
    """
    orders = materialize(clean_orders(read_table(spark, tables_dir, "ticket_purchases"), ["user_id", "created_dt_msk"]))
    scored = score_returns(orders, cutoff, (last_day - cutoff).days + 1)
    return with_return(scored, orders, cutoff, last_day).select("user_id", "orders_before", "returned", "score")
