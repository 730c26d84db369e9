"""Currency conversion at the latest rate on or before each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small


def daily_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forward-fill a sparse rate table into a daily calendar.

    ``rates`` holds ``(rate_date, currency_code, nominal, rate)``: ``rate``
    target units per ``nominal`` units of the currency. Returns ``(calendar,
    latest)``: ``calendar`` has one row per currency and day from its first to
    its last quoted date, carrying the latest quote on or before that day;
    ``latest`` has each currency's last quote, which holds for all later days.
    The rate table is small (days x currencies), so the window over it is
    cheap, and both outputs can be broadcast.
    """
    quotes = (rates.dropDuplicates(["currency_code", "rate_date"])
                   .select("currency_code", "rate_date", F.struct("rate", "nominal").alias("quote")))
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    spans = quotes.withColumn("next_date", F.lead("rate_date").over(w))
    calendar = spans.select(
        "currency_code",
        F.explode(F.sequence("rate_date", F.coalesce(F.date_sub("next_date", 1), F.col("rate_date")))).alias("rate_day"),
        "quote")
    latest = spans.where(F.col("next_date").isNull()).select(
        "currency_code", F.col("rate_date").alias("last_rate_date"), F.col("quote").alias("last_quote"))
    return calendar, latest


def convert_currency(df: DataFrame, rates: DataFrame, amount: str = "revenue",
                     currency: str = "currency_code", date: str = "created_dt_msk",
                     target: str = "rub", out: str = "revenue_rub", rate_rows: int | None = None) -> DataFrame:
    """Add ``rate_used`` and ``out`` = ``amount`` x rate / nominal, 2 places.

    The amount is rounded once, at the end; ``rate_used`` shows the rate of one
    unit to 6 places and takes no part in it.

    Amounts in ``target`` pass through with rate 1. Other currencies use the
    quote of the same currency with the greatest date on or before ``date``;
    without one both columns are NULL. Currency codes match exactly.

    This is an as-of join expressed as two equi-joins against broadcast
    lookups, so the fact table is never shuffled or sorted by currency (one
    currency usually holds nearly all rows). ``rate_rows``, the row count of
    the rate table, bounds the per-currency lookup; without it the lookup is
    counted.
    """
    calendar, latest = daily_rates(rates)
    calendar = calendar.toDF("_fx_currency", "_fx_day", "_fx_quote")
    latest = latest.toDF("_fx_currency_last", "_fx_last_day", "_fx_last_quote")
    # Both lookups are built from the rate table alone, so counting them never
    # touches the facts. Each is checked on its own: ``latest`` has one row per
    # currency and stays broadcast even when the daily calendar is too large,
    # since a shuffle join keyed by currency alone would send nearly all rows
    # (one currency) to one task.
    calendar = broadcast_if_small(calendar)
    latest = broadcast_if_small(latest, rows=rate_rows)
    joined = (df.join(calendar, (F.col(currency) == F.col("_fx_currency")) & (F.col(date) == F.col("_fx_day")), "left")
                .join(latest, F.col(currency) == F.col("_fx_currency_last"), "left"))
    home = F.col(currency) == F.lit(target)
    quote = F.coalesce(F.col("_fx_quote"), F.when(F.col(date) > F.col("_fx_last_day"), F.col("_fx_last_quote")))
    rate, nominal = F.col("_fx_used.rate"), F.col("_fx_used.nominal")
    converted = F.round(F.col(amount) * rate / nominal, 2).cast("decimal(18,2)")
    return (joined.withColumn("_fx_used", quote)
                  .withColumn("rate_used", F.when(home, F.lit(1)).otherwise(rate / nominal).cast("decimal(18,6)"))
                  .withColumn(out, F.when(home, F.col(amount).cast("decimal(18,2)")).otherwise(converted))
                  .drop("_fx_currency", "_fx_day", "_fx_quote", "_fx_currency_last", "_fx_last_day", "_fx_last_quote",
                        "_fx_used"))
