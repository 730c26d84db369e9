"""Declared schemas of the source tables and a reader that never infers.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading
with the declared schema keeps types stable (money as ``decimal(18,2)``,
wall-clock times as ``timestamp_ntz``) whatever the files carry, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticket_purchases": _schema(
        ("order_id", _L), ("user_id", _S), ("created_dt_msk", _DATE),
        ("created_ts_msk", _TS), ("event_id", _L), ("cinema_circuit", _S),
        ("age_limit", _I), ("currency_code", _S), ("device_type_canonical", _S),
        ("revenue", _MONEY), ("service_name", _S), ("tickets_count", _I),
        ("total", _MONEY)),
    "ticket_events": _schema(
        ("event_id", _L), ("event_name_code", _S), ("event_type_main", _S),
        ("event_type_description", _S), ("city_id", _I), ("organizers", _S)),
    "ticket_cities": _schema(("city_id", _I), ("city_name", _S), ("region_id", _I)),
    "ticket_regions": _schema(("region_id", _I), ("region_name", _S)),
    "fx_rates": _schema(
        ("rate_date", _DATE), ("currency_code", _S), ("nominal", _I),
        ("rate", T.DecimalType(12, 4))),
    "game_players": _schema(
        ("user_id", _L), ("payer", _B), ("race_id", _I), ("class_id", _I),
        ("country_code", _S), ("level", _I), ("registered_on", _DATE)),
    "game_purchases": _schema(
        ("transaction_id", _L), ("user_id", _L), ("item_id", _L), ("amount", _D),
        ("purchase_date", _DATE), ("seller_id", _L)),
    "game_items": _schema(("item_id", _L), ("item_name", _S)),
    "game_races": _schema(("race_id", _I), ("race_name", _S)),
    "catering_places": _schema(
        ("place_id", _L), ("name", _S), ("category", _S), ("address", _S),
        ("district", _S), ("hours", _S), ("lat", _D), ("lng", _D), ("rating", _D),
        ("price", _S), ("avg_bill", _S), ("middle_avg_bill", _D), ("chain", _I),
        ("seats", _I)),
    "walk_requests": _schema(
        ("request_id", _L), ("request_ts", _TS), ("client_id", _L), ("city", _S),
        ("district", _S), ("channel", _S), ("order_type", _S), ("status", _S)),
    "walk_visits": _schema(
        ("request_id", _L), ("walk_date", _S), ("walker_id", _L),
        ("duration_min", _I), ("price", _S), ("lat", _D), ("lon", _D)),
}

ORDER_COLUMNS = [f.name for f in SCHEMAS["ticket_purchases"].fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Present row count of a source table; counting a bare Parquet scan reads only the file footers."""
    return read_table(spark, tables_dir, name).count()
