"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL = 1e-6
ABS = 1e-9


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.8g}")))
        elif isinstance(v, int):
            out.append((1, float(v)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, columns_too: bool = True):
    """Assert equal column names and equal multisets of rows (with float tolerance)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols = [d[0] for d in duck_rel.description]
    d_rows = duck_rel.fetchall()
    if columns_too:
        assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for i, (x, y) in enumerate(zip(s_sorted, d_sorted)):
        if not all(_same(a, b) for a, b in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark  {x}\n duckdb {y}")
