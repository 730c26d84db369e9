"""Least squares from aggregated rows against a fit of the single rows. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.operators.regression import least_squares

SCHEMA = "y double, a string, b string, f int, x double"


def fit(spark, rows):
    return {(r.term, r.level): r for r in least_squares(spark.createDataFrame(rows, SCHEMA), "y", ["a", "b"], "f", "x").collect()}


def test_fit_equals_that_of_single_rows(spark):
    random = np.random.default_rng(5)
    rows = [(float(random.normal(4 + (i % 3) * 0.2)), "pqr"[i % 3], "uv"[int(random.integers(2))], int(random.integers(2)),
             float(random.uniform(0, 3))) for i in range(300)]
    got = fit(spark, [*rows, (None, "p", "u", 0, 1.0), (1.0, "p", "u", 0, None)])
    table = np.array([[1, a == "q", a == "r", b == "v", f, x] for _, a, b, f, x in rows], dtype=float)
    y = np.array([r[0] for r in rows])
    found = np.linalg.lstsq(table, y, rcond=None)[0]
    left = ((y - table @ found) ** 2).sum()
    errors = np.sqrt(left / (300 - 6) * np.diag(np.linalg.inv(table.T @ table)))
    order = [("intercept", None), ("a", "q"), ("a", "r"), ("b", "v"), ("f", None), ("x", None)]
    assert set(got) == set(order)
    assert [got[k].coefficient for k in order] == pytest.approx(found)
    assert [got[k].std_error for k in order] == pytest.approx(errors)
    assert got["x", None].n == 300 and got["x", None].r_squared == pytest.approx(1 - left / ((y - y.mean()) ** 2).sum())


def test_no_figures_without_a_unique_fit(spark):
    dependent = fit(spark, [(float(i), "pq"[i % 2], "uv"[i % 2], i // 4, float(i * i)) for i in range(8)])
    constant = fit(spark, [(1.0, "p", "u", i % 2, float(i * i)) for i in range(8)])
    for r in [*dependent.values(), *constant.values()]:
        assert r.n == 8 and (r.coefficient, r.std_error, r.t, r.r_squared) == (None,) * 4
