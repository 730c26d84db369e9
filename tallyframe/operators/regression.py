"""Least squares over categorical and numeric variables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = "term string, level string, coefficient double, std_error double, t double, n long, r_squared double"


def least_squares(df: DataFrame, target: str, factors: list[str], flag: str, number: str) -> DataFrame:
    """Fit ``target`` on an intercept, ``factors``, a 0/1 ``flag`` and a ``number``.

    Each value of a factor is a variable of its own, but for the smallest, with
    which the others are compared. One row per variable, with classical
    standard errors; these are NULL if there are no more rows than variables.
    If variables depend on each other, or the target does not vary, all figures
    but ``n`` are NULL. Rows with a NULL in a column used are left out.

    Spark reduces the rows to counts, means and squared deviations per
    combination of factors and flag. Only this table, whose size does not grow
    with the number of rows, goes to the one task that solves the equations.
    """
    cells = df.dropna(subset=[target, *factors, flag, number]).groupBy(*factors, flag).agg(
        F.count("*").alias("_n"), F.avg(target).alias("_y"), F.avg(number).alias("_x"),
        (F.var_pop(target) * F.count("*")).alias("_yy"), (F.var_pop(number) * F.count("*")).alias("_xx"),
        (F.covar_pop(target, number) * F.count("*")).alias("_xy"), F.min(target).alias("_low"), F.max(target).alias("_high"))

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([*factors, flag])
        names, columns = [("intercept", None)], [np.ones(len(cells))]
        for factor in factors:
            for level in sorted(cells[factor].unique())[1:]:
                names.append((factor, level))
                columns.append((cells[factor] == level).to_numpy(float))
        names += [(flag, None), (number, None)]
        columns += [cells[flag].to_numpy(float), cells["_x"].to_numpy(float)]
        out, n = pd.DataFrame(names, columns=["term", "level"]), int(cells["_n"].sum())
        out[["coefficient", "std_error", "t", "r_squared"]], out["n"] = np.nan, n
        # a row per combination at its means, and one for how the number varies within them
        weight, within = np.sqrt(cells["_n"].to_numpy(float)), float(np.sqrt(cells["_xx"].sum()))
        slope = cells["_xy"].sum() / within if within else 0.0
        mean = np.average(cells["_y"], weights=cells["_n"])
        rows = np.vstack([np.column_stack(columns) * weight[:, None], np.eye(len(names))[-1] * within])
        values = np.append((cells["_y"] - mean) * weight, slope)
        size = np.linalg.norm(rows, axis=0)
        if cells["_low"].min() < cells["_high"].max() and size.all() and np.linalg.matrix_rank(rows / size) == len(names):
            found = np.linalg.lstsq(rows / size, values, rcond=None)[0] / size
            inner = cells["_yy"].sum()
            left = float(((rows @ found - values) ** 2).sum() + max(inner - slope ** 2, 0.0))
            out["r_squared"] = 1 - left / (inner + float((values[:-1] ** 2).sum()))
            out["coefficient"] = found + np.eye(len(names))[0] * mean
            if n > len(names):
                spread = np.diag(np.linalg.inv((rows / size).T @ (rows / size))) / size ** 2
                out["std_error"] = np.sqrt(left / (n - len(names)) * spread)
                out["t"] = out["coefficient"] / out["std_error"].where(out["std_error"] > 0)
        return out[["term", "level", "coefficient", "std_error", "t", "n", "r_squared"]]

    figures = cells.groupBy().applyInPandas(solve, FIGURES)
    return figures.select(*[F.nanvl(c, F.lit(None)).alias(c) if kind == "double" else c for c, kind in figures.dtypes])
