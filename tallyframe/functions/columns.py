"""Scalar column expressions: periods, seasons, safe ratios and rounding.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter")

# Meteorological seasons by calendar month.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """Monday on or before the date ``d``."""
    return F.trunc(_col(d).cast("date"), "week")


def period_start(d, grain: str) -> Column:
    """First day of the day, week (Monday start), month or quarter of ``d``.

    ``trunc`` has no ``day`` level (it silently yields NULL), so a day is the
    date itself.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    d = _col(d).cast("date")
    if grain == "day":
        return d
    return F.trunc(d, grain)


def season(d) -> Column:
    """'winter' Dec-Feb, 'spring' Mar-May, 'summer' Jun-Aug, 'autumn' Sep-Nov."""
    m = F.month(_col(d))
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def ratio(num, den) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def relative_change(current, previous) -> Column:
    """``(current - previous) / previous``; NULL for a NULL or zero previous."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.try_divide(cur - prev, prev)


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero at ``scale`` places, exactly.

    Doubles are first taken to a wide decimal so that a value such as 0.0625
    rounds as written rather than by its binary approximation; decimals round
    exactly as they are.
    """
    return F.round(_col(c).cast("decimal(38,12)"), scale)


def share_rounded(num, den, scale: int) -> Column:
    """``num / den`` rounded half away from zero, as double; NULL on a 0 divisor.

    Both sides should be decimals (money sums) so that the quotient is exact
    to well beyond ``scale`` places before it is rounded.
    """
    q = F.try_divide(_col(num), _col(den))
    return F.round(q, scale).cast("double")
