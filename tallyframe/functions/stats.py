"""Tail probabilities of Student's t and chi-square as Spark expressions.

Spark SQL has neither distribution. With ``t = sqrt(nu) * tan(theta)`` the
density of Student's t with ``nu`` degrees of freedom becomes proportional to
``cos(theta) ** (nu - 1)`` on ``[0, pi/2)``, so the two-sided p-value of a
statistic ``t`` is

    p = I(theta0) / I(0),  theta0 = atan(|t| / sqrt(nu)),
    I(a) = integral of cos(theta) ** (nu - 1) from a to pi/2.

The mass of the integrand lies within about ``12 / sqrt(nu)`` of ``a``, so
each integral is cut there and evaluated by Simpson's rule with a fixed
number of panels. These lie closer towards the upper end, where the integrand
bends sharply for one to two degrees of freedom. The sum is taken with ``aggregate`` over ``sequence``. It is meant for summary
rows (one per test), not for every fact row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PANELS = 2000


def _integral(lo: Column, nu: Column, panels: int) -> Column:
    hi = F.least(F.lit(math.pi / 2), lo + F.lit(12.0) / F.sqrt(nu))

    def step(acc, i):
        weight = (F.when((i == 0) | (i == panels), F.lit(1.0))
                  .when(i % 2 == 1, F.lit(4.0))
                  .otherwise(F.lit(2.0)))
        u = i / F.lit(float(panels))
        x = hi - (hi - lo) * F.pow(u, F.lit(4.0))
        return acc + weight * F.pow(u, F.lit(3.0)) * F.pow(F.greatest(F.cos(x), F.lit(0.0)), nu - F.lit(1.0))

    total = F.aggregate(F.sequence(F.lit(0), F.lit(panels)), F.lit(0.0), step)
    return total * (hi - lo) * F.lit(4.0 / (3.0 * panels))


def t_two_sided_p(t, dof, panels: int = PANELS) -> Column:
    """Two-sided p-value ``P(|T| >= |t|)`` for Student's t with ``dof`` (>= 1)."""
    t = F.col(t) if isinstance(t, str) else t
    nu = (F.col(dof) if isinstance(dof, str) else dof).cast("double")
    theta0 = F.atan(F.abs(t) / F.sqrt(nu))
    p = _integral(theta0, nu, panels) / _integral(F.lit(0.0), nu, panels)
    return F.when(t.isNull() | nu.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def chi_square_tail(x, dof) -> Column:
    """Probability that a chi-square value with ``dof`` (whole, >= 1) degrees of freedom reaches ``x``.

    With ``h = x / 2`` it is the sum of ``exp(-h) h^j / gamma(j + 1)`` over
    ``j = dof/2 - 1, dof/2 - 2, ...`` down to 0 or 1/2. An odd ``dof`` adds the
    two-sided normal tail of ``sqrt(x)``, for which Student's t with ten
    million degrees of freedom stands in (it differs by less than 1e-7).
    """
    x, dof = (F.col(c) if isinstance(c, str) else c for c in (x, dof))
    half, odd, terms = x / 2, dof % 2 == 1, F.floor(dof / 2).cast("int")
    start = F.when(odd, F.lit(0.5)).otherwise(F.lit(0.0))
    first = -half + start * F.log(half) - F.when(odd, F.lit(math.lgamma(1.5))).otherwise(F.lit(0.0))

    def step(acc, i):
        log_term = F.when(i == 0, first).otherwise(acc.log_term + F.log(half) - F.log(i + start))
        return F.struct(log_term.alias("log_term"), (acc.total + F.exp(log_term)).alias("total"))

    places = F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<int>"))
    series = F.aggregate(places, F.struct(F.lit(0.0).alias("log_term"), F.lit(0.0).alias("total")), step).total
    tail = series + F.when(odd, t_two_sided_p(F.sqrt(x), F.lit(1e7))).otherwise(F.lit(0.0))
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.least(tail, F.lit(1.0)))
