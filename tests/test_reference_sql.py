"""Every report that has a reference SQL file is compared with it on DuckDB.

The SQL files sit beside each domain's query code and state, in plain SQL
over the same tables, what the report returns. Both the regular tables and
the small copy with NULLs, repeats and repeated keys are checked.
"""

from __future__ import annotations

import importlib
import pkgutil
from importlib import resources

import pytest

from tallyframe.plans import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# columns that plain SQL can state, for reports with others besides
STATED = {"device_rank_test": ["measure", "n_a", "n_b", "u", "superiority", "z"]}
DOMAINS = ("ticketing", "game", "catering", "service")


def _reports():
    out = []
    for domain in DOMAINS:
        folder = resources.files(f"tallyframe.plans.{domain}")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out.append((domain, entry.name[:-4]))
    return out


REPORTS = _reports()


def _function(domain, name):
    """The report, from whichever module of its domain has it."""
    package = importlib.import_module(f"tallyframe.plans.{domain}")
    modules = (importlib.import_module(f"{package.__name__}.{m.name}") for m in pkgutil.iter_modules(package.__path__))
    return next(getattr(m, name) for m in modules if hasattr(m, name))


def test_every_domain_has_reports():
    assert {d for d, _ in REPORTS} == set(DOMAINS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("domain,name", REPORTS, ids=[f"{d}.{n}" for d, n in REPORTS])
def test_matches_reference_sql(spark, duck_cache, domain, name, folder):
    tables = data_dir(folder)
    result = _function(domain, name)(spark, tables)
    if name in STATED:
        result = result.select(*STATED[name])
    assert_same_rows(result, duck_cache(tables).execute(reference_sql(domain, name)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kpi_summary_period_and_city_filters(spark, duck_cache, folder):
    import datetime as dt

    from tallyframe.plans.service import queries as service
    tables = data_dir(folder)
    con = duck_cache(tables)
    city = con.execute("SELECT min(city) FROM walk_requests").fetchall()[0][0]
    period = (dt.date(2025, 3, 1), dt.date(2025, 8, 31))
    sql = reference_sql("service", "kpi_summary").replace(
        "FROM walks GROUP BY ROLLUP (city)",
        "FROM walks WHERE walk_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31' AND city = $city "
        "GROUP BY ROLLUP (city)")
    assert sql != reference_sql("service", "kpi_summary")
    result = service.kpi_summary(spark, tables, period=period, cities=[city])
    assert_same_rows(result, con.execute(sql, {"city": city}))
