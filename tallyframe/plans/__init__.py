"""Ready-made reports, one function per report taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the source tables as
``<name>.parquet``. Jobs that write tables put them under the session's
output folder (see :func:`tallyframe.session.output_root`).

Each domain package keeps, beside its query code, a DuckDB-dialect SQL file
per report stating what the report returns over the same tables; the test
suite compares the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(domain: str, name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` of domain package ``domain``."""
    return resources.files(f"{__name__}.{domain}").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(domain: str, name: str) -> bool:
    return resources.files(f"{__name__}.{domain}").joinpath(f"{name}.sql").is_file()
