"""Reference SQL kept beside the reports.

Several reports have a plain SQL statement, stored as ``<report>.sql`` in the
report's package, that states what the report returns over tables registered
under their own names (``order_lines``, ``products``, ...).  The tests run it
in DuckDB and compare with the Spark result; it is never used to compute a
report.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """The SQL text of report ``name`` in ``ledgerlens.plans.<package>``."""
    return resources.files(f"ledgerlens.plans.{package}").joinpath(f"{name}.sql").read_text("utf-8")


def available(package: str) -> list[str]:
    """Names of the reports in ``package`` that have reference SQL."""
    folder = resources.files(f"ledgerlens.plans.{package}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
