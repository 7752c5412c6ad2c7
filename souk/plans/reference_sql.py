"""Reference SQL for the reports, kept beside the plans as ``sql/<report>.sql``.

Each file holds the final SELECT of one report; ``sql/warehouse.sql`` holds the
shared layers (staging, star, conditions, views) as common table expressions
over the nine raw tables. Together they state in plain SQL what a report
returns, and the tests compare each DataFrame plan with its statement run by
DuckDB over the same Parquet files.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "souk.plans"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", name).read_text()


def reference_names() -> list[str]:
    """Reports that have a reference statement."""
    folder = resources.files(_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "warehouse.sql")


def reference_sql(name: str) -> str:
    """The complete statement for one report: shared layers, then its final SELECT."""
    layers = "\n".join(line for line in _read("warehouse.sql").splitlines() if not line.startswith("--")).rstrip()
    final = _read(f"{name}.sql").strip()
    if final[:4].upper() == "WITH":
        return f"{layers},\n{final[4:].lstrip()}"
    return f"{layers}\n{final}"
