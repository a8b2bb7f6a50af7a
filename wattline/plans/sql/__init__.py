"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file holds the final SELECT of one query; ``common.sql``
holds the shared stages as common table expressions over the input
tables. The
tests run these texts in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """Full DuckDB text of one query: the shared stages, then its SELECT."""
    return _read("common.sql").rstrip() + "\n" + _read(f"{query}.sql")


def reference_sql_texts() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "common.sql"
    )
    return {name: reference_sql(name) for name in names}
