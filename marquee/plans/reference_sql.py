"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

Each ``<name>.sql`` beside the plan modules is a complete statement over
views named after the raw tables.  ``{{catalog_ctes}}`` expands to the shared
CTE chain in ``catalog_ctes.sql``.  The tests run these statements in DuckDB
and compare their rows with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if "{{catalog_ctes}}" in text:
        ctes = (_HERE / "catalog_ctes.sql").read_text(encoding="utf-8")
        ctes = "\n".join(line for line in ctes.splitlines() if not line.startswith("--"))
        text = text.replace("{{catalog_ctes}}", ctes)
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "catalog_ctes")
