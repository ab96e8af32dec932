"""DuckDB reference queries for independently verifying job results.

The queries are in the ``sql`` folders next to the jobs, one file per result. They use naive joins and sorts,
which are easy to verify but would not scale. A query may reference another by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_check(name: str) -> bool:
    return name in _FILES


def build_check_sql(name: str) -> str:
    """Build a single query over the raw tables, with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:from|join) (\w+)", sql):
            if dependency in _FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "with "
        + ",\n".join(f"{cte_name} as (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nselect * from {name}"
    )
