"""Reference DuckDB SQL for the job results, written for readability and testing rather than speed.

The files are in `sql` directories next to the jobs. A query can select from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL definitions, including intermediate results."""
    return set(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query for `name` over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
