"""DuckDB SQL reference implementations of the jobs.

The statements live in the ``sql`` folder next to each job and reference the input tables by name. They favour
readability over performance, and the tests compare each job's output against them. A ``-- uses: a, b`` comment
declares dependencies on other statements, whose results can then be queried as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.M)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep_name
            for dep in direct_deps
            for dep_name in (*_resolve_dependencies(dep), dep)
        )
    )


def list_statement_names() -> set[str]:
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query from ``<name>.sql``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
