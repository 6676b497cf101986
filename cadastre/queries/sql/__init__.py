"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

Each file is named after the query it implements. It references snapshot tables by name, and can also
reference any other file here or in ``shared/`` by name, like a view. A comment of the form
``-- Reads A in place of B.`` substitutes file A for file B throughout the statement.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a query's SQL, including the files it depends on as common table expressions."""
    overrides = re.findall(
        r"-- Reads (\w+) in place of (\w+)\.", _load_sql_files()[name]
    )
    sql_by_name = _load_sql_files() | {
        original: _load_sql_files()[replacement] for replacement, original in overrides
    }
    deps: dict[str, list[str]] = {}
    unvisited = [name]
    while unvisited:
        file = unvisited.pop()
        deps[file] = [
            ref
            for ref in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[file])
            if ref in sql_by_name
        ]
        unvisited += [dep for dep in deps[file] if dep not in deps]
    ctes = ",\n".join(
        f"{file} AS (\n{sql_by_name[file]})"
        for file in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in SQL_DIR.rglob("*.sql")
    }
