"""Plain SQL versions of the queries for DuckDB, used to cross-check the Spark jobs on a second engine.

Each package keeps its statements in an `sql` folder, one file per result. A statement may select
from the raw tables and from any other statement by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def statement_names() -> list[str]:
    """Return the names of all statements, including intermediate ones."""
    return list(_load_statements())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the SQL's direct and transitive dependencies in topological order."""
    names = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_statements()
    ]
    ordered = [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
    return list(dict.fromkeys(ordered))


def inline_dependencies(sql: str) -> str:
    """Prepend the SQL's dependencies as CTEs, so that it requires only the raw tables."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]}\n)"
        for name in _resolve_dependencies(sql)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)"


def build_statement(name: str) -> str:
    """Return the named statement, ready to run against views named after the raw tables."""
    return inline_dependencies(_load_statements()[name])
