"""Plain-SQL statements of what the jobs compute, in DuckDB's dialect, for checking results.

Each ``sql`` folder beside the jobs holds one SELECT per file. A file that builds on other files
names them in a ``-- uses:`` line and reads them like tables.
"""

from __future__ import annotations

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    lines = [
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    used = (
        " ".join(line.removeprefix(_DEPENDENCY_PREFIX) for line in lines)
        .replace(",", " ")
        .split()
    )
    graph = {name: used}
    for other in used:
        graph |= _build_dependency_graph(other)
    return graph


def list_sql_query_names() -> set[str]:
    """The names of all results that are stated in SQL."""
    return set(_load_statements())


def build_sql_query(name: str) -> str:
    """One self-contained statement over the raw tables that computes the named result."""
    order = TopologicalSorter(_build_dependency_graph(name)).static_order()
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{_load_statements()[part]})" for part in order
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
