"""Build literals and predicates as SQL strings.

SQL strings can be defined before a SparkSession exists, and a long expression is sent to the JVM in one call.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """Return an escaped SQL string literal. Braces are also escaped to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def map_literal(mapping: Mapping[str | int, str | int]) -> str:
    """Build a SQL map literal from a small mapping of strings or integers. Missing keys return null."""
    items = (
        quoted(item) if isinstance(item, str) else str(item)
        for pair in mapping.items()
        for item in pair
    )
    return f"map({', '.join(items)})"


def is_in_sql(column: str, labels: Iterable[str]) -> str:
    """Build an ``IN`` predicate for the given labels. It evaluates to null for a null value."""
    return f"`{column}` IN ({', '.join(map(quoted, labels))})"


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate requiring all columns to be non-null. Unlike ``dropna``, the optimiser can split it."""
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
