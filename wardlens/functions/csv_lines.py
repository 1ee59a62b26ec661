"""Strict RFC 4180 parsing of single CSV lines.

Spark's built-in CSV functions silently repair stray and unclosed quotes. Input files are validated
against the standard instead, so malformed lines are counted rather than loaded with shifted columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Returns null for a null or malformed line."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`. Returns null if it is empty."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    is_quoted = F.startswith(field, F.lit('"'))
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
