"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by``, which must have no ties.

    Partial aggregation means each task shuffles only one row per key, however skewed the keys are.
    """
    payload = F.struct(*(column for column in df.columns if column not in keys))
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(payload, sort_key).alias("first"))
        .select(*keys, "first.*")
    )


def latest_first(timestamp_col: str) -> Column:
    """Return an ascending sort key that puts the latest TIMESTAMP_NTZ first, regardless of session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - `{timestamp_col}`")
