"""Row keys for joining results back to their input rows, even when ids are null or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = "row_key"


def row_key(content_columns: Sequence[str] = ("text",)) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the content columns."""
    return F.struct("doc_id", F.xxhash64(*content_columns).alias("content")).alias(
        ROW_KEY
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on the row key, preserving the input schema."""
    key_col = unique_column_name(docs, ROW_KEY)
    return (
        docs.withColumn(key_col, row_key())
        .join(excluded_keys.select(F.col(ROW_KEY).alias(key_col)), key_col, "left_anti")
        .drop(key_col)
    )


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Deduplicate ``docs`` by row key, then emit each row ``copies`` times as given in ``copy_counts``."""
    key_col = unique_column_name(docs, ROW_KEY)
    copies_col = unique_column_name(docs, "copies")
    # Spark also applies the row_number = 1 filter before the shuffle, so heavily duplicated rows cause no skew.
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduped = (
        docs.withColumn(key_col, row_key(content_columns))
        .withColumn(copies_col, row_num)
        .filter(F.col(copies_col) == 1)
        .drop(copies_col)
    )
    counts = copy_counts.select(
        F.col(ROW_KEY).alias(key_col), F.col("copies").cast("int").alias(copies_col)
    )
    return (
        deduped.join(counts, key_col)
        .withColumn(copies_col, F.explode(F.array_repeat(F.lit(0), copies_col)))
        .drop(key_col, copies_col)
    )
