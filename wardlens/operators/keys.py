"""Counts of unique key and foreign key violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.shaping import explode_records, record, summary_rows, union_all


def count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with ``repeated_rows``, the count of rows beyond the first per key. Nulls compare equal."""
    return (
        df.groupBy(*key_cols)
        .count()
        .selectExpr("coalesce(sum(count - 1), 0) AS repeated_rows")
    )


def match_counts(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key column, count the rows with no match in its single-column reference DataFrame.

    Returns ``key_column, candidate_rows, unmatched_rows, null_rows``. Source and reference values are unioned
    and aggregated instead of joined, so all columns share a scan and hot keys cause no skew.
    """
    values = explode_records(
        record(key=i, value=F.col(column).cast("string"))
        for i, column in enumerate(references)
    )
    source_df = df.select(values, F.lit(1).alias("rows"), F.lit(False).alias("known"))
    reference_dfs = (
        reference_df.toDF("value").selectExpr(
            f"{i} AS key", "CAST(value AS string)", "0 AS rows", "true AS known"
        )
        for i, reference_df in enumerate(references.values())
    )
    value_counts_df = (
        union_all([source_df, *reference_dfs])
        .groupBy("key", "value")
        .agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    )

    def count_rows(key_index: int, condition: str) -> Column:
        return F.expr(
            f"coalesce(sum(IF(key = {key_index} AND ({condition}), rows, 0)), 0)"
        )

    results = (
        record(
            key_column=column,
            candidate_rows=count_rows(i, "true"),
            unmatched_rows=count_rows(i, "value IS NULL OR NOT known"),
            null_rows=count_rows(i, "value IS NULL"),
        )
        for i, column in enumerate(references)
    )
    return summary_rows(value_counts_df, results)
