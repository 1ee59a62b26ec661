"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def record(**fields: Column | str | float | None) -> Column:
    """Build a struct from the given fields, treating plain Python values as literals."""
    return F.named_struct(*(F.lit(item) for field in fields.items() for item in field))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator expression that explodes each input row into one row per struct."""
    return F.inline(F.array(*records))


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without inlining expensive expressions into downstream filters.

    The optimiser would normally copy the expressions into each filter. Wrapping them in a single-row
    generator evaluates them once, and only for rows that pass the filters on other columns.
    """
    generated_df = rows.select(
        "*",
        explode_records(
            [record(**{f"_{name}": expr for name, expr in columns.items()})]
        ),
    )
    output_cols = dict.fromkeys([*rows.columns, *columns])
    return generated_df.selectExpr(
        *(
            f"`_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in output_cols
        )
    )


def summary_rows(rows: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Compute structs of global aggregates in a single pass and return one row per struct, even for empty input."""
    return rows.agg(F.array(*records).alias("records")).select(F.inline("records"))


def with_global_aggregates(summary_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row of a summary DataFrame.

    All rows are collected into a single task, so only use this when the row count has a small fixed bound.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return summary_df.agg(
        F.collect_list(F.struct("*")).alias("rows"), *agg_exprs
    ).select(F.inline("rows"), *aggregates)


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as fitted coefficients, without using a Python worker."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed_rows))


def label_rows(
    spark: SparkSession,
    labels: Sequence[str],
    label_col: str,
    position_col: str,
    first: int = 0,
) -> DataFrame:
    """Create a DataFrame of labels and positions. Left-join results to it so that empty groups still get a row."""
    rows = (
        {label_col: label, position_col: index}
        for index, label in enumerate(labels, first)
    )
    return literal_rows(spark, rows, f"{label_col} string, {position_col} int")
