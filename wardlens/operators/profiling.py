"""Data profiling helpers. Each function processes all its columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.ordering import number_rows_by_group
from wardlens.operators.shaping import (
    explode_records,
    label_rows,
    record,
    summary_rows,
    with_columns_no_inline,
)
from wardlens.sources.scratch import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15

# Partial sketches are first merged into this many groups so that no single task receives them all.
_SKETCH_MERGE_GROUPS = 256


def _normalize_columns(df: DataFrame) -> dict[str, Column]:
    """Normalize each column for comparison, mapping floating-point NaN to null and negative zero to zero."""
    return {
        column: F.expr(
            f"nanvl(`{column}`, NULL) + 0"
            if dtype in ("float", "double")
            else f"`{column}`"
        )
        for column, dtype in df.dtypes
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, null_rows, total_rows`` for every column."""
    total_rows = F.count("*")
    counts = (
        record(
            column_name=column,
            null_rows=F.count_if(F.isnull(value)),
            total_rows=total_rows,
        )
        for column, value in _normalize_columns(df).items()
    )
    return summary_rows(df, counts)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns in which every value is null or NaN."""
    empty_columns = null_counts(df).filter("null_rows = total_rows").collect()
    return df.drop(*(row.column_name for row in empty_columns))


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name, total_rows, null_rows, distinct_values, all_null`` for every column, with exact counts."""
    unpivot_expr = explode_records(
        record(at=index, value=value.cast("string"))
        for index, value in enumerate(_normalize_columns(df).values())
    )
    stats_df = (
        df.select(unpivot_expr)
        .groupBy("at", "value")
        .count()
        .groupBy("at")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
        )
    )
    columns_df = label_rows(df.sparkSession, df.columns, "column_name", "at")
    profile_df = (
        columns_df.join(F.broadcast(stats_df), "at", "left").drop("at").fillna(0)
    )
    return profile_df.withColumn("all_null", F.col("distinct_values") == 0)


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Return ``column_name, non_null_rows, approx_distinct`` for every column, shuffling only fixed-size sketches."""
    # Precompute the hashes because sketch aggregates evaluate their input without codegen.
    hashes = {
        column: F.when(F.isnotnull(value), F.xxhash64(value))
        for column, value in _normalize_columns(df).items()
    }
    sketches = (
        record(rows=F.count(name), sketch=F.hll_sketch_agg(name, _SKETCH_BITS)).alias(
            name
        )
        for name in hashes
    )
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
    partial_sketches_df = (
        with_columns_no_inline(df, **hashes).groupBy(merge_group).agg(*sketches)
    )
    estimates = (
        record(
            column_name=column,
            non_null_rows=F.expr(f"coalesce(sum(`{column}`.rows), 0)"),
            approx_distinct=F.expr(
                f"hll_sketch_estimate(hll_union_agg(`{column}`.sketch))"
            ),
        )
        for column in hashes
    )
    return summary_rows(partial_sketches_df, estimates)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, row_count`` for every distinct non-null value in the given string columns."""
    unpivot_expr = F.posexplode(F.array(*columns)).alias("at", "value")
    counts_df = (
        df.select(unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("at", "value")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(
        F.lit(list(columns))[F.col("at")].alias("column_name"), "value", "row_count"
    )


def rank_by_frequency(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``frequency_rank`` to value counts, ranking each group's most frequent value 1 and breaking ties by value."""
    keyed_df = materialize(counts_df).withColumn("_rarity", -F.col("row_count"))
    return number_rows_by_group(
        keyed_df, by, ["_rarity", "value"], "frequency_rank"
    ).drop("_rarity")


def preview(
    df: DataFrame, position_col: str, num_rows: int = 5, from_end: bool = False
) -> DataFrame:
    """Return the first or last rows by ``position_col``, since storage order is not guaranteed."""
    return (
        df.orderBy(F.desc(position_col) if from_end else F.asc(position_col))
        .limit(num_rows)
        .orderBy(position_col)
    )
