"""Exact quantiles and summary statistics for box plots, histograms and violin plots.

Spark's ``percentile`` collects all of a group's values in one task. These operators instead use a
frequency table of distinct values and their counts, which stays distributed. Values must be integers
or decimals with at most two decimal places.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import running_totals
from wardlens.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_frequencies(
    df: DataFrame, group_col: str, value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return the count (``rows``) of each distinct ``value`` per group, including null, plus any extra aggregates."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    counts_df = df.groupBy(group_col, F.col(value_col).alias("value")).agg(
        F.count("*").alias("rows"), *agg_exprs
    )
    return materialize(counts_df).filter(all_not_null_sql(group_col))


def describe(
    counts_df: DataFrame, group_col: str, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``value_count, mean, std, skew, lowest, highest`` and quantiles per group of :func:`count_frequencies`.

    Standard deviation and skewness are bias-adjusted sample statistics. Quantiles are linearly
    interpolated between the two nearest values.
    """
    weight = "IF(value IS NULL, 0, rows)"
    ranked_df = running_totals(
        counts_df,
        [group_col],
        ["value"],
        {"reached": weight},
        {"n": weight, "total": "value * rows"},
    )
    # Decimal arithmetic makes the mean of identical values exact, so their variance is exactly 0.
    mean = F.expr(
        "double(try_divide(CAST(total AS decimal(22,2)), CAST(n AS decimal(14,0))))"
    )
    sum_squares, sum_cubes = (
        f"sum(rows * pow(double(value) - mean, {power}))" for power in (2, 3)
    )
    skew = f"coalesce(try_divide({sum_cubes}, pow({sum_squares}, 1.5)), 0) * n * sqrt(n - 1) / (n - 2)"

    def interpolate_quantile(probability: float) -> Column:
        position = f"({probability}D * (n - 1))"
        lower, upper = (
            f"min(IF(reached > {round_fn}{position}, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({position} - floor{position}) * (double({upper}) - {lower})"
        )

    return (
        ranked_df.withColumn("mean", mean)
        .groupBy(group_col, "n", "mean")
        .agg(
            F.expr(f"IF(n > 1, sqrt({sum_squares} / (n - 1)), NULL) AS std"),
            F.expr(f"IF(n > 2, {skew}, NULL) AS skew"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
        .withColumnRenamed("n", "value_count")
    )


def box_plot(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute quartiles, whiskers and the number of outliers (more than 1.5 IQR outside the box) per group."""
    counts_df = counts_df.filter(all_not_null_sql("value"))
    quartiles_df = materialize(
        describe(counts_df, group_col).select(group_col, "value_count", *QUARTILES)
    )
    # Quartiles of values with two decimal places have at most four, so decimal arithmetic gives exact fences.
    q1, q3 = (F.col(name).cast("decimal(15,4)") for name in ("q1", "q3"))
    fence_offset = (q3 - q1) * F.lit(Decimal("1.5"))
    is_inlier = F.col("value").between(q1 - fence_offset, q3 + fence_offset)
    inlier_value = F.when(is_inlier, F.col("value").cast("double"))
    return (
        join_lookups(counts_df, {group_col: quartiles_df}, spread_by="value")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(inlier_value), "q1").alias("lower_whisker"),
            F.greatest(F.max(inlier_value), "q3").alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))).alias("outliers"),
        )
    )


def kernel_density(
    counts_df: DataFrame, group_col: str, n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group using Scott's rule, skipping zero-variance groups.

    The grid runs from two bandwidths below the minimum value to two above the maximum.
    """
    counts_df = counts_df.filter(all_not_null_sql("value"))
    grids_df = describe(counts_df, group_col, {}).filter("highest > lowest")
    grids_df = grids_df.selectExpr(
        group_col,
        "value_count",
        "std * pow(value_count, -0.2) AS bandwidth",
        "lowest - 2 * bandwidth AS start",
        f"(highest + 2 * bandwidth - start) / {n_points - 1} AS step",
    )
    grid_points_df = (
        counts_df.join(grids_df, group_col)
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("position", F.expr("start + grid_point * step"))
    )
    kernel_term = F.expr(
        "rows * exp(-pow((position - value) / bandwidth, 2) / 2) / (value_count * bandwidth)"
    )
    return grid_points_df.groupBy(group_col, "grid_point", "bandwidth", "position").agg(
        (F.sum(kernel_term) / math.sqrt(2 * math.pi)).alias("density")
    )


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Return ``bin_number, lower_edge, upper_edge, rows`` for equal-width bins, or no rows if there are no values.

    The last bin includes its upper edge. Values are scaled to integer hundredths, so rounding never puts
    a boundary value in the wrong bin. If all values are equal, they are centred in a range of width 1.
    """
    scaled_df = df.select(F.expr(f"CAST(`{value_col}` * 100L AS bigint) AS units"))
    low, high = scaled_df.agg(F.min("units"), F.max("units")).first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 50, (high or 0) + 50
    bin_number = F.expr(
        f"least((units - {low}L) * {bins} DIV {high - low}L + 1, {bins})"
    )
    counts_df = scaled_df.groupBy(bin_number.alias("id")).agg(
        F.count("units").alias("rows")
    )

    def build_edge_sql(edge_idx: str) -> str:
        return f"CAST({low}L * {bins} + ({edge_idx}) * {high - low}L AS decimal(20,0)) / {100 * bins}"

    return (
        df.sparkSession.range(1, n_output_bins + 1, 1, 1)
        .join(F.broadcast(counts_df), "id", "left")
        .selectExpr(
            "CAST(id AS int) AS bin_number",
            f"{build_edge_sql('id - 1')} AS lower_edge",
            f"{build_edge_sql('id')} AS upper_edge",
            "coalesce(rows, 0) AS rows",
        )
    )
