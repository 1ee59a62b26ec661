"""Distributions of billing amount, length of stay and volume in the cleaned admissions data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.distributions import (
    QUARTILES,
    box_plot,
    describe,
    count_frequencies,
    histogram,
)
from wardlens.operators.ordering import number_rows
from wardlens.operators.shaping import with_global_aggregates
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.sources.scratch import materialize

# The rank error of a quartile estimate is at most 1 / QUARTILE_ACCURACY of the hospital's bill count.
QUARTILE_ACCURACY = 1_000


def billing_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the count, mean, exact median, standard deviation and skewness of billing amounts."""
    bills_df = read_clean_admissions(spark, data_dir).withColumn(
        "everyone", F.lit(True)
    )
    stats_df = describe(
        count_frequencies(bills_df, "everyone", "billing_amount"),
        "everyone",
        {"median": 0.5},
    )
    return stats_df.selectExpr(
        "coalesce(max(value_count), 0) AS value_count",
        *(
            f"max({stat}) AS {stat}_billing"
            for stat in ("mean", "median", "std", "skew")
        ),
    )


def billing_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count admissions in equal-width bins of billing amount."""
    return histogram(
        read_clean_admissions(spark, data_dir), "billing_amount", bins
    ).selectExpr(
        "bin_number",
        "CAST(lower_edge AS decimal(14,4)) AS lower_edge",
        "CAST(upper_edge AS decimal(14,4)) AS upper_edge",
        "rows AS admissions",
    )


def billing_box_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of billing amount by admission type."""
    counts_df = count_frequencies(
        read_clean_admissions(spark, data_dir), "admission_type", "billing_amount"
    )
    return box_plot(counts_df, "admission_type")


def approx_billing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billing quartiles per hospital using quantile sketches, whose size barely grows with row count."""
    cents = F.expr("CAST(billing_amount * 100 AS bigint)")
    stats_df = (
        read_clean_admissions(spark, data_dir)
        .filter(all_not_null_sql("hospital", "billing_amount"))
        .groupBy("hospital")
        .agg(
            F.count("*").alias("bills"),
            F.min("billing_amount").alias("min_billing"),
            F.percentile_approx(
                cents, list(QUARTILES.values()), QUARTILE_ACCURACY
            ).alias("cents"),
            F.max("billing_amount").alias("max_billing"),
        )
    )
    quartile_exprs = (
        f"CAST(cents[{i}] * 0.01 AS decimal(10,2)) AS {name}"
        for i, name in enumerate(QUARTILES)
    )
    return stats_df.selectExpr(
        "hospital", "bills", "min_billing", *quartile_exprs, "max_billing"
    )


def _length_of_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_frequencies(
        read_clean_admissions(spark, data_dir),
        "medical_condition",
        "length_of_stay_days",
    )


def stay_length_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics per condition, ranked by descending median."""
    stats_df = materialize(
        describe(_length_of_stay_counts(spark, data_dir), "medical_condition")
    )
    sortable_df = stats_df.selectExpr(
        "*", "median IS NULL AS unmeasured", "-median AS brevity"
    )
    return number_rows(
        sortable_df, ["unmeasured", "brevity", "medical_condition"], "place"
    ).selectExpr(
        "medical_condition",
        "value_count AS stays",
        *(f"{stat} AS {stat}_days" for stat in ("q1", "median", "q3", "mean", "std")),
        "CAST(place AS int) AS display_order",
    )


def stay_length_box_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of length of stay by condition, to identify unusually long stays."""
    return box_plot(_length_of_stay_counts(spark, data_dir), "medical_condition")


def monthly_admissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per month and flag the peak and lowest months, breaking ties by earliest month."""
    monthly_df = (
        read_clean_admissions(spark, data_dir)
        .groupBy(F.trunc("date_of_admission", "month").alias("month"))
        .agg(F.count("date_of_admission").alias("admissions"))
        .filter("admissions > 0")
    )
    # Years have four digits, so the number of monthly rows is bounded.
    with_extremes_df = with_global_aggregates(
        monthly_df,
        peak=F.expr("min_by(month, (-admissions, month))"),
        lowest=F.expr("min_by(month, (admissions, month))"),
    )
    return with_extremes_df.orderBy("month").selectExpr(
        "date_format(month, 'yyyy-MM') AS admission_month",
        "admissions",
        "month = peak AS is_peak",
        "month = lowest AS is_lowest",
    )
