"""Wait time distributions in the cleaned ER visits data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import percent
from wardlens.operators.distributions import describe, count_frequencies, kernel_density
from wardlens.operators.inference import welch_test
from wardlens.operators.shaping import label_rows
from wardlens.plans.ingest.er_visits import WAIT_COLUMNS, read_clean_er_visits

SIGNIFICANCE_LEVEL = 0.05

# Values below these thresholds are reported as 0.
MIN_DENSITY = 1e-12
MIN_P_VALUE = 1e-100


def er_wait_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each of the four wait time columns."""
    waits_df = read_clean_er_visits(spark, data_dir).unpivot(
        [], list(WAIT_COLUMNS), "column_name", "minutes"
    )
    stats_df = describe(
        count_frequencies(waits_df, "column_name", "minutes"), "column_name"
    )
    measures_df = label_rows(spark, list(WAIT_COLUMNS), "column_name", "position")
    return measures_df.join(F.broadcast(stats_df), "column_name", "left").selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        *(
            f"{stat} AS {stat}_min"
            for stat in ("mean", "std", "lowest", "q1", "median", "q3", "highest")
        ),
    )


def _waits_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    triaged_df = read_clean_er_visits(spark, data_dir).filter(
        F.col("urgency_level").isin(*domain.URGENCY_LEVELS)
    )
    return count_frequencies(
        triaged_df,
        "urgency_level",
        "total_wait_time_min",
        on_time=F.count_if("benchmark_met"),
    )


def er_wait_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait statistics and benchmark compliance for the four urgency levels, numbered in clinical order."""
    counts_df = _waits_by_urgency(spark, data_dir)
    volumes_df = counts_df.groupBy("urgency_level").agg(
        F.sum("rows").alias("visits"),
        percent(F.sum("on_time"), F.sum("rows")).alias("pct_benchmark_met"),
    )
    return (
        label_rows(
            spark, domain.URGENCY_LEVELS, "urgency_level", "clinical_order", first=1
        )
        .join(F.broadcast(volumes_df), "urgency_level", "left")
        .join(
            F.broadcast(describe(counts_df, "urgency_level", {"median": 0.5})),
            "urgency_level",
            "left",
        )
        .selectExpr(
            "urgency_level",
            "clinical_order",
            "coalesce(visits, 0) AS visits",
            "pct_benchmark_met",
            *(f"{stat} AS {stat}_wait_min" for stat in ("mean", "median", "std")),
        )
    )


def er_wait_density_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of total wait time per urgency level, for a violin plot."""
    density_df = kernel_density(_waits_by_urgency(spark, data_dir), "urgency_level")
    density = F.when(F.col("density") < MIN_DENSITY, 0.0).otherwise(F.col("density"))
    return density_df.withColumnRenamed("position", "wait_min").withColumn(
        "density", density
    )


def er_urban_rural_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean waits at urban and rural hospitals with Welch's t-test, which does not assume equal variances."""
    region = F.col("region")
    p_value = F.col("p_value")
    visits_df = read_clean_er_visits(spark, data_dir)
    result_df = welch_test(
        visits_df, "total_wait_time_min", region == "Urban", region == "Rural"
    )
    renames = {
        "first_n": "urban_n",
        "second_n": "rural_n",
        "first_mean": "urban_mean",
        "second_mean": "rural_mean",
    }
    return result_df.withColumnsRenamed(renames).withColumns(
        {
            "p_value": F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
            "reject_null": p_value < SIGNIFICANCE_LEVEL,
        }
    )
