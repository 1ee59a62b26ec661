"""Feature preparation, leakage checks and baselines for the ER wait time models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.errors import LeakageError
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.inference import correlations
from wardlens.operators.metrics import regression_errors
from wardlens.operators.shaping import record, summary_rows
from wardlens.plans.ingest.er_visits import WAIT_COLUMNS, read_clean_er_visits
from wardlens.sources.scratch import materialize, stage

KEY = "source_row"
TARGET = "total_wait_time_min"

# Features available at arrival time, in model input order.
CATEGORIES = ("urgency_level", "time_of_day", "day_of_week", "season")
FEATURES = (
    *CATEGORIES,
    "facility_beds",
    "nurse_patient_ratio",
    "specialist_count",
    "visit_hour",
    "visit_month",
)

# Grouping columns for each baseline. A baseline predicts the mean wait time of the visit's group.
BASELINES = {
    "by_urgency": ["urgency_level"],
    "by_urgency_and_time": ["urgency_level", "time_of_day"],
}


def check_target_leakage(features: Sequence[str]) -> None:
    """Raise ``LeakageError`` if the features include the total wait time or any of its components."""
    leaked_features = sorted(set(features) & set(WAIT_COLUMNS))
    if leaked_features:
        raise LeakageError(
            f"Not known on arrival, so not allowed as features: {', '.join(leaked_features)}."
        )


def read_complete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean visits with non-null features and target, leaving categorical features unencoded."""
    check_target_leakage(FEATURES)
    return (
        read_clean_er_visits(spark, data_dir)
        .select(KEY, *FEATURES, TARGET)
        .filter(all_not_null_sql(*FEATURES, TARGET))
    )


def er_wait_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table: nine numeric features and the total wait time target."""
    visits_df = stage(read_complete_visits(spark, data_dir))
    return CategoryCodes.fit(visits_df, CATEGORIES).encode(visits_df, KEY)


def er_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the wait time. A value close to 1 indicates target leakage."""
    return correlations(er_wait_features(spark, data_dir), FEATURES, TARGET)


def er_wait_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the group-mean baselines that a wait time model must outperform."""
    baseline_cols = sorted(
        {column for group_cols in BASELINES.values() for column in group_cols}
    )
    wait_counts_df = materialize(
        read_complete_visits(spark, data_dir).groupBy(*baseline_cols, TARGET).count()
    )
    mean_sql = f"sum({TARGET} * count) / sum(count)"
    predictions_df = wait_counts_df.withColumn(
        "overall", F.lit(wait_counts_df.selectExpr(mean_sql).first()[0]).cast("double")
    )
    for name, group_cols in BASELINES.items():
        means_df = wait_counts_df.groupBy(*group_cols).agg(
            F.expr(f"{mean_sql} AS {name}")
        )
        predictions_df = predictions_df.join(means_df, group_cols)
    visit_count = F.expr("coalesce(sum(count), 0)")
    errors = {
        name: regression_errors(TARGET, name, ("count", "overall"))
        for name in BASELINES
    }
    return summary_rows(
        predictions_df,
        (
            record(baseline=name, visits=visit_count, **errors[name])
            for name in BASELINES
        ),
    )
