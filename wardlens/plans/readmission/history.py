"""Point-in-time patient history features and their effect on readmission model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.learners import TrainingSet
from wardlens.operators.metrics import class_counts, ranking_metrics
from wardlens.operators.ordering import running_totals
from wardlens.operators.shaping import literal_rows, union_all
from wardlens.plans.ingest.admissions import build_admissions_table
from wardlens.plans.readmission.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    split,
)
from wardlens.plans.readmission.labels import LABEL, with_readmission_label
from wardlens.session import run_concurrently
from wardlens.sources.raw import ADMISSIONS
from wardlens.sources.scratch import materialize, stage

_TOTALS = {
    "prior_admissions": "stays",
    "prior_stay_days": "stay_days",
    "prior_conditions": "new_conditions",
    "prior_readmissions": "returns",
}
# History feature transforms for the linear model. log1p dampens inflated totals when many patients share a name.
_MODEL_INPUTS = {name: f"log1p({name})" for name in _TOTALS} | {
    "recency": "30 / (30 + days_since_last_discharge)"
}
_GAIN_SCHEMA = "model string, positives bigint, negatives bigint, roc_auc double, average_precision double"


def _daily_history_events(labelled: DataFrame) -> DataFrame:
    """Aggregate history events by patient and effective date, the first day an admission may use them."""
    # A same-day discharge only takes effect on the following day.
    discharges = labelled.filter(all_not_null_sql("discharge_date")).selectExpr(
        "name",
        "greatest(discharge_date, date_of_admission + 1) AS day",
        "medical_condition",
        "discharge_date",
        "1 AS stays",
        "length_of_stay_days AS stay_days",
    )
    new_conditions = (
        discharges.filter(all_not_null_sql("medical_condition"))
        .groupBy("name", "medical_condition")
        .agg(F.min("day").alias("day"), F.lit(1).alias("new_conditions"))
    )
    readmissions = labelled.filter(F.col(LABEL) == 1).selectExpr(
        "name", "next_admission_date + 1 AS day", "1 AS returns"
    )
    sum_exprs = (F.sum(measure).alias(measure) for measure in _TOTALS.values())
    by_day = union_all([discharges, new_conditions, readmissions]).groupBy(
        "name", "day"
    )
    return by_day.agg(F.max("discharge_date").alias("discharged"), *sum_exprs)


def history_features(labelled: DataFrame) -> DataFrame:
    """Compute point-in-time history features per admission; null if the name or admission date is missing.

    Uses running totals over a per-patient timeline of events and admissions. There is no self-join, so a
    placeholder name cannot cause a row explosion. Materialize ``labelled`` if it is expensive to recompute.
    """
    has_name_and_date = all_not_null_sql("name", "date_of_admission")
    admissions = labelled.filter(has_name_and_date).selectExpr(
        "name", "date_of_admission AS day", "admission_id"
    )
    timeline = stage(
        union_all(
            [_daily_history_events(labelled.filter(has_name_and_date)), admissions]
        )
    )
    total_exprs = {name: f"coalesce({measure}, 0)" for name, measure in _TOTALS.items()}
    # Events have a null admission_id, so they sort before admissions on the same day.
    cumulative = running_totals(
        timeline,
        ["name"],
        ["day", "admission_id"],
        total_exprs,
        highest={"latest": "discharged"},
    )
    features = cumulative.filter(all_not_null_sql("admission_id")).selectExpr(
        "admission_id",
        "prior_admissions",
        "prior_stay_days",
        "prior_conditions",
        "datediff(day, latest) AS days_since_last_discharge",
        "prior_readmissions",
    )
    return union_all(
        [features, labelled.filter(f"NOT ({has_name_and_date})").select("admission_id")]
    )


def _stage_labelled_stays(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    labelled = with_readmission_label(
        build_admissions_table(ADMISSIONS.read(spark, data_dir))
    )
    date_cols = ("date_of_admission", "discharge_date", "next_admission_date")
    return stage(labelled.select(KEY, "name", *date_cols, LABEL, *extra_cols))


def patient_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's prior stays, conditions and readmissions as of each admission date."""
    return history_features(
        _stage_labelled_stays(
            spark, data_dir, "length_of_stay_days", "medical_condition"
        )
    )


def readmission_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's ranking metrics with and without history features on the same test set.

    Returns one row each for ``stay_only`` and ``with_history``, or no rows if the training set lacks a class.
    """
    labelled = _stage_labelled_stays(spark, data_dir, *FEATURES)
    complete = labelled.filter(all_not_null_sql(*FEATURES)).select(
        KEY, *FEATURES, LABEL
    )
    history_exprs = (
        f"coalesce({expr}, 0) AS {name}" for name, expr in _MODEL_INPUTS.items()
    )
    history = history_features(labelled).selectExpr(KEY, *history_exprs)
    split_df = split(
        stage(
            CategoryCodes.fit(complete, CATEGORICAL_FEATURES)
            .encode(complete, KEY)
            .join(history, KEY)
        )
    )

    feature_sets = {"stay_only": FEATURES, "with_history": (*FEATURES, *_MODEL_INPUTS)}
    training_sets = [
        TrainingSet(split_df.filter("NOT is_test"), cols, LABEL, KEY)
        for cols in feature_sets.values()
    ]
    if not training_sets[0].has_both_classes:
        return literal_rows(spark, [], _GAIN_SCHEMA)
    models = run_concurrently(
        spark, *(training_set.fit_logistic for training_set in training_sets)
    )
    probabilities = {
        name: model.probability() for name, model in zip(feature_sets, models)
    }
    scores = (
        split_df.filter("is_test")
        .withColumns(probabilities)
        .unpivot(LABEL, list(feature_sets), "model", "score")
    )
    return ranking_metrics(
        materialize(scores.groupBy("model", "score").agg(*class_counts(LABEL))), "model"
    )
