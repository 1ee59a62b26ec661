"""Feature engineering, train/test split and oversampling for the readmission models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.neighbours import nearest_neighbours
from wardlens.operators.oversampling import NEIGHBOURS, synthetic_minority
from wardlens.operators.sampling import holdout_condition, random_sample
from wardlens.plans.ingest.admissions import build_admissions_table
from wardlens.plans.readmission.labels import LABEL, with_readmission_label
from wardlens.sources.raw import ADMISSIONS
from wardlens.sources.scratch import materialize, stage

log = logging.getLogger(__name__)

KEY = "admission_id"

# Features available at discharge, in model input order.
FEATURES = (
    "age",
    "age_group",
    "gender",
    "blood_type",
    "medical_condition",
    "admission_type",
    "insurance_provider",
    "length_of_stay_days",
    "billing_amount",
    "test_results",
    "medication",
)
NUMERIC_FEATURES = ("age", "length_of_stay_days", "billing_amount")
CATEGORICAL_FEATURES = tuple(
    feature for feature in FEATURES if feature not in NUMERIC_FEATURES
)


def label_complete_admissions(admissions: DataFrame) -> DataFrame:
    """Label admissions, then drop those with null features. A dropped row can still count as a readmission."""
    flagged = admissions.withColumn("_complete", F.expr(all_not_null_sql(*FEATURES)))
    return with_readmission_label(flagged).filter("_complete").drop("_complete")


def encode_admissions(
    admissions: DataFrame, key_col: str
) -> tuple[DataFrame, CategoryCodes]:
    """Stage complete admissions for reuse; return their key, encoded features and label, plus the category codes."""
    labelled = stage(
        label_complete_admissions(admissions).select(key_col, *FEATURES, LABEL)
    )
    codes = CategoryCodes.fit(labelled, CATEGORICAL_FEATURES)
    return codes.encode(labelled, key_col), codes


def readmission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded feature table for the readmission models: eleven features and the label."""
    return encode_admissions(
        build_admissions_table(ADMISSIONS.read(spark, data_dir)), KEY
    )[0]


def split(labelled: DataFrame) -> DataFrame:
    """Flag a stratified 20% holdout as ``is_test`` and log each set's row count and readmission rate."""
    split_df = labelled.withColumn("is_test", holdout_condition(labelled, KEY, LABEL))
    for is_test, row_count, rate in (
        split_df.groupBy("is_test").agg(F.count("*"), F.avg(LABEL)).collect()
    ):
        log.info(
            "%s set: %d rows, %.2f%% readmitted",
            "Test" if is_test else "Training",
            row_count,
            100 * rate,
        )
    return split_df


def readmission_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split admissions 80/20 into training and test sets, stratified by label because readmissions are rare."""
    labelled = label_complete_admissions(
        build_admissions_table(ADMISSIONS.read(spark, data_dir))
    )
    return split(materialize(labelled.select(KEY, LABEL)))


def sample_to_explain(split_df: DataFrame, sample_size: int = 500) -> DataFrame:
    """Return a reproducible random sample of the test set."""
    return random_sample(split_df.filter("is_test").drop("is_test"), KEY, sample_size)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 test rows, small enough to plot in an explanation chart."""
    return sample_to_explain(readmission_stratified_split(spark, data_dir))


def readmission_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each readmitted row's five nearest neighbours within the readmitted class."""
    readmitted = materialize(
        readmission_features(spark, data_dir).filter(F.col(LABEL) == 1)
    )
    return nearest_neighbours(readmitted, KEY, FEATURES, NEIGHBOURS)


def readmission_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic readmitted rows needed to balance the classes of the full feature table."""
    return synthetic_minority(
        readmission_features(spark, data_dir), KEY, FEATURES, LABEL
    )
