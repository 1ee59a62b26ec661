"""Combined summary tables for the readmission and ER wait time models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.learners import STANDARD_TREES, TreeSettings
from wardlens.operators.shaping import union_labelled
from wardlens.plans.er_wait import features as er_wait
from wardlens.plans.er_wait.study import er_wait_tree_attribution
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.readmission import features as readmission
from wardlens.plans.readmission.risk import (
    EXPORTED_FEATURES,
    readmission_feature_importance,
)
from wardlens.session import run_concurrently
from wardlens.sources.scratch import output_folder
from wardlens.sources.tables import Table


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-to-code mappings for both models."""
    complete_stays_df = read_clean_admissions(spark, data_dir).filter(
        all_not_null_sql(*readmission.FEATURES)
    )
    readmission_codes_df, er_wait_codes_df = run_concurrently(
        spark,
        lambda: CategoryCodes.fit(
            complete_stays_df, readmission.CATEGORICAL_FEATURES
        ).table,
        lambda: CategoryCodes.fit(
            er_wait.read_complete_visits(spark, data_dir), er_wait.CATEGORIES
        ).table,
    )
    return union_labelled(
        {"readmission": readmission_codes_df, "er_wait": er_wait_codes_df}, "model"
    )


def combine_importances(er_wait_df: DataFrame, readmission_df: DataFrame) -> DataFrame:
    """Union each model's top ten features. Importances are only comparable within a model (minutes vs. log-odds)."""
    combined_df = er_wait_df.select(*readmission_df.columns).union(readmission_df)
    return combined_df.filter(F.col("importance_rank") <= EXPORTED_FEATURES)


def combined_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: TreeSettings = STANDARD_TREES,
) -> DataFrame:
    """Write both models' most important features to a single dashboard table."""
    out_dir = output_folder(spark, out_dir)
    rankings = run_concurrently(
        spark,
        lambda: er_wait_tree_attribution(spark, data_dir, out_dir, trees),
        lambda: readmission_feature_importance(spark, data_dir, out_dir),
    )
    return Table(spark, out_dir, "feature_importance").replace(
        combine_importances(*rankings)
    )
