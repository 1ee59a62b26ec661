"""Training, evaluation and feature attribution for the linear and boosted tree ER wait time models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.importance import mean_absolute_ranking
from wardlens.operators.learners import STANDARD_TREES, TrainingSet, TreeSettings
from wardlens.operators.metrics import regression_errors
from wardlens.operators.sampling import holdout_condition
from wardlens.operators.shaping import record, summary_rows
from wardlens.operators.shapley import with_shapley_values
from wardlens.plans.er_wait.features import (
    CATEGORIES,
    FEATURES,
    KEY,
    TARGET,
    er_wait_features,
)
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)

MODEL_NAME = "ER Wait Predictor"
MODELS = ("linear_model", "boosted_trees")
RESIDUAL_BAND_MINUTES = 30


class WaitExperiment:
    """Fit and evaluate models on an 80/20 train/test split. Predictions are null if the training set is empty."""

    def __init__(self, features_df: DataFrame, settings: TreeSettings = STANDARD_TREES):
        staged_df = stage(features_df)
        self.settings = settings
        self.rows = staged_df.withColumn("is_test", holdout_condition(staged_df, KEY))
        self.training = TrainingSet(
            self.rows.filter("NOT is_test"), FEATURES, TARGET, KEY, CATEGORIES
        )

    def predict(self, df: DataFrame, model: str) -> DataFrame:
        """Fit one of ``MODELS`` and add its predictions to ``df`` in a column named after the model."""
        if self.training.size == 0:
            return df.withColumn(model, F.lit(None).cast("double"))
        if model == "linear_model":
            return df.withColumn(model, self.training.fit_least_squares().value())
        return self.training.fit_boosted_regressor(self.settings).predict(df, model)

    def predictions(self, model: str) -> DataFrame:
        """Return predicted and actual wait times for all visits."""
        return self.predict(self.rows, model).select(
            KEY, TARGET, "is_test", F.col(model).alias("predicted_wait_min")
        )

    def comparison(self) -> DataFrame:
        """Return both models' test error metrics, or no rows if the training or test set is empty."""
        for is_test, row_count, mean_wait in (
            self.rows.groupBy("is_test").agg(F.count("*"), F.avg(TARGET)).collect()
        ):
            log.info(
                "%s set: %d rows, mean wait %.1f min",
                "Test" if is_test else "Training",
                row_count,
                mean_wait,
            )
        test_df = self.rows.filter("is_test")
        for model in MODELS:
            test_df = self.predict(test_df, model)
        split_sizes = {
            "train_rows": F.lit(self.training.size).cast("bigint"),
            "test_rows": F.count("*"),
        }
        results = (
            record(model=model, **split_sizes, **regression_errors(TARGET, model))
            for model in MODELS
        )
        return summary_rows(test_df, results).filter("train_rows > 0 AND test_rows > 0")

    def residuals(self, model: str) -> DataFrame:
        """Summarize test residuals by 30-minute bucket of actual wait time. Negative bias means underprediction."""
        wait_bucket = F.expr(
            f"CAST({TARGET} DIV {RESIDUAL_BAND_MINUTES} * {RESIDUAL_BAND_MINUTES} AS int)"
        )
        return (
            self.predict(self.rows.filter("is_test"), model)
            .groupBy(wait_bucket.alias("actual_from_min"))
            .agg(
                F.count("*").alias("visits"),
                F.avg(TARGET).alias("mean_actual_min"),
                F.avg(model).alias("mean_predicted_min"),
                F.expr(f"avg({model} - {TARGET}) AS bias_min"),
                regression_errors(TARGET, model)["mae"].alias("mae"),
            )
        )

    def attributions(self) -> DataFrame:
        """Return all rows with ``baseline`` and a ``shapley`` struct that sum to the boosted model's ``predicted_wait_min``."""
        if self.training.size == 0:
            null_double = F.lit(None).cast("double")
            null_shapley = record(**dict.fromkeys(FEATURES, null_double))
            return self.rows.withColumns(
                {
                    "predicted_wait_min": null_double,
                    "baseline": null_double,
                    "shapley": null_shapley,
                }
            )
        model = self.training.fit_boosted_regressor(self.settings)
        return model.predict(
            with_shapley_values(self.rows, model), "predicted_wait_min"
        )


def _build_experiment(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> WaitExperiment:
    return WaitExperiment(er_wait_features(spark, data_dir), trees)


def er_wait_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual wait times for the least-squares baseline."""
    return _build_experiment(spark, data_dir).predictions("linear_model")


def er_wait_boosted_trees(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Return predicted and actual wait times for the boosted tree model."""
    return _build_experiment(spark, data_dir, trees).predictions("boosted_trees")


def er_wait_model_comparison(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Run the full experiment: encode, split, train both models and compare their test errors."""
    return _build_experiment(spark, data_dir, trees).comparison()


def er_wait_residual_summary(
    spark: SparkSession, data_dir: str, model: str = "linear_model"
) -> DataFrame:
    """Summarize a model's bias and mean absolute error by actual wait time."""
    return _build_experiment(spark, data_dir).residuals(model)


def er_wait_tree_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: TreeSettings = STANDARD_TREES,
) -> DataFrame:
    """Write each feature's mean absolute Shapley value over all visits, in minutes, and flag the top feature."""
    shapley_cols = {feature: f"shapley.{feature}" for feature in FEATURES}
    ranking_df = mean_absolute_ranking(
        _build_experiment(spark, data_dir, trees).attributions(), shapley_cols
    )
    importance_df = ranking_df.withColumns(
        {"model": F.lit(MODEL_NAME), "is_top_feature": F.col("importance_rank") == 1}
    )
    return Table(spark, out_dir, "er_wait_importance").replace(importance_df)


def er_wait_visit_explanations(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Decompose each visit's predicted wait time into the baseline and per-feature Shapley values, in minutes."""
    experiment = _build_experiment(spark, data_dir, trees)
    contribution_exprs = (
        f"shapley.{feature} AS {feature}_contribution" for feature in FEATURES
    )
    attributions_df = experiment.attributions().filter(
        F.lit(experiment.training.size > 0)
    )
    return attributions_df.selectExpr(
        KEY,
        "is_test",
        "predicted_wait_min",
        "baseline AS base_wait_min",
        *contribution_exprs,
    )
