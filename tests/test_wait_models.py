"""Tests for the ER wait regressors against least squares, held-out rows and the exact Shapley formula."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tests import made_up
from tests.comparing import get_reference_pdf
from wardlens.errors import LeakageError
from wardlens.operators.learners import FeatureBins, TrainingSet, TreeSettings
from wardlens.operators.shapley import with_shapley_values
from wardlens.plans.er_wait import features, study
from wardlens.plans.er_wait.features import KEY, TARGET
from wardlens.plans.model_overview import combined_feature_importance
from wardlens.session import run_concurrently
from wardlens.sources.tables import Table

FEATURES = list(features.FEATURES)
SMALL_ENSEMBLE_SETTINGS = TreeSettings(trees=15)


def predict_least_squares(pdf):
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy(float)])
    return (
        x
        @ np.linalg.lstsq(x[~pdf.is_test], pdf[TARGET][~pdf.is_test].to_numpy(float))[0]
    )


def with_features(predictions_df, data_dir):
    return (
        predictions_df.toPandas()
        .merge(get_reference_pdf("er_wait_features", data_dir), how="outer")
        .sort_values(KEY)
    )


@pytest.fixture(scope="module")
def results(spark, sample_data):
    outputs = run_concurrently(
        spark,
        lambda: with_features(
            study.er_wait_linear_model(spark, sample_data), sample_data
        ),
        lambda: with_features(
            study.er_wait_boosted_trees(spark, sample_data, SMALL_ENSEMBLE_SETTINGS),
            sample_data,
        ),
        lambda: study.er_wait_model_comparison(
            spark, sample_data, SMALL_ENSEMBLE_SETTINGS
        ).collect(),
        lambda: study.er_wait_residual_summary(spark, sample_data).toPandas(),
    )
    return dict(zip([*study.MODELS, "comparison", "residuals"], outputs))


def test_linear_model_matches_least_squares_fit_on_training_rows(results):
    pdf = results["linear_model"]
    assert pdf.is_test.sum() == math.ceil(len(pdf) / 5)
    np.testing.assert_allclose(
        pdf.predicted_wait_min, predict_least_squares(pdf), atol=1e-6
    )


@pytest.mark.parametrize("size", [2, 4, 60])
def test_least_squares_handles_constant_and_collinear_features(spark, tmp_path, size):
    visits = [
        made_up.make_visit(
            i, facility_beds=10 * i, specialist_count=i, total_wait_time_min=i * i
        )
        for i in range(size)
    ]
    data_dir = made_up.write_raw_tables(tmp_path, visits=visits)
    pdf = with_features(study.er_wait_linear_model(spark, data_dir), data_dir)
    np.testing.assert_allclose(
        pdf.predicted_wait_min[~pdf.is_test],
        predict_least_squares(pdf)[~pdf.is_test],
        atol=1e-3,
    )


def test_boosted_trees_beat_urgency_means_on_held_out_rows(results):
    pdf = results["boosted_trees"]
    assert pdf.is_test.equals(results["linear_model"].is_test)
    test_pdf = pdf[pdf.is_test]
    urgency_means = pdf[~pdf.is_test].groupby("urgency_level")[TARGET].mean()
    baseline_mae = (
        (test_pdf.urgency_level.map(urgency_means) - test_pdf[TARGET]).abs().mean()
    )
    assert (test_pdf.predicted_wait_min - test_pdf[TARGET]).abs().mean() < baseline_mae


def test_comparison_evaluates_both_models_on_test_set(results):
    assert [row.model for row in results["comparison"]] == list(study.MODELS)
    for model, *metrics in results["comparison"]:
        test_pdf = results[model].query("is_test")
        errors = test_pdf.predicted_wait_min - test_pdf[TARGET]
        split_sizes = [len(results[model]) - len(test_pdf), len(test_pdf)]
        mse = (errors**2).mean()
        expected = [
            *split_sizes,
            errors.abs().mean(),
            math.sqrt(mse),
            1 - mse / test_pdf[TARGET].var(ddof=0),
        ]
        assert metrics == pytest.approx(expected)


def test_residual_summary_groups_by_half_hour_bucket(results):
    test_pdf = results["linear_model"].query("is_test")
    errors_by_bucket = (test_pdf.predicted_wait_min - test_pdf[TARGET]).groupby(
        test_pdf[TARGET] // 30 * 30
    )
    summary_pdf = results["residuals"].set_index("actual_from_min").sort_index()
    assert summary_pdf.visits.to_dict() == errors_by_bucket.size().to_dict()
    np.testing.assert_allclose(summary_pdf.bias_min, errors_by_bucket.mean())


def test_binning_low_cardinality_features_does_not_change_boosted_model(spark):
    df = spark.range(3000).selectExpr(
        "id", "pmod(hash(id, 1), 5) AS a", "pmod(hash(id, 2), 7) AS b"
    )
    df = df.selectExpr("*", "a * b + pmod(hash(id, 3), 20) AS y")
    settings = TreeSettings(trees=4)
    binned_df = (
        TrainingSet(df, ["a", "b"], "y", "id")
        .fit_boosted_regressor(settings)
        .predict(df, "binned")
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(binned_df)
    predictions_df = (
        GBTRegressor(labelCol="y", **settings.boosting())
        .fit(assembled_df)
        .transform(assembled_df)
    )
    assert predictions_df.where("abs(prediction - binned) > 1e-9").count() == 0


def test_full_model_learns_rare_urgency_level(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_waits = {"Critical": 10, "High": 200, "Medium": 260, "Low": 320}
    levels = [
        "Critical" if i % 100 == 0 else list(base_waits)[1 + i % 3] for i in range(3000)
    ]
    visits = [
        made_up.make_visit(
            i,
            urgency_level=level,
            total_wait_time_min=base_waits[level] + noise,
            facility_beds=beds,
        )
        for i, (level, noise, beds) in enumerate(
            zip(levels, rng.integers(0, 20, 3000), rng.integers(10, 500, 3000))
        )
    ]
    data_dir = made_up.write_raw_tables(tmp_path, visits=visits)
    pdf = with_features(study.er_wait_visit_explanations(spark, data_dir), data_dir)
    train_pdf = pdf[~pdf.is_test]
    baseline_errors = train_pdf[TARGET] - train_pdf.groupby("urgency_level")[
        TARGET
    ].transform("mean")
    assert np.linalg.norm(
        train_pdf.predicted_wait_min - train_pdf[TARGET]
    ) <= 1.02 * np.linalg.norm(baseline_errors)

    np.testing.assert_allclose(pdf.base_wait_min, train_pdf.predicted_wait_min.mean())
    reconstructed_predictions = pdf.base_wait_min + pdf.filter(
        like="_contribution"
    ).sum(axis=1)
    np.testing.assert_allclose(reconstructed_predictions, pdf.predicted_wait_min)
    assert (pdf.season_contribution == 0).all() and pdf.urgency_level_contribution.iloc[
        0
    ] < -200


def test_rare_values_get_separate_bins_in_large_dataset(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 90, id, 90) AS code", "IF(id = 7, 5, id % 2) AS few", "id AS many"
    )
    bins = FeatureBins.fit(df, df.columns, categories=["code"])
    assert bins.sizes == [91, 3, 32] and bins.unordered == {"code"}


def test_shapley_values_match_average_over_all_feature_permutations(spark):
    feature_names = ["a", "b", "c", "unused"]
    features_df = spark.range(400).selectExpr(
        "id", *(f"pmod(hash(id, '{name}'), 6) AS {name}" for name in "abc")
    )
    df = features_df.selectExpr(
        "*", "1 AS unused", "a * b + IF(c IN (1, 4), a * a, 0) AS y"
    )
    model = TrainingSet(
        df, feature_names, "y", "id", ["c", "unused"]
    ).fit_boosted_regressor(TreeSettings(trees=3))
    binned_features = (
        model.bins.assign(df)
        .orderBy("id")
        .select(*model.bins.columns.values())
        .toPandas()
        .to_numpy()
    )

    def convert_node(node, samples):
        """Convert an MLlib node to its leaf value or a tuple describing its split.

        The tuple holds the feature index, left bins, fraction of training rows sent left and both children.
        """
        if node.numDescendants() == 0:
            return node.prediction()
        feature_idx = (split := node.split()).featureIndex()
        left_bins = list(
            split.leftCategories()
            if feature_names[feature_idx] == "c"
            else range(int(split.threshold()) + 1)
        )
        left_mask = np.isin(samples[:, feature_idx], left_bins)
        children = convert_node(node.leftChild(), samples[left_mask]), convert_node(
            node.rightChild(), samples[~left_mask]
        )
        return feature_idx, left_bins, left_mask.mean(), *children

    def compute_expectation(node, sample, coalition):
        if isinstance(node, float):
            return node
        feature_idx, left_bins, p_left, left, right = node
        p_left = (
            float(sample[feature_idx] in left_bins)
            if feature_idx in coalition
            else p_left
        )
        return p_left * compute_expectation(left, sample, coalition) + (
            1 - p_left
        ) * compute_expectation(right, sample, coalition)

    roots = [
        convert_node(tree._java_obj.rootNode(), binned_features)
        for tree in model.fitted.trees
    ]

    def evaluate_coalition(sample, coalition):
        return np.dot(
            model.fitted.treeWeights,
            [compute_expectation(root, sample, coalition) for root in roots],
        )

    for row in with_shapley_values(
        model.predict(df.where("id < 20"), "predicted"), model
    ).collect():
        sample, expected = binned_features[row.id], np.zeros(len(feature_names))
        for order in itertools.permutations(range(len(feature_names))):
            expected[list(order)] += np.diff(
                [
                    evaluate_coalition(sample, order[:size])
                    for size in range(len(feature_names) + 1)
                ]
            )
        np.testing.assert_allclose(
            row.shapley, expected / math.factorial(len(feature_names)), atol=1e-9
        )
        assert row.baseline + sum(row.shapley) == pytest.approx(row.predicted)


def test_combined_importance_ranks_both_models_with_urgency_first(
    spark, odd_data, tmp_path
):
    combined_pdf = combined_feature_importance(
        spark, odd_data, str(tmp_path), SMALL_ENSEMBLE_SETTINGS
    ).toPandas()
    ranks = combined_pdf.groupby("model").importance_rank.apply(sorted).to_dict()
    assert ranks == {
        "ER Wait Predictor": list(range(1, 10)),
        "Readmission Risk": list(range(1, 11)),
    }
    top_features = (
        Table(spark, tmp_path, "er_wait_importance")
        .read()
        .where("is_top_feature")
        .collect()
    )
    assert [row.feature for row in top_features] == ["urgency_level"]
    assert Table(spark, tmp_path, "readmission_importance").read().count() == 10


def test_single_visit_yields_empty_training_set(spark, tmp_path):
    data_dir = made_up.write_raw_tables(tmp_path, visits=[made_up.make_visit(1)])
    assert [
        tuple(row) for row in study.er_wait_boosted_trees(spark, data_dir).collect()
    ] == [(1, 35, True, None)]
    assert study.er_wait_model_comparison(spark, data_dir).collect() == []
    assert study.er_wait_tree_attribution(spark, data_dir).collect() == []


def test_wait_component_as_feature_raises_leakage_error():
    with pytest.raises(LeakageError, match="time_to_triage_min"):
        features.check_target_leakage([*FEATURES, "time_to_triage_min"])
