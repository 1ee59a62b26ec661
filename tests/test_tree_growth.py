"""Tests comparing trees trained on packed rows with MLlib's trees."""

import numpy as np
import pytest

from wardlens.operators import learners, shapley, tree_growth
from wardlens.operators.learners import PackedTreeModel, TrainingSet, TreeSettings
from wardlens.operators.shapley import with_shapley_values
from wardlens.session import run_concurrently

FEATURES = ["amount", "age", "ward", "shift", "constant"]
CATEGORIES = ["ward", "shift", "constant"]


def make_training_df(spark, num_rows=6000):
    ranges = {"amount": 5000, "age": 90, "ward": 7, "shift": 3, "noise": 60}
    column_exprs = (
        f"pmod(hash(id, '{name}'), {upper_bound}) AS {name}"
        for name, upper_bound in ranges.items()
    )
    features_df = spark.range(num_rows).selectExpr("id", *column_exprs)
    wait_expr = "amount / 200 + IF(ward IN (1, 4), age, 20) * shift / 3 + noise"
    return features_df.selectExpr(
        "*", "1 AS constant", f"{wait_expr} AS wait", f"int({wait_expr} > 75) AS late"
    )


def fit_mllib_and_packed(monkeypatch, fit):
    mllib_model = fit()
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    monkeypatch.setattr(learners, "MIN_ROWS_PER_TASK", 3000)
    monkeypatch.setattr("wardlens.operators.tree_growth.TREES_PER_LINEAGE", 3)
    return mllib_model, fit()


def predictions(df, reference_model, packed_model):
    return packed_model.predict(
        reference_model.predict(df, "plain"), "packed"
    ).toPandas()


def test_packed_boosted_classifier_matches_mllib(spark, monkeypatch):
    training = TrainingSet(make_training_df(spark), FEATURES, "late", "id", CATEGORIES)
    models = fit_mllib_and_packed(
        monkeypatch, lambda: training.fit_boosted_classifier(TreeSettings(trees=5))
    )
    scores_pdf = predictions(training.rows, *models)
    np.testing.assert_allclose(scores_pdf.packed, scores_pdf.plain, atol=1e-9)


def test_large_training_set_is_fully_packed_without_leaking_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    training = TrainingSet(
        make_training_df(spark, 300_000), FEATURES, "late", "id", CATEGORIES
    )
    model = training.fit_boosted_classifier(TreeSettings(trees=2))
    assert isinstance(model, PackedTreeModel)
    assert [tree.rows[16:].sum() for tree in model.trees] == [300_000] * 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_packed_boosted_regressor_and_shapley_values_match_mllib(spark, monkeypatch):
    training = TrainingSet(make_training_df(spark), FEATURES, "wait", "id", CATEGORIES)
    models = fit_mllib_and_packed(
        monkeypatch, lambda: training.fit_boosted_regressor(TreeSettings(trees=5))
    )
    shapley_dfs = (
        with_shapley_values(model.predict(training.rows, "predicted"), model)
        for model in models
    )
    mllib_pdf, packed_pdf = (
        df.select("id", "predicted", "baseline", "shapley.*").toPandas()
        for df in shapley_dfs
    )
    np.testing.assert_allclose(packed_pdf, mllib_pdf, atol=1e-9)


def test_packed_forest_approximates_mllib_regardless_of_partitioning(
    spark, monkeypatch
):
    training = TrainingSet(make_training_df(spark), FEATURES, "late", "id", CATEGORIES)
    reseeded_df = training.fit_forest(TreeSettings(trees=40, seed=1)).predict(
        training.rows, "reseeded"
    )
    mllib_model, packed_model = fit_mllib_and_packed(
        monkeypatch, lambda: training.fit_forest(TreeSettings(trees=40))
    )
    scores_pdf = predictions(reseeded_df, mllib_model, packed_model)
    # The forests sample differently, so they can only agree as closely as two MLlib forests with different seeds.
    assert (scores_pdf.packed - scores_pdf.plain).abs().mean() < 1.5 * (
        scores_pdf.reseeded - scores_pdf.plain
    ).abs().mean()
    assert ((scores_pdf.packed - scores_pdf.late) ** 2).mean() < 1.05 * (
        (scores_pdf.plain - scores_pdf.late) ** 2
    ).mean()
    sample_sizes = [tree.rows[1] for tree in packed_model.trees]
    assert np.mean(sample_sizes) == pytest.approx(6000, rel=0.01) and np.std(
        sample_sizes
    ) == pytest.approx(6000**0.5, rel=0.4)

    monkeypatch.setattr(learners, "MIN_ROWS_PER_TASK", 6000)
    monkeypatch.setattr(
        "wardlens.operators.tree_growth.HISTOGRAM_CELLS_PER_PASS", 100_000
    )
    refit_model = training.fit_forest(TreeSettings(trees=40))
    np.testing.assert_array_equal(
        [tree.value for tree in refit_model.trees],
        [tree.value for tree in packed_model.trees],
    )


def test_leaves_with_same_features_share_bounded_contribution_tables(monkeypatch):
    bins = np.arange(8)
    conditions = [
        shapley._PathCondition(bins < threshold, threshold / 8)
        for threshold in range(1, 8)
    ]
    leaves = [
        (first.share - 3 * second.share, {2: first, 0: second})
        for first in conditions
        for second in conditions
    ]
    expected = sum(
        shapley._leaf_contributions(*leaf)[
            ::-1, leaf[1][2].bins + 2 * leaf[1][0].bins[:, None]
        ]
        for leaf in leaves
    )
    assert len(list(shapley._build_contribution_tables(leaves))) == 1
    for max_cells in (64, 20):
        monkeypatch.setattr(shapley, "MAX_TABLE_CELLS", max_cells)
        tables = list(shapley._build_contribution_tables(leaves))
        assert max(contributions.shape[1] for _, contributions in tables) <= max_cells
        actual = sum(
            contributions[:, offsets[0][:, None] + offsets[2]]
            for offsets, contributions in tables
        )
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_concurrently_fitted_models_share_bins(spark, monkeypatch):
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    training = TrainingSet(make_training_df(spark), FEATURES, "late", "id", CATEGORIES)
    settings = TreeSettings(trees=1)
    boosted_model, forest_model = run_concurrently(
        spark,
        lambda: training.fit_boosted_classifier(settings),
        lambda: training.fit_forest(settings),
    )
    assert boosted_model.bins is forest_model.bins


@pytest.mark.parametrize("label, depth", [("wait", 4), ("late", 4), ("wait", 5)])
def test_two_levels_per_pass_matches_one_level_per_pass(
    spark, monkeypatch, label, depth
):
    passes, original_summed = [], tree_growth._summed
    monkeypatch.setattr(
        tree_growth,
        "_summed",
        lambda histograms: passes.append(1) or original_summed(histograms),
    )
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    training = TrainingSet(
        make_training_df(spark, 70_000), FEATURES, label, "id", CATEGORIES
    )
    fit = (
        training.fit_boosted_regressor
        if label == "wait"
        else training.fit_boosted_classifier
    )
    two_level_model = fit(TreeSettings(trees=4, boosting_depth=depth))
    assert len(passes) == 4 * ((depth + 1) // 2)

    passes.clear()
    monkeypatch.setattr(tree_growth, "MAX_CROSSED_GROUPS", 0)
    monkeypatch.setattr(tree_growth, "RESULTS_SUMMED_AT_ONCE", 0)
    scores_pdf = predictions(
        training.rows, fit(TreeSettings(trees=4, boosting_depth=depth)), two_level_model
    )
    assert len(passes) == 4 * depth
    np.testing.assert_allclose(scores_pdf.packed, scores_pdf.plain, atol=1e-9)


def test_scoring_builds_tree_routes_once_for_all_batches(monkeypatch):
    packing = tree_growth.Packing([3], [False])
    tree = tree_growth.Tree(3, 1)
    tree.grow(packing, np.array([[[1, 1, 1]], [[1, 1, 1]], [[2, 2, 8]]], float))
    route_calls, original_routes = [], tree.routes
    monkeypatch.setattr(
        tree,
        "routes",
        lambda packing: route_calls.append(1) or original_routes(packing),
    )
    totals = tree_growth.sum_leaf_values(
        packing, [tree], [np.array([[0, 2]]), np.array([[1]])]
    )
    assert [total.tolist() for total in totals] == [[2, 8], [2]] and len(
        route_calls
    ) == 1


def test_regression_caches_only_codes_and_residuals():
    block = (
        np.zeros((1, 3), np.uint8),
        np.array([5.0, 7.0, 9.0]),
        np.zeros(3, np.uint64),
    )
    _, labels, residuals = tree_growth._update_predictions(
        tree_growth.Packing([3], [False]), [], 1, True, block
    )
    assert labels.nbytes == 0 and residuals.tolist() == [-5, -7, -9]
