"""Test large-scale logistic regression against MLlib and the first-order optimality conditions."""

import numpy as np
import pytest

from tests.measuring import stages_run
from wardlens.errors import JobError
from wardlens.operators import learners
from wardlens.operators.learners import Term, TrainingSet

FEATURES = ["amount", "age", "ward", "constant"]


def make_training_df(spark, num_rows):
    upper_bounds = {"cents": 500_000, "age": 90, "ward": 7, "noise": 60}
    column_exprs = (
        f"pmod(hash(id, '{name}'), {bound}) AS {name}"
        for name, bound in upper_bounds.items()
    )
    label_expr = "int(cents / 20000 + age / 3 + ward + noise > 95) AS late"
    df = spark.range(0, num_rows, 1, 4).selectExpr("id", *column_exprs)
    return df.selectExpr(
        "*",
        "CAST(cents / 100 AS decimal(10,2)) AS amount",
        "0.1D AS constant",
        label_expr,
    )


def compute_loss_gradient(training_set, model):
    """Return the gradient of the class-balanced, L2-regularised loss over all rows, which is zero at the optimum."""
    pdf = (
        training_set.rows.withColumn("chance", model.probability())
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    labels = pdf[training_set.label].astype(int)
    residuals = (pdf.chance - labels) * len(pdf) / (2 * np.bincount(labels)[labels])
    non_constant_terms = (term for term in model.terms if term.std)
    gradients = (
        residuals @ (pdf[term.feature] - term.mean) / term.std + term.coefficient
        for term in non_constant_terms
    )
    return [residuals.sum(), *gradients]


def test_large_dataset_converges_in_few_stages_without_leaking_cache(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    training_set = TrainingSet(make_training_df(spark, 300_000), FEATURES, "late", "id")
    with stages_run(spark) as stages:
        model = training_set.fit_logistic()
    assert len(stages) <= 10
    np.testing.assert_allclose(compute_loss_gradient(training_set, model), 0, atol=1e-6)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_newton_solver_matches_mllib(spark, monkeypatch):
    training_set = TrainingSet(
        make_training_df(spark, 8000).where("id >= 2000"), FEATURES, "late", "id"
    )
    mllib_model = training_set.fit_logistic()
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    newton_model = training_set.fit_logistic()
    assert newton_model.intercept == pytest.approx(mllib_model.intercept, abs=1e-4)
    for actual, expected in zip(newton_model.terms, mllib_model.terms, strict=True):
        assert actual.feature == expected.feature
        assert (actual.mean, actual.std) == pytest.approx(
            (expected.mean, expected.std), rel=1e-12
        )
        assert actual.coefficient == pytest.approx(expected.coefficient, abs=1e-4)
    assert newton_model.terms[-1] == Term("constant", 0.1, 0.0, 0.0)


def test_newton_solver_converges_with_separable_classes_and_duplicate_features(
    spark, monkeypatch
):
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    monkeypatch.setattr("wardlens.operators.logistic.RESULTS_MERGED_AT_ONCE", 1)
    byte_overflow_expr = "CASE id WHEN 7 THEN 256 WHEN 2007 THEN -1 WHEN 4007 THEN 1e9 ELSE ward END AS odd"
    df = make_training_df(spark, 8000).selectExpr(
        "id", "age", "age AS twin", byte_overflow_expr, "int(age > 80) AS old"
    )
    training_set = TrainingSet(df, ["age", "twin", "odd"], "old", "id")
    np.testing.assert_allclose(
        compute_loss_gradient(training_set, training_set.fit_logistic()), 0, atol=1e-6
    )


def test_non_finite_feature_raises_job_error(spark, monkeypatch):
    monkeypatch.setattr(learners, "MIN_ROWS_TO_PACK", 0)
    df = spark.range(0, 10, 1, 1).selectExpr(
        "id", "IF(id = 3, double('NaN'), id) AS x", "id % 2 AS odd"
    )
    with pytest.raises(JobError, match="finite"):
        TrainingSet(df, ["x"], "odd", "id").fit_logistic()
