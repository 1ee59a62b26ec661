"""Test the readmission holdout split, and check model export and risk scoring against a reference implementation."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.comparing import get_reference_pdf
from wardlens.operators.learners import TreeSettings
from wardlens.plans.readmission import features, risk
from wardlens.plans.readmission.features import CATEGORICAL_FEATURES, KEY
from wardlens.plans.readmission.labels import LABEL
from wardlens.sources.raw import SCORING_REQUESTS
from wardlens.streaming.scoring import stream_risk_scoring

FEATURES = list(features.FEATURES)
SMALL_ENSEMBLE_SETTINGS = TreeSettings(trees=15)


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularised logistic regression fitted with Newton's method."""

    def __init__(self, rows: pd.DataFrame):
        values = rows[FEATURES].astype(float)
        labels = rows[LABEL].to_numpy()
        self.mean = values.mean()
        self.std = values.std(ddof=0)
        x = np.column_stack([np.ones(len(rows)), self.standardised(rows)])
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([0] + [1] * len(FEATURES))
        self.beta = np.zeros(x.shape[1])
        for _ in range(25):
            probs = 1 / (1 + np.exp(-x @ self.beta))
            gradient = x.T @ (weights * (probs - labels)) + penalty @ self.beta
            self.beta -= np.linalg.solve(
                (x.T * weights * probs * (1 - probs)) @ x + penalty, gradient
            )

    def standardised(self, rows):
        return (rows[FEATURES].astype(float) - self.mean) / self.std.replace(0, np.inf)

    def contributions(self, rows):
        return self.standardised(rows) * self.beta[1:]

    def probability(self, rows):
        return 1 / (
            1
            + np.exp(-self.beta[0] - self.contributions(rows).sum(axis=1, skipna=False))
        )


def compute_roc_auc(rows):
    is_positive = rows[LABEL] == 1
    return (
        rows.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def to_indexed_pdf(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


@pytest.fixture(scope="module")
def cases(spark, sample_data):
    split_pdf = to_indexed_pdf(
        features.readmission_stratified_split(spark, sample_data)
    )
    return (
        get_reference_pdf("readmission_features", sample_data)
        .set_index(KEY)
        .sort_index()
        .assign(is_test=split_pdf.is_test)
    )


def test_stratified_split_holds_out_20_percent_of_each_class(cases):
    for _, class_pdf in cases.groupby(LABEL):
        assert class_pdf.is_test.sum() == -(-len(class_pdf) // 5)
        assert 0.15 < class_pdf.is_test[: len(class_pdf) // 2].mean() < 0.25


@pytest.fixture(scope="module")
def drawn(spark, sample_data):
    return to_indexed_pdf(features.explanation_sample(spark, sample_data))


def test_explanation_sample_comes_from_test_set(cases, drawn):
    assert list(drawn.index) == list(range(1, 501)) and drawn[KEY].is_unique
    assert cases.is_test[drawn[KEY]].all() and list(cases[LABEL][drawn[KEY]]) == list(
        drawn[LABEL]
    )
    assert 0.4 < (drawn[KEY] < np.median(cases.index[cases.is_test])).mean() < 0.6


@pytest.fixture(scope="module")
def exported(spark, odd_data, tmp_path_factory):
    """Export a model trained on the edge-case tables and return its directory, its terms and the reference model."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    terms = (
        risk.readmission_model_export(spark, odd_data, model_dir)
        .toPandas()
        .sort_values("feature_order")
    )
    return (
        model_dir,
        terms,
        ReferenceLogisticRegression(
            get_reference_pdf("readmission_features", odd_data)
        ),
    )


@pytest.fixture(scope="module")
def requests_only(tmp_path_factory):
    """Return a data directory with scoring requests but no admissions, so the model cannot be retrained."""
    return made_up.write_raw_tables(
        tmp_path_factory.mktemp("requests"), requests=made_up.make_edge_case_requests()
    )


@pytest.fixture(scope="module")
def encoded_requests(odd_data):
    pdf = (
        pd.read_parquet(SCORING_REQUESTS.location(odd_data))
        .drop_duplicates()
        .set_index("request_id")
    )
    pdf["age_group"] = np.where(pdf.age >= 0, "35-54", "Unknown")
    codes = (
        get_reference_pdf("category_codes", odd_data)
        .set_index(["feature", "category"])
        .code
    )
    encoded_columns = {
        feature: pdf[feature].map(codes[feature]).fillna(0)
        for feature in CATEGORICAL_FEATURES
    }
    return pdf.assign(**encoded_columns)[FEATURES].replace(np.inf, np.nan)


def test_exported_model_matches_reference(exported):
    _, terms, reference = exported
    assert list(terms.term) == ["intercept", *FEATURES]
    np.testing.assert_allclose(terms.coefficient, reference.beta, atol=1e-4)
    np.testing.assert_allclose(
        terms[["feature_mean", "feature_std"]][1:],
        np.column_stack([reference.mean, reference.std]),
    )


def test_requests_are_deduplicated_and_scored_with_exported_model(
    spark, exported, requests_only, encoded_requests
):
    model_dir, _, reference = exported
    batch_scores = to_indexed_pdf(
        risk.readmission_risk_scoring(spark, requests_only, model_dir)
    )
    np.testing.assert_allclose(
        batch_scores.probability, reference.probability(encoded_requests), rtol=1e-4
    )
    assert list(batch_scores.unseen_categories) == [0, 0, 0, 1, 2, 0, 0, 0]
    assert list(batch_scores.risk_tier.isna()) == [
        False,
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    stream_scores = to_indexed_pdf(stream_risk_scoring(spark, requests_only, model_dir))
    assert stream_scores[["probability", "risk_tier"]].equals(
        batch_scores[["probability", "risk_tier"]]
    )


def test_score_explanations_list_top_feature_contributions(
    spark, exported, requests_only, encoded_requests
):
    model_dir, _, reference = exported
    explanations = risk.readmission_score_explanations(
        spark, requests_only, model_dir
    ).toPandas()
    contributions = reference.contributions(encoded_requests).dropna()
    assert sorted(set(explanations.request_id)) == list(contributions.index)
    for request_id, actual in explanations.sort_values("driver_rank").groupby(
        "request_id"
    ):
        expected = contributions.loc[request_id].sort_values(key=abs, ascending=False)[
            :8
        ]
        assert list(actual.feature) == list(expected.index)
        np.testing.assert_allclose(actual.contribution, expected, atol=1e-3)


def test_feature_importance_is_mean_absolute_contribution(spark, exported, odd_data):
    model_dir, _, reference = exported
    ranking = (
        risk.readmission_feature_importance(spark, odd_data, model_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    expected = (
        reference.contributions(get_reference_pdf("readmission_features", odd_data))
        .abs()
        .mean()
    )
    assert list(ranking.feature) == list(expected.sort_values(ascending=False).index)
    np.testing.assert_allclose(
        ranking.mean_abs_contribution, expected[ranking.feature], atol=1e-4
    )
