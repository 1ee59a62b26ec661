"""Test k-nearest neighbours against brute-force search, and the SMOTE oversampling that uses them."""

import numpy as np
import pandas as pd
import pytest
from wardlens.plans.readmission import features as readmission
from wardlens.plans.readmission.features import FEATURES, KEY
from wardlens.plans.readmission.labels import LABEL


def assert_exact_neighbours(actual: pd.DataFrame, points: pd.DataFrame, k: int):
    """Assert that each point has its ``k`` nearest distinct neighbours, excluding itself, with correct distances."""
    vectors, k = points.to_numpy(float), min(k, len(points) - 1)
    actual = actual.sort_values([actual.columns[0], "neighbour_rank"])
    query_ids = actual.iloc[:, 0]
    assert list(query_ids) == sorted(list(points.index) * k)
    assert list(actual.neighbour_rank) == list(range(1, k + 1)) * len(points)
    assert (
        not (query_ids == actual.neighbour_id).any()
        and not actual.duplicated([query_ids.name, "neighbour_id"]).any()
    )
    deltas = points.loc[query_ids].to_numpy(float) - points.loc[
        actual.neighbour_id
    ].to_numpy(float)
    np.testing.assert_allclose(actual.distance, np.linalg.norm(deltas, axis=1))
    expected = [
        np.sort(np.linalg.norm(vectors - point, axis=1))[1 : k + 1]
        for point in vectors[points.index.argsort()]
    ]
    np.testing.assert_allclose(actual.distance, np.ravel(expected))


@pytest.fixture(scope="module")
def cases(spark, sample_data):
    return (
        readmission.readmission_features(spark, sample_data).toPandas().set_index(KEY)
    )


@pytest.fixture(scope="module")
def neighbours(spark, sample_data):
    return readmission.readmission_minority_neighbours(spark, sample_data).toPandas()


def test_minority_class_neighbours_match_brute_force(cases, neighbours):
    assert_exact_neighbours(neighbours, cases[cases[LABEL] == 1][list(FEATURES)], k=5)


def test_oversampling_balances_classes_and_interpolates_between_neighbours(
    spark, sample_data, cases, neighbours
):
    synthetic = readmission.readmission_oversampling(spark, sample_data).toPandas()
    assert sorted(synthetic.sample_id) == list(
        range(1, (cases[LABEL] == 0).sum() - cases[LABEL].sum() + 1)
    )
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(neighbours[KEY], neighbours.neighbour_id)
    )
    base_counts = synthetic.base_id.value_counts()
    assert (
        len(base_counts) == cases[LABEL].sum()
        and base_counts.max() - base_counts.min() <= 1
    )
    assert np.histogram(synthetic.gap, bins=4, range=(0, 1))[0] / len(
        synthetic
    ) == pytest.approx([0.25] * 4, abs=0.03)
    base, neighbour = (
        cases.loc[ids, list(FEATURES)].to_numpy(float)
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    np.testing.assert_allclose(
        synthetic[list(FEATURES)],
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
