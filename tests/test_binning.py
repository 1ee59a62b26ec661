"""Test bin edges against a sequential reference implementation based on value counts."""

from collections import Counter

import pytest

from tests.measuring import stages_run
from wardlens.operators.learners import BIN_STEPS, FeatureBins

FEATURES = {
    "amount": "hash(id) / 7D",
    "ward": "id % 5 + IF(id % 3 = 0, pmod(hash(id), 1000) / 1000D, 0)",
    "mostly_zero": "IF(id % 50 = 0, id, IF(id % 2 = 0, 0D, -0D))",
    "constant": "1D",
}
CATEGORIES = ["ward", "constant"]


def make_feature_df(spark):
    return spark.range(30_000).selectExpr(
        *(f"{expression} AS {name}" for name, expression in FEATURES.items())
    )


def expected_edges(values, is_categorical):
    counts = Counter(values)
    bin_starts = {}
    cum_count = 0
    for rank, value in enumerate(sorted(counts)):
        category = value if is_categorical and value.is_integer() else None
        bin_starts.setdefault(
            (
                cum_count * BIN_STEPS // len(values),
                rank * BIN_STEPS // len(counts),
                category,
            ),
            value,
        )
        cum_count += counts[value]
    return list(bin_starts.values())[1:] or list(bin_starts.values())


@pytest.mark.parametrize("rows_per_range", [4_000, 1_000_000])
def test_edges_are_exact_regardless_of_partitioning(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr("wardlens.operators.binning.ROWS_PER_RANGE", rows_per_range)
    df = make_feature_df(spark)
    pdf = df.toPandas()
    splits = FeatureBins.fit(df, list(FEATURES), CATEGORIES).bucketizer.getSplitsArray()
    assert [edges[1:-1] for edges in splits] == [
        expected_edges(pdf[name], name in CATEGORIES) for name in FEATURES
    ]


def test_fit_does_not_shuffle_a_record_per_distinct_value(spark):
    with stages_run(spark) as stages:
        FeatureBins.fit(make_feature_df(spark), list(FEATURES), CATEGORIES)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3_000
