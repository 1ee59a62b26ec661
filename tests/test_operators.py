"""Test the ordering, lookup, sampling and statistics operators, including on data with skewed keys."""

import itertools
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.measuring import stages_run
from wardlens.operators import distributions, inference, ordering, profiling, sampling
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.lookup import join_lookups


def max_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed ``team, id, amount`` DataFrame and its sorted rows. One team has half the rows; one is null."""
    rng = random.Random(0)
    teams = ["big"] * 5 + [None, "", "é", "zz", 'q"\\']
    rows = [
        (rng.choice(teams), key, rng.randrange(-5, 50))
        for key in rng.sample(range(-(10**15), 10**15), 400)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    return (
        spark.createDataFrame(rows, "team string, id bigint, amount int").checkpoint(),
        sorted_rows,
    )


def group_by_team(rows):
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def test_skewed_key_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 150000, 'placeholder', CAST(id AS string)) AS name", "id"
    )
    slices = ordering.RangeSlices.of(df, ["name", "id"], "id")
    assert max_partition_share(slices.assign(df), ordering.SLICE) < 0.08


def test_with_next_row_splits_only_oversized_groups(spark):
    name_expr = "CASE WHEN id < 100000 THEN 'placeholder' WHEN id >= 150000 THEN CAST(id DIV 2 AS string) END AS name"
    df = spark.range(300_000).selectExpr(name_expr, "id")
    assert (
        ordering.RangeSlices.of(
            df.where("id >= 150000"), ["name", "id"], "id", ["name"]
        ).count
        == 1
    )
    sliced_df = ordering.RangeSlices.of(df, ["name", "id"], "id", ["name"]).assign(df)
    assert (
        sliced_df.groupBy("name", ordering.SLICE).count().agg(F.max("count")).first()[0]
        < 15_000
    )
    with_next_df = ordering.with_next_row(df, ["name"], ["id"], "next", "id")
    is_last = "id IN (99999, 149999) OR (id >= 150000 AND id % 2 = 1)"
    assert (
        with_next_df.where(f"next.id <=> IF({is_last}, NULL, id + 1)").count()
        == 300_000
    )


def test_small_lookup_table_is_broadcast(spark):
    joined_df = join_lookups(
        spark.range(100), {"id": spark.range(10).withColumn("label", F.lit("x"))}, "id"
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_holdout_is_exactly_stratified_and_independent_of_partitioning(spark):
    df = spark.range(100_003).selectExpr("id", "CAST(id < 1002 AS int) AS label")
    holdout = df.where(sampling.holdout_condition(df, "id", "label")).collect()
    assert Counter(row.label for row in holdout) == {0: 19_801, 1: 201}
    assert 0.45 < np.mean([row.id < 50_000 for row in holdout]) < 0.55
    shuffled_df = df.repartition(5)
    assert sorted(
        shuffled_df.where(
            sampling.holdout_condition(shuffled_df, "id", "label")
        ).collect()
    ) == sorted(holdout)


@pytest.mark.parametrize(
    "size, share, expected", [(0, 0.2, 0), (1, 0.2, 1), (7, 0, 0), (7, 1, 7)]
)
def test_holdout_size_on_small_inputs(spark, size, share, expected):
    df = spark.range(size)
    assert (
        df.where(sampling.holdout_condition(df, "id", share=Fraction(share))).count()
        == expected
    )


def test_random_sample_is_deterministic_and_uniform(spark):
    sample = sampling.random_sample(spark.range(10_000), "id", 500).collect()
    assert [row.draw_number for row in sample] == list(range(1, 501))
    assert 0.4 < np.mean([row.id < 5_000 for row in sample]) < 0.6
    assert (
        sampling.random_sample(spark.range(10_000).repartition(3), "id", 500).collect()
        == sample
    )
    assert sampling.random_sample(spark.range(3), "id", 500).count() == 3


@pytest.mark.parametrize("max_inlined", [0, 500])
def test_category_codes_use_code_point_order_and_unseen_values_are_null(
    spark, monkeypatch, max_inlined
):
    monkeypatch.setattr(CategoryCodes, "MAX_INLINED", max_inlined)
    categories = ["${x}", "Zed", "a\\b", "it's", "é", chr(0xFF21), chr(0x1F600)]
    df = spark.createDataFrame(
        list(enumerate([*categories, "new", None])), "id bigint, label string"
    )
    encoded_df = CategoryCodes.fit(df.where("label != 'new'"), ["label"]).encode(
        df, "id"
    )
    assert [row.label for row in sorted(encoded_df.collect())] == [
        *range(len(categories)),
        None,
        None,
    ]


def test_describe_handles_null_single_and_constant_values(spark):
    tenth = Decimal("0.10")
    rows = [("none", None), ("one", tenth), *[("equal", tenth)] * 3]
    counts_df = distributions.count_frequencies(
        spark.createDataFrame(rows, "kind string, x decimal(10,2)"), "kind", "x"
    )
    stats_df = distributions.describe(counts_df, "kind").select(
        "kind", "value_count", "median", "std", "skew"
    )
    expected = [
        ("equal", 3, 0.1, 0.0, 0.0),
        ("none", 0, None, None, None),
        ("one", 1, 0.1, None, None),
    ]
    assert sorted(map(tuple, stats_df.collect())) == expected


def test_histogram_bins_are_right_open_except_the_last(spark):
    df = spark.range(-2, 3).selectExpr("CAST(id * 0.1 AS decimal(10,2)) AS x")
    assert [
        row.rows for row in sorted(distributions.histogram(df, "x", 4).collect())
    ] == [1, 1, 1, 2]
    single_value_bins = sorted(
        distributions.histogram(df.where("x = 0"), "x", 2).collect()
    )
    assert [tuple(row) for row in single_value_bins] == [
        (1, Decimal("-0.5"), 0, 0),
        (2, 0, Decimal("0.5"), 1),
    ]


def test_welch_test_is_symmetric_and_requires_variance(spark):
    samples = {
        "usual": ([1, 2, 3, 4], [2, 4, 6]),
        "flat": ([1, 1], [2, 2]),
        "single": ([1], [2, 3]),
    }
    rows = [
        (case, side, x)
        for case, pair in samples.items()
        for side, values in enumerate(pair)
        for x in values
    ]
    df = spark.createDataFrame(rows, "case string, side int, x int")
    side = F.col("side")
    forward, backward = (
        {
            row.case: row
            for row in inference.welch_test(
                df, "x", side == first, side != first, ["case"]
            ).collect()
        }
        for first in (0, 1)
    )
    assert forward["usual"].t_statistic == pytest.approx(-1.5 / (5 / 12 + 4 / 3) ** 0.5)
    assert backward["usual"][-3:] == pytest.approx(
        (-forward["usual"].t_statistic, *forward["usual"][-2:])
    )
    assert forward["flat"][-3:] == forward["single"][-3:] == (None, None, None)


def test_empty_columns_are_dropped_and_preview_is_ordered_by_position(spark):
    df = (
        spark.range(9)
        .repartition(3)
        .selectExpr("id", "double('nan') AS nan", "string(NULL) AS blank")
    )
    pruned_df = profiling.drop_empty_columns(df)
    assert pruned_df.columns == ["id"]
    assert [
        row.id for row in profiling.preview(pruned_df, "id", 2, from_end=True).collect()
    ] == [7, 8]


def test_only_range_boundaries_are_collected_to_driver(spark, monkeypatch):
    df, collected = spark.range(200_000), []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.extend(rows := original_collect(self)) or rows,
    )
    slices = ordering.RangeSlices.of(df, ["id"])
    assert slices.count > 50 and len(collected) == slices.count - 1


def test_running_totals_of_many_small_groups_shuffle_each_row_once(spark):
    df = spark.range(90_000).selectExpr("id", "nullif(id DIV 3, 0) AS patient")
    totals_df = ordering.running_totals(
        df, ["patient"], ["id"], {"stays": "1"}, {"all_stays": "1"}
    )
    with stages_run(spark) as stages:
        assert totals_df.where("stays = id % 3 + 1 AND all_stays = 3").count() == 90_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 95_000
