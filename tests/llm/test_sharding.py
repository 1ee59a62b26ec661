"""Test the min-cost flow planner against brute force, and resharding as a round trip through files on disk."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)
from wardlens.errors import JobError
from wardlens.llm import sharding
from wardlens.llm.sharding import (
    MOVE_COST,
    ShardSet,
    balance_shards,
    even_capacities,
    plan_transfers,
    reshard,
)

SHARD_IDS = st.integers(0, 2)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=3),
    st.lists(st.integers(0, 2), min_size=2, max_size=3),
    st.dictionaries(st.tuples(SHARD_IDS, SHARD_IDS), st.integers(0, MOVE_COST)),
)
def test_transfer_plan_has_minimum_cost(sizes, capacities, cost_overrides):
    assume(sum(sizes) <= sum(capacities))

    def unit_cost(src, dst):
        return 0 if src == dst else cost_overrides.get((src, dst), MOVE_COST)

    plan = plan_transfers(dict(enumerate(sizes)), capacities, cost_overrides)
    assert [plan[src].total() for src in range(len(sizes))] == sizes
    assert sum(plan.values(), Counter()) <= Counter(dict(enumerate(capacities)))
    src_units, dst_units = (
        [i for i, count in enumerate(counts) for _ in range(count)]
        for counts in (sizes, capacities)
    )
    min_cost = min(
        sum(map(unit_cost, src_units, assignment))
        for assignment in permutations(dst_units, len(src_units))
    )
    assert (
        sum(
            unit_cost(src, dst) * amount
            for src in plan
            for dst, amount in plan[src].items()
        )
        == min_cost
    )


def test_large_plan_moves_only_excess_bytes():
    sizes = {shard: 10**9 + shard * 7919 % 1000 * 10**6 for shard in range(5000)}
    capacities = even_capacities(sum(sizes.values()), 6000)
    plan = plan_transfers(sizes, capacities)
    assert all(
        plan[shard][shard] == min(size, capacities[shard])
        for shard, size in sizes.items()
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(JobError, match="all 10 bytes"):
        plan_transfers({0: 10}, [4, 5])


def assert_shard_integrity(shards, docs):
    """Assert that all rows are preserved, slots are contiguous and manifest sizes match the data."""
    rows = shards.read().collect()
    slots = defaultdict(list)
    sizes = Counter()
    assert sorted_rows(row[:-2] for row in rows) == sorted_rows(
        docs.drop("shard", "slot").collect()
    )
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 8
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert sizes == shards.sizes()
    return rows


def test_resharding_minimizes_data_movement_and_reuses_files(spark, tmp_path):
    rows = [
        (i, "same text" * 9 if i % 3 == 0 else generate_text(i, i % 40))
        for i in range(3000)
    ]
    create_df(spark, rows, DOCUMENT_SCHEMA).repartition(24).write.parquet(
        table_path := str(tmp_path / "a table+%20")
    )
    docs = spark.read.parquet(table_path)
    original = ShardSet.adopt(docs, 3)
    assert all(
        "a%20table" in file.uri for file in original.files
    ), "a plain table is adopted in place"
    total_bytes = original.sizes().total()
    original_shard_by_id = {row.doc_id: row.shard for row in original.read().collect()}

    reshard(original, even_capacities(total_bytes, 4), str(tmp_path / "grown"))
    scaled_out = ShardSet.load(spark, str(tmp_path / "grown"))
    moved_rows = [
        row
        for row in assert_shard_integrity(scaled_out, docs)
        if row.shard != original_shard_by_id[row.doc_id]
    ]
    assert {row.shard for row in moved_rows} == {3}
    assert list(scaled_out.sizes().values()) == pytest.approx(
        [total_bytes / 4] * 4, rel=0.02
    )
    assert len(set(original.files) & set(scaled_out.files)) >= 15

    scaled_in = reshard(
        scaled_out,
        [total_bytes - total_bytes // 3, total_bytes // 3],
        str(tmp_path / "shrunk"),
    )
    assert_shard_integrity(scaled_in, docs)
    assert scaled_in.sizes()[1] == pytest.approx(total_bytes / 3, rel=0.02)
    assert reshard(scaled_in, [total_bytes, total_bytes]).files == scaled_in.files


def test_read_respects_files_per_scan_limit(spark, tmp_path, monkeypatch):
    rows = [(i, generate_text(i, 20)) for i in range(300)]
    create_df(spark, rows, DOCUMENT_SCHEMA).repartition(7).write.parquet(
        table_path := str(tmp_path / "table")
    )
    shards = ShardSet.adopt(docs := spark.read.parquet(table_path), 1)
    single_scan_rows = sorted_rows(shards.read().collect())

    monkeypatch.setattr(sharding, "FILES_PER_SCAN", 3)
    assert sorted_rows(shards.read().collect()) == single_scan_rows
    assert (
        shards.read()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("BroadcastExchange")
        == 3
    )
    assert_shard_integrity(
        reshard(shards, even_capacities(shards.sizes().total(), 4)), docs
    )


def test_assigns_all_edge_case_rows_to_shards(spark):
    docs = documents(spark, make_edge_case_documents())
    assert {
        row.shard for row in assert_shard_integrity(balance_shards(docs, 24), docs)
    } <= set(range(24))


def test_filtered_input_does_not_reuse_source_files(spark, tmp_path):
    create_df(spark, [(i, "x") for i in range(10)], DOCUMENT_SCHEMA).coalesce(
        1
    ).write.parquet(str(tmp_path / "all"))
    docs = spark.read.parquet(str(tmp_path / "all")).filter("doc_id < 4")
    assert_shard_integrity(
        shards := balance_shards(docs, 2, str(tmp_path / "own")), docs
    )
    assert all("/own/" in file.uri for file in shards.files)
