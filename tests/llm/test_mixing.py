"""Test resampling of documents by source."""

from collections import Counter

import pytest
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from wardlens.llm.jobs import build_production_mix
from wardlens.llm.mixing import compute_document_sizes, mix_sources

BLOCK, BLOCKS_PER_SHARD = 10, 25
WEIGHTS = {"hot": 1, "rare": 5, "tied": 1, None: 2}
SOURCES = ["hot"] * 4 + ["tied"] * 3 + [None] * 2 + ["rare", "unweighted"]
ROWS = [
    (i, generate_text(i, i * 7 % 45), "en", SOURCES[i % len(SOURCES)])
    for i in range(220)
]
WORDS_PER_SOURCE = Counter(
    source for _, text, _, source in ROWS for _ in split_words(text)
)


def build_mix_plan(spark, seed=0, num_partitions=1):
    sizes = compute_document_sizes(documents(spark, ROWS).repartition(num_partitions))
    weights = create_df(spark, WEIGHTS.items(), "source string, weight int")
    return mix_sources(sizes, weights, 1.2, 2, BLOCK, BLOCKS_PER_SHARD, seed)


def test_edge_case_rows_are_unchanged_and_sampled_at_most_twice(spark):
    docs = documents(spark, make_edge_case_documents())
    row_counts = Counter(
        map(tuple, build_production_mix(docs).documents(docs).collect())
    )
    assert set(row_counts) == {
        tuple(row) for row in docs.collect() if split_words(row.text)
    }
    assert max(row_counts.values()) == 2
