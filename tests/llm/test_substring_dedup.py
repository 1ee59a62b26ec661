"""Test prefix-doubling substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from wardlens.llm.substring_dedup import probe_lengths, remove_repeated_passages


def reference_substring_dedup(rows, window):
    def hash_ngrams(words):
        return [
            hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    hash_counts = Counter(h for row in rows for h in hash_ngrams(split_words(row[1])))
    for doc_id, words in ((row[0], split_words(row[1])) for row in rows):
        removed_indices = {
            i + k
            for i, h in enumerate(hash_ngrams(words))
            if hash_counts[h] > 1
            for k in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ), len(words), len(removed_indices)


def assert_dedup_matches_reference(spark, rows, window, doublings=2):
    actual = remove_repeated_passages(
        documents(spark, rows), window, doublings
    ).collect()
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(
        reference_substring_dedup(rows, window)
    )
    return {row.doc_id: list(map(tuple, row.removed)) for row in actual}


def test_probe_lengths_double_up_to_window_size():
    lengths = [probe_lengths(*args) for args in [(35, 2), (32, 3), (2, 4), (7, 0)]]
    assert lengths == [[9, 18, 35], [4, 8, 16, 32], [1, 2], [7]]


def test_handles_boundary_lengths_frequent_passages_and_edge_cases(spark):
    exact = generate_text("exact", 35)
    too_short = generate_text("short", 34)
    intra_doc = generate_text("own", 40)
    frequent = generate_text("hot", 60)
    rows = [
        *make_edge_case_documents(),
        (1, f"{generate_text(1, 10)} {exact} a {too_short} b"),
        (2, f"{too_short}\n{generate_text(2, 5)}\t{exact.replace(' ', '  ')}"),
        (3, f"{intra_doc} between {intra_doc}"),
        (4, "la " * 36),
        (5, "lo " * 35),
        (6, exact.upper()),
        *(
            (i, f"{generate_text(i, i % 50)} {frequent} {generate_text(-i - 0.5, 20)}")
            for i in range(100, 400)
        ),
    ]
    removed_spans = assert_dedup_matches_reference(spark, rows, 35)
    assert [removed_spans[i] for i in range(1, 7)] == [
        [(10, 45)],
        [(39, 74)],
        [(0, 40), (41, 81)],
        [(0, 36)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "window, doublings, letters", [(1, 2, 3000), (8, 0, 3), (13, 3, 2), (16, 2, 2)]
)
def test_matches_reference_with_many_near_duplicate_passages(
    spark, window, doublings, letters
):
    rng = random.Random(window)
    assert_dedup_matches_reference(
        spark,
        [(i, generate_text(i, rng.randrange(90), letters)) for i in range(60)],
        window,
        doublings,
    )


def test_final_plan_scans_text_column_once(spark, tmp_path, capsys):
    create_df(
        spark, [(i, generate_text(i % 15, 50 + i)) for i in range(20)], DOCUMENT_SCHEMA
    ).write.parquet(str(tmp_path / "docs"))
    deduped_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
