"""Test greedy string tiling against a cubic-time reference, and decontamination on edge-case rows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    greedy_tiles,
)

ITEM_SCHEMA = "item_id long, text string"
PARTS = [generate_text(f"part {i}", 6) for i in range(5)]
TEMPLATE = "which of the following is true"
ITEMS = [
    (1, " ".join(PARTS)),
    (2, generate_text("edge", 20)),
    (None, generate_text("no item id", 12)),
    (3, "too short here"),
    (4, None),
    (5, ""),
    (6, f"{TEMPLATE} indeed"),
    *((10 + i, f"{TEMPLATE} {generate_text(f'question {i}', 10)}") for i in range(20)),
]
DOCS = [
    (1, f"{generate_text(1, 50)} {ITEMS[0][1]} {generate_text(2, 50)}"),
    (2, " filler, ".join(part.upper() for part in reversed(PARTS))),
    (3, " ".join(ITEMS[1][1].split()[:10])),
    (4, " ".join(ITEMS[1][1].split()[:9])),
    (5, f"{PARTS[0]} x " * 5),
    (6, "too short here"),
    (7, f"{TEMPLATE} {generate_text('question 3', 2)}"),
    (8, TEMPLATE),
    (None, f"{ITEMS[2][1]} and {ITEMS[1][1]}"),
]


def reference_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos, doc_pos):
        pairs = [*zip(item[item_pos:], doc[doc_pos:]), (None, None)]
        return next(k for k, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, item_pos, doc_pos = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        tiles.append((item_pos, doc_pos, -neg_length))
        item[item_pos : item_pos - neg_length] = doc[doc_pos : doc_pos - neg_length] = [
            None
        ] * -neg_length


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 2), max_size=45)] * 2, st.integers(1, 5))
def test_running_karp_rabin_tiling_matches_reference(item, doc, min_length):
    assert greedy_tiles(
        np.array(item, np.int64), np.array(doc, np.int64), min_length
    ) == reference_tiles(item, doc, min_length)


@pytest.fixture(scope="module")
def odd(spark):
    contaminated_rows = [
        (None, ITEMS[0][1]),
        (9005, f"{generate_text(0, 100_000)} {ITEMS[1][1]}"),
        DOCS[0],
        DOCS[0],
    ]
    return documents(
        spark, make_edge_case_documents() + contaminated_rows
    ), with_conflicting_columns(
        create_df(spark, [*ITEMS, (99, ITEMS[0][1])], ITEM_SCHEMA)
    )


def test_report_includes_all_edge_case_rows(odd):
    report = contamination_report(*odd).collect()
    assert len(report) == len(make_edge_case_documents()) + 4
    flagged = [
        (row.doc_id, row.n_items, row.item_id, row.coverage)
        for row in report
        if row.contaminated
    ]
    assert sorted_rows(flagged) == sorted_rows(
        [(None, 1, 1, 1.0), (9005, 1, 2, 1.0), (1, 1, 1, 1.0), (1, 1, 1, 1.0)]
    )


def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, odd):
    assert sorted_rows(drop_contaminated(*odd).collect()) == sorted_rows(
        documents(spark, make_edge_case_documents()).collect()
    )
