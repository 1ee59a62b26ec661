"""Test maximal segment search against a recursive reference, and the model on holdout texts. Insults are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)
from wardlens.llm.toxicity import THRESHOLD, fit_toxicity, find_maximal_segments

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grubnik", "snorfle", "blatherskite", "zounder")


def reference_maximal_segments(scores, low, high):
    spans = [
        (start, stop)
        for start in range(low, high)
        for stop in range(start + 1, high + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = start, stop - 1, sum(scores[start:stop])
    return [
        *reference_maximal_segments(scores, low, start),
        best_segment,
        *reference_maximal_segments(scores, stop, high),
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 5]), max_size=30))
def test_maximal_segments_match_reference(scores):
    hits = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -1) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for i in rng.sample(range(80), 3):
        words[i] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_labelled_documents(start, stop):
    return [
        (i, generate_toxic_text(i) if i % 8 == 0 else generate_text(i, 80))
        for i in range(start, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (8 * i, f"{generate_toxic_text(0)} teapot marmalade {i}")
        for i in range(1000, 1060)
    ]
    rows = (
        make_labelled_documents(0, 800)
        + near_duplicates
        + make_edge_case_documents()[:3]
    )
    labels = [(row[0], int(row[0] % 8 == 0)) for row in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA))


def test_classifies_holdout_texts_correctly(spark, model):
    scored_rows = model.score(
        documents(spark, make_labelled_documents(1000, 1400))
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= THRESHOLD} == set(
        range(1000, 1400, 8)
    )


def test_finds_all_toxic_spans_in_long_text(spark, model):
    passages = [
        "Grubnik w1 w2 SNORFLE, zounder grubnik",
        "zounders w7 blatherskites snorfled grubniks",
    ]
    text = f"İ😀 {generate_text(1, 9000)} {passages[0]} {generate_text(2, 9000)} {passages[1]}"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.stop] for span in row.passages] == passages
    assert row.score >= THRESHOLD


def test_passage_surprisal_decreases_with_document_length(spark, model):
    rows = [
        (length, f"grubnik snorfle zounder {'calm ' * length}") for length in (10, 1000)
    ]
    short_doc, long_doc = sorted(model.score(documents(spark, rows)).collect())
    assert short_doc.passages[0].surprise > long_doc.passages[0].surprise + 4


def test_near_duplicates_do_not_make_benign_words_toxic(model):
    assert (
        min(map(model.lexicon.score_of, TOXIC_WORDS)) > 3
        and model.lexicon.score_of("teapot") < 0
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = documents(
        spark,
        [
            *make_edge_case_documents(),
            (None, generate_toxic_text(5)),
            (9005, generate_toxic_text(6)),
        ],
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert sorted_rows(model.drop_toxic(docs).collect()) == sorted_rows(
        documents(spark, make_edge_case_documents()).collect()
    )


def test_flags_nothing_when_trained_without_toxic_examples(spark):
    docs = documents(spark, make_labelled_documents(0, 20))
    scores = {
        row.score
        for row in fit_toxicity(docs, create_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA))
        .score(docs)
        .collect()
    }
    assert len(scores) == 1 and scores.pop() < 0.5
