"""Test quality signals against a reference implementation, and the false rejection bound on holdout texts."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from wardlens.llm.quality import binomial_upper_bound, evaluate_quality

LABEL_SCHEMA = "doc_id long, quality int"


def reference_signals(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_signals_and_base_rule_match_reference_on_unlabelled_edge_cases(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "a b\n \n \na b\na b \n<#> é\na b"),
        (2, f"a b c d e {generate_text(2, 40)} a b c d e"),
        (3, f"a b c d e {generate_text(3, 39)} a b c d e"),
        (4, generate_text(4, 9)),
        (5, generate_text(5, 10)),
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), create_df(spark, [(1, None), (None, 1)], LABEL_SCHEMA)
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    assert sorted_rows(quality_df.select(*columns).collect()) == sorted_rows(
        reference_signals(*row[:2]) for row in rows
    )


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 40), (39, 40), (20, 900)])
def test_upper_bound_inverts_binomial_cdf(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert cdf == pytest.approx(0.01)
    assert binomial_upper_bound(trials, trials, 0.01) == 1


def test_bounds_false_rejections_per_stratum_and_skips_small_strata(spark):
    rng = random.Random(0)

    def make_text(doc_id, min_symbols, max_symbols):
        return (
            f"{generate_text(doc_id, 30)} {'#' * rng.randint(min_symbols, max_symbols)}"
        )

    # (language, label, document count, min symbols, max symbols). Good code can be as symbol-heavy as low-quality text.
    groups = [
        ("en", 1, 2400, 0, 5),
        ("en", 0, 1600, 20, 40),
        (None, 1, 600, 0, 5),
        ("code", 1, 300, 0, 40),
    ]
    groups += [("rare", 1, 20, 0, 5), ("rare", 0, 20, 20, 40)]
    doc_specs = [
        (lang, label, *symbol_range)
        for lang, label, count, *symbol_range in groups
        for _ in range(count)
    ]
    docs = documents(
        spark,
        [
            (i, make_text(i, *symbol_range), lang)
            for i, (lang, _, *symbol_range) in enumerate(doc_specs)
        ],
    )
    labels = create_df(
        spark,
        [(i, doc_specs[i][1]) for i in range(len(doc_specs)) if i % 4],
        LABEL_SCHEMA,
    )
    holdout_rows = [
        row for row in evaluate_quality(docs, labels).collect() if row.doc_id % 4 == 0
    ]

    def rejection_rate(lang, label):
        is_rejected = [
            not row.kept
            for row in holdout_rows
            if doc_specs[row.doc_id][:2] == (lang, label)
        ]
        return sum(is_rejected) / len(is_rejected)

    assert all(rejection_rate(lang, 1) <= 0.05 for lang in ("en", None, "code", "rare"))
    assert rejection_rate("en", 0) > 0.95 and rejection_rate("rare", 0) == 0
    bounds = {row.stratum: row.false_rejection_bound for row in holdout_rows}
    assert bounds["rare"] is None and bounds["en"] <= 0.05 and bounds[None] <= 0.05


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    docs = documents(spark, [(i, generate_text(i % 6, 30), "en") for i in range(3000)])
    quality_df = evaluate_quality(
        docs, create_df(spark, [(i, 1) for i in range(3000)], LABEL_SCHEMA)
    )
    assert quality_df.filter("kept AND false_rejection_bound IS NULL").count() == 3000
