"""Test token counts against full-text encoding with the ``tokenizers`` library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import documents, sorted_rows, make_edge_case_documents
from wardlens.errors import MissingInputError
from wardlens.llm.token_counts import (
    count_tokens,
    find_single_token_pretokens,
    make_token_counter,
)
from wardlens.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, read_tokenizer

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    " the",
    "12",
    "\x1c",
    "\x85",
    "\xa0",
    "é",
    "😀",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_counts(request):
    tokenizer_json = read_tokenizer(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], request.param)
    )
    counter = make_token_counter(
        tokenizer_json, find_single_token_pretokens(tokenizer_json)
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: (
        counter(pa.array(["a ", text, " b"]))[1][0],
        len(tokenizer.encode(text, add_special_tokens=False)),
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5), max_size=12).map(
        "".join
    )
)
def test_counts_match_tokenizer_for_arbitrary_text(both_counts, text):
    actual, expected = both_counts(text)
    assert actual == expected


def test_counts_match_tokenizer_for_recent_unicode_characters(both_counts):
    for code_point in (0x1C89, 0x10D4A, 0x11DB0, 0x1E5D0, 0x2EBF0, 0x323B0, 0x1CCF0):
        actual, expected = both_counts(f"a{chr(code_point)}'s 1{chr(code_point)}!")
        assert actual == expected


def test_excludes_vocabulary_entries_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    single_token_pretokens = find_single_token_pretokens(tokenizer.to_str())
    assert single_token_pretokens == {"a", "b", "c", "ab", "bc"}
    assert make_token_counter(tokenizer.to_str(), single_token_pretokens)(
        pa.array(["abc bc", ""])
    ) == [(3, 1), (0, 0)]


def test_counts_match_tokenizer_for_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (1, "x" * 50_000), (2, "the cat<|endoftext|>")]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    actual = count_tokens(
        documents(spark, rows).selectExpr("*", "'own' AS n_tokens")
    ).collect()
    expected = [
        (row[0], len((row[1] or "").encode()), len(tokenizer.encode(row[1] or "")))
        for row in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in actual
    ) == sorted_rows(expected)
    assert actual[-1].n_whole_tokens == 3


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        read_tokenizer(tmp_path / "absent.json")
