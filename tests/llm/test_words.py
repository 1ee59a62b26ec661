import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from wardlens.llm.words import Words, coverage_mask, find_true_runs, window_hashes


def decode_words(words):
    return [
        words.joined[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]


@given(st.lists(st.text(), max_size=4))
def test_words_map_to_their_source_text(texts):
    words = Words([text.encode() for text in texts])
    expected = [(i, word) for i, text in enumerate(texts) for word in split_words(text)]
    assert list(zip(words.owners, decode_words(words))) == expected


def test_word_hash_uses_every_byte_and_ignores_surrounding_text():
    words = [b"\0" * size for size in range(1, 40)]
    words += [
        b"\0" * offset + b"x" + b"\0" * (size - offset)
        for size in range(40)
        for offset in range(size + 1)
    ]
    hashes = Words(words).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert Words([b"\n".join(reversed(words))]).hashes().tolist() == hashes[::-1]


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40), st.integers(1, 8))
def test_window_hashes_are_equal_iff_windows_are_equal(tokens, window_size):
    windows = [
        tuple(tokens[i : i + window_size]) for i in range(len(tokens) - window_size + 1)
    ]
    hashes = window_hashes(Words(tokens).hashes(), window_size).tolist()
    assert [hashes.index(window_hash) for window_hash in hashes] == [
        windows.index(window) for window in windows
    ]


def test_tokens_ignore_case_and_punctuation():
    assert decode_words(Words.tokens(pa.array(["İİ “Ärger”—ZWEI, 3x"]))) == [
        "ii",
        "ärger",
        "zwei",
        "3x",
    ]


def test_overlapping_ranges_merge_into_runs():
    assert find_true_runs(
        coverage_mask(9, np.array([0, 1, 6]), np.array([2, 4, 9]))
    ) == [(0, 4), (6, 9)]
