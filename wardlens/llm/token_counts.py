"""Exact token counting with a fast path that skips merges for pre-tokens known to encode as one token.

Vocabulary membership is not sufficient, because the merge rules may never produce a given entry.
Each entry is therefore encoded once up front, and only those that yield a single token use the fast
path. All other pre-tokens are encoded by the tokenizer's own model.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlens.llm.tasks import batch_column_with_setup
from wardlens.llm.vocabulary import read_tokenizer
from wardlens.llm.words import text_or_empty, utf8

# Pre-tokenization regex used by byte-level tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_STRETCHES = 2**18
LONGEST_REMEMBERED = 64


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokens are unmodified substrings of the text, split by ``BYTE_LEVEL_PATTERN``."""
    pretokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pretokenizer, ByteLevel)
        and pretokenizer.use_regex
        and not pretokenizer.add_prefix_space
    )
    return is_plain and tokenizer.normalizer is None


def _byte_symbols() -> str:
    """Return each byte's vocabulary symbol: the byte itself if printable, else the next code point from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 0xFF))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def find_single_token_pretokens(tokenizer_json: str) -> frozenset[str]:
    """Encode every vocabulary entry and return the pre-tokens that yield exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    single_tokens = [
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    ]
    if not _is_plain_byte_level(tokenizer):
        return frozenset(single_tokens)
    # An entry that ends mid-character decodes to lone surrogates, which never occur in input text.
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    return frozenset(
        bytes(map(symbol_to_byte.get, entry)).decode(errors="surrogateescape")
        for entry in single_tokens
    )


def _make_library_pretokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    def pretokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not tokenizer.pre_tokenizer:
            return [text]
        return [
            pretoken for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    return pretokenize


def _make_regex_pretokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Build a regex pre-tokenizer that falls back to the library if their Unicode tables disagree on a character."""
    split_with_regex = regex.compile(BYTE_LEVEL_PATTERN).findall

    def split_with_library(text: str) -> list[str]:
        return [
            text[start:stop]
            for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cache
    def splits_match(char: str) -> bool:
        sample = f"a{char}1{char}!{char}\t{char}"
        return split_with_regex(sample) == split_with_library(sample)

    return lambda text: (
        split_with_regex(text)
        if all(map(splits_match, set(text)))
        else split_with_library(text)
    )


def _dictionary_encode_segments(
    texts: list[bytes], split_on_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently countable segments, dictionary-encoded so duplicates are counted once.

    Return the encoded segments and the index of each text's first segment. Splitting is safe because,
    under the byte-level pattern, a space next to a visible ASCII character always starts a pre-token.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), offsets.searchsorted(text_offsets)


def make_token_counter(
    tokenizer_json: str, single_tokens: frozenset[str]
) -> Callable[[pa.Array], list[tuple[int, int]]]:
    """Build a function that returns each text's total token count and the number of tokens that needed no merging."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    is_plain = _is_plain_byte_level(tokenizer)
    symbols = _byte_symbols()
    tokenize = tokenizer.model.tokenize
    pretokenize = (
        _make_regex_pretokenizer(tokenizer)
        if is_plain
        else _make_library_pretokenizer(tokenizer)
    )
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    split_on_added_tokens = regex.compile(
        "|".join(map(regex.escape, added_tokens)) or "(?!)"
    ).split

    def count_with_model(pretoken: str) -> int:
        return len(
            tokenize(
                pretoken.encode().decode("latin-1").translate(symbols)
                if is_plain
                else pretoken
            )
        )

    def count_segment(text: str) -> tuple[int, int]:
        parts = split_on_added_tokens(text)
        fast_path_count, merged_count = len(parts) - 1, 0
        for pretoken in chain.from_iterable(map(pretokenize, parts)):
            if pretoken in single_tokens:
                fast_path_count += 1
            else:
                merged_count += count_with_model(pretoken)
        return fast_path_count + merged_count, fast_path_count

    count_cached = lru_cache(REMEMBERED_STRETCHES)(count_segment)
    split_on_spaces = is_plain and not any(" " in token for token in added_tokens)

    def count_batch(texts: pa.Array) -> list[tuple[int, int]]:
        segments, bounds = _dictionary_encode_segments(
            texts.cast(pa.binary()).to_pylist(), split_on_spaces
        )
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        count_pairs = (
            (
                count_cached(segment)
                if len(segment) <= LONGEST_REMEMBERED
                else count_segment(segment)
            )
            for segment in unique_segments
        )
        counts = (
            np.fromiter(chain.from_iterable(count_pairs), np.int64).reshape(-1, 2).T
        )
        prefix_sums = (
            np.append(0, metric[segments.indices.to_numpy()].cumsum())
            for metric in counts
        )
        return list(
            zip(*(np.diff(prefix_sum[bounds]).tolist() for prefix_sum in prefix_sums))
        )

    return count_batch


def _validate_tokenizer(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    unsupported_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config.get("normalizer") else []),
    ]
    if any(
        token[option]
        for token in config.get("added_tokens", [])
        for option in unsupported_options
    ):
        raise ValueError("Only added tokens that are matched literally are supported.")
    if config["model"].get("dropout"):
        raise ValueError("A tokenizer with dropout has no fixed counts.")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens counted without merging). Requires no shuffle.

    Counts match the tokenizers library without BOS/EOS tokens, truncation or padding. A special token
    in the text counts as one token. Null or empty texts have zero tokens, and long texts are counted
    in full. Rows are counted independently. Existing columns with these names are replaced, and all
    others are preserved.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    _validate_tokenizer(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, find_single_token_pretokens(tokenizer_json))
    )
    counts = batch_column_with_setup(
        lambda: make_token_counter(*tokenizer_broadcast.value),
        "total long, whole long",
        text_or_empty(),
    )
    counts_df = docs.withColumns(
        {"n_bytes": F.length(utf8()).cast("long"), "n_tokens": counts}
    )
    return counts_df.withColumns(
        {"n_tokens": F.col("n_tokens.total"), "n_whole_tokens": F.col("n_tokens.whole")}
    )
