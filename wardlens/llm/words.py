"""Word splitting, tokenization and rolling hashes.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, matching how ``bytes.split`` splits UTF-8. A *token* is a lower-cased run of
letters and digits, used for matching that ignores case and punctuation.

Crawled text may contain invalid UTF-8. Byte-level operations use those bytes as is, and
character-level operations read them as U+FFFD, so a single malformed row cannot fail a job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Two odd 64-bit multipliers, each defining a family of rolling hashes.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD6E8FEB86659FD93

_NON_ASCII_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7F]"
_PUNCTUATION_TO_SPACE = bytes(
    value if value > 0x7F or chr(value).isalnum() else 0x20 for value in range(256)
)


def _raw_text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_or_empty(text_col: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(_raw_text_or_empty(text_col))


def utf8(text_col: str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return _raw_text_or_empty(text_col).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(_raw_text_or_empty(text_col), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on all input bits."""
    for multiplier in (HASH_BASE, SECOND_HASH_BASE):
        values = (values ^ values >> 32) * np.uint64(multiplier)
    return values ^ values >> 32


class Words:
    """The words in a batch of texts, stored as offsets into a single byte buffer.

    Word i spans ``starts[i]`` to ``stops[i]`` and belongs to text ``owners[i]``. Text t starts at byte
    offset ``origins[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.joined = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(self.joined, np.uint8)
        is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = edges[::2] + 1
        self.stops = edges[1::2] + 1
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def tokens(cls, texts: pa.Array) -> Words:
        """Tokenize texts, preserving character offsets into the original text."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls(
            [
                text.translate(_PUNCTUATION_TO_SPACE)
                for text in normalized.cast(pa.binary()).to_pylist()
            ]
        )

    def hashes(self, prefix_bytes: int = 2**31) -> np.ndarray:
        """Return a signed 64-bit hash of each word or its prefix. Up to 16 bytes take at most two 8-byte reads."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        lengths = np.minimum(self.stops - self.starts, prefix_bytes)
        sizes = lengths.view(np.uint64)
        hashes = _mix_bits(
            (uint64_view[self.starts] << 64 - 8 * np.minimum(sizes, 8))
            + sizes * np.uint64(HASH_BASE)
        )
        over_8_idx = np.flatnonzero(lengths > 8)
        hashes[over_8_idx] = _mix_bits(
            hashes[over_8_idx]
            ^ uint64_view[self.starts[over_8_idx] + lengths[over_8_idx] - 8]
        )
        over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
        spans = zip(self.starts[over_16_idx].tolist(), lengths[over_16_idx].tolist())
        hashes[over_16_idx] = [
            xxhash.xxh3_64_intdigest(self.joined[start : start + size])
            for start, size in spans
        ]
        return hashes.view(np.int64)

    def fits(self, window_size: int) -> np.ndarray:
        """Return a mask of the windows of ``window_size`` consecutive words that lie within a single text."""
        end_text_idx = self.owners[window_size - 1 :]
        return self.owners[: len(end_text_idx)] == end_text_idx

    def by_text(self, positions: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group ascending word positions by text index, skipping texts that have none."""
        offsets = np.searchsorted(positions, self.bounds).tolist()
        return (
            (text_idx, positions[low:high])
            for text_idx, (low, high) in enumerate(pairwise(offsets))
            if low < high
        )


def window_hashes(
    hashes: np.ndarray, window_size: int, base: int = HASH_BASE
) -> np.ndarray:
    """Compute the Karp-Rabin rolling hash of every window, in time independent of ``window_size``."""
    n_windows = len(hashes) - window_size + 1
    if n_windows <= 0:
        return np.empty(0, np.int64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes.view(np.uint64) * np.full(len(hashes), base, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(n_windows, pow(base, -1, 2**64), np.uint64).cumprod()
    return (
        (prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers
    ).view(np.int64)


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the half-open range of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))
