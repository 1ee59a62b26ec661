"""Removing every passage that occurs twice, found by level-wise doubling.

A window can repeat only if all its parts do. So every window starts as a candidate with a short
part of itself as its *probe*. Each level counts the probes over the whole corpus, strikes out the
windows whose probe occurs once, and extends the repeated probes alone to twice their length. This
goes on until a document has no candidates left, or the probe is the window itself.

A window's first probe is its part with the lowest hash. Equal windows therefore choose equal
probes, so none is missed, and neighbouring windows mostly share one, so few rows are shuffled.
Levels return what occurs *once*: a plain aggregation that combines before the shuffle, so that a
passage found in a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tasks import batch_column, flat_map_rows
from wardlens.llm.words import (
    SECOND_HASH_BASE,
    Words,
    coverage_mask,
    find_true_runs,
    utf8,
    window_hashes,
)
from wardlens.sources.scratch import stage

WINDOW = 35
DOUBLINGS = 2

_DOCUMENT_KEY = ["id_hash", "text_hash"]
_PROBE_SCHEMA = "id_hash long, text_hash long, probe long, check long, range long"
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def probe_lengths(window: int, doublings: int) -> list[int]:
    """Lengths that double until they reach the window, such as 9, 18 and 35."""
    shortest = -(-window // 2**doublings)
    return sorted({min(shortest * 2**level, window) for level in range(doublings + 1)})


def _find_minimizer_positions(values: np.ndarray, reach: int) -> np.ndarray:
    """Where the first lowest of every ``reach`` consecutive hashes lies. Their upper halves decide."""
    ranked = values >> 32 << 32 | np.arange(len(values))
    span = 1
    while span < reach:
        step = min(span, reach - span)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        span = span + step
    return ranked & 0xFFFFFFFF


def _find_candidate_starts(
    words: Words, window: int, struck: pa.ListArray
) -> np.ndarray:
    """The starts of the windows outside each text's struck ranges, which are packed as first * 2**32 + stop."""
    ranges = struck.flatten().to_numpy()
    fits = words.fits(window)
    origins = np.repeat(words.bounds[:-1], struck.value_lengths().to_numpy())
    return np.flatnonzero(
        fits
        & ~coverage_mask(
            len(fits), origins + (ranges >> 32), origins + (ranges & 0xFFFFFFFF)
        )
    )


def _generate_probes(
    id_hash: pa.Array,
    text_hash: pa.Array,
    texts: pa.Array,
    struck: pa.ListArray,
    window: int,
    lengths: Sequence[int],
) -> tuple:
    """The probes at the last of ``lengths``, each with its document and the range of candidates that it stands for."""
    words = Words(texts.to_pylist())
    hashes = words.hashes()
    candidates = _find_candidate_starts(words, window, struck)
    starts = _find_minimizer_positions(
        window_hashes(hashes, lengths[0]), window - lengths[0] + 1
    )[candidates]
    for shorter, longer in pairwise(lengths):
        fits_to_the_right = starts + longer <= candidates + window
        starts = np.where(
            fits_to_the_right, starts, np.maximum(candidates, starts + shorter - longer)
        )

    opens = (np.diff(starts, prepend=-1) != 0) | (np.diff(candidates, prepend=-1) != 1)
    starts = starts[opens]
    first = candidates[opens]
    stop = candidates[np.roll(opens, -1)] + 1
    owners = words.owners[first]
    ranges = (first - words.bounds[owners] << 32) + stop - words.bounds[owners]
    # A chance collision only keeps a candidate alive, so just the last level needs a second hash.
    check = (
        window_hashes(hashes, window, SECOND_HASH_BASE)[starts]
        if lengths[-1] == window
        else 0 * starts
    )
    return (
        id_hash.take(owners),
        text_hash.take(owners),
        window_hashes(hashes, lengths[-1])[starts],
        check,
        ranges,
    )


def _find_unique_ranges(
    texts: DataFrame, window: int, lengths: Sequence[int]
) -> DataFrame:
    """Per document, the ranges of candidates whose probe occurs nowhere else."""
    # Levels take the id along although they do not need it: only equal shuffles of the texts are shared.
    columns = texts.select("doc_id", *_DOCUMENT_KEY, "text", "struck")
    return (
        flat_map_rows(
            columns,
            lambda _, *arrays: _generate_probes(*arrays, window, lengths),
            _PROBE_SCHEMA,
        )
        .groupBy("probe", "check")
        .agg(
            F.count("*").alias("occurrences"),
            *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "range")),
        )
        .filter("occurrences = 1")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("range").alias("ranges"))
    )


def _exclude_unique_ranges(texts: DataFrame, unrepeated: DataFrame) -> DataFrame:
    joined = texts.join(unrepeated.hint("merge"), _DOCUMENT_KEY, "left")
    return joined.withColumn(
        "struck", F.expr("coalesce(concat(struck, ranges), struck)")
    ).drop("ranges")


def _remove_duplicate_spans(
    texts: pa.Array, struck: pa.ListArray, window: int
) -> list[tuple]:
    words = Words(plain := texts.to_pylist())
    survivors = dict(words.by_text(_find_candidate_starts(words, window, struck)))

    def clean(at: int, own: list[bytes]) -> tuple:
        if at not in survivors:
            return b" ".join(own), len(own), 0, []
        starts = survivors[at] - words.bounds[at]
        removed = coverage_mask(len(own), starts, starts + window)
        return (
            b" ".join(compress(own, (~removed).tolist())),
            len(own),
            int(removed.sum()),
            find_true_runs(removed),
        )

    return [clean(at, text.split()) for at, text in enumerate(plain)]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doublings: int = DOUBLINGS
) -> DataFrame:
    """Remove each word under a window of words that also starts anywhere else, in any document or the same.

    Per row: ``doc_id``, ``text`` (the kept words, joined by spaces), ``n_words``, ``n_removed`` and the
    half-open word ranges ``removed``. Windows are compared by 128 bits of hash. The texts are
    shuffled once, and every level reads that same shuffle.

    A null or empty text gives the empty text, and one shorter than the window is kept. Texts are
    processed whole. Of copies none is preferred: all lose the passage, and so do repeated rows.
    Null ids pass through, other columns are ignored, and no rows give no rows.
    """
    if window < 1 or doublings < 0:
        raise ValueError(
            "A window needs at least one word, and doublings must not be negative."
        )
    keys = F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    texts = docs.select(
        "doc_id",
        *keys,
        utf8().alias("text"),
        F.array().cast("array<long>").alias("struck"),
    )
    lengths = probe_lengths(window, doublings)
    for level in range(1, len(lengths) + 1):
        unrepeated = _find_unique_ranges(texts, window, lengths[:level])
        # The first level has by far the most to say, and every later one reads it.
        texts = _exclude_unique_ranges(
            texts, stage(unrepeated) if level == 1 else unrepeated
        )
    result = batch_column(
        partial(_remove_duplicate_spans, window=window),
        _RESULT_SCHEMA,
        "text",
        "struck",
    )
    return (
        texts.select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
        .withColumn("text", F.col("text").cast("string"))
    )
