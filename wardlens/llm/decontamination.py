"""Detect benchmark contamination with greedy string tiling (Wise, 1993), which tolerates reordered text.

A tile is a token sequence shared by a document and a benchmark item. Tiles are matched longest first
and never overlap, and a document is contaminated once they cover enough of one item. Every tile consists
of *seeds*, n-grams of the minimum tile length. A single scan therefore reduces each text to the excerpt
covered by benchmark seeds, a join on the seeds finds candidate pairs, and only those pairs are tiled.
Full documents are never shuffled, and the benchmark can be of any size.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.identity import ROW_KEY, row_key, exclude_rows
from wardlens.llm.tasks import batch_column, rowwise_column
from wardlens.llm.words import (
    Words,
    coverage_mask,
    find_true_runs,
    text_or_empty,
    window_hashes,
)
from wardlens.operators.lookup import join_lookups
from wardlens.sources.scratch import materialize, stage

SHORTEST_TILE = 4
MIN_COVERAGE = 0.5
FIRST_SEARCH_LENGTH = 32
# Bloom filter size in 64-bit words per seed, capped at 32 MB. Saturation only adds false positives.
FILTER_WORDS_PER_SEED, MAX_FILTER_WORDS = 8, 2**22

_BLOOM_FILTER_SHIFTS = (46, 52, 58)
_GAP_TOKEN = 0
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def _iter_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield (start, Karp-Rabin hash, previous unmarked token or None) for each fully unmarked window."""
    for start, stop in find_true_runs(unmarked):
        hashes = window_hashes(tokens[start:stop], length).tolist()
        yield from zip(range(start, stop), hashes, [None, *tokens[start:stop].tolist()])


def _iter_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, document start) for each unmarked match that cannot be extended either way."""
    window_index: dict[int, dict[int | None, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for item_start, window_hash, prev_token in _iter_unmarked_windows(
        item, item_unmarked, min_length
    ):
        window_index[window_hash][prev_token].append(item_start)
    for doc_start, window_hash, prev_token in (
        _iter_unmarked_windows(doc, doc_unmarked, min_length) if window_index else ()
    ):
        for prev_item_token, item_starts in window_index.get(window_hash, {}).items():
            for item_start in (
                item_starts
                if prev_token is None or prev_token != prev_item_token
                else ()
            ):
                max_length = min(len(item) - item_start, len(doc) - doc_start)
                item_span = slice(item_start, item_start + max_length)
                doc_span = slice(doc_start, doc_start + max_length)
                is_match = (
                    (item[item_span] == doc[doc_span])
                    & item_unmarked[item_span]
                    & doc_unmarked[doc_span]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= min_length:
                    yield -length, item_start, doc_start


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, shortest: int
) -> list[tuple[int, int, int]]:
    """Return (item start, document start, length) for each tile. Ties in length go to the earliest match."""
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = 2 * max(FIRST_SEARCH_LENGTH, shortest)
    while search_length > shortest:
        search_length = max(search_length // 2, shortest)
        matches = sorted(
            _iter_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while matches:
            neg_length, item_start, doc_start = heapq.heappop(matches)
            item_span = slice(item_start, item_start - neg_length)
            doc_span = slice(doc_start, doc_start - neg_length)
            unmarked = item_unmarked[item_span] & doc_unmarked[doc_span]
            if unmarked.all():
                tiles.append((item_start, doc_start, -neg_length))
                item_unmarked[item_span] = doc_unmarked[doc_span] = False
                continue
            for run_start, run_stop in find_true_runs(unmarked):
                if run_stop - run_start >= search_length:
                    heapq.heappush(
                        matches,
                        (
                            run_start - run_stop,
                            item_start + run_start,
                            doc_start + run_start,
                        ),
                    )
    return tiles


def _prepare_benchmark_items(
    benchmark: DataFrame, shortest: int, min_coverage: float
) -> DataFrame:
    """Deduplicate items by text, keeping the smallest id, and add tokens, seeds and the token count ``needed``."""

    def tokenize_with_seeds(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        tokens = Words.tokens(texts)
        return [
            (item, window_hashes(item, shortest))
            for item in np.split(tokens.hashes(), tokens.bounds[1:-1])
        ]

    tokenized = batch_column(
        tokenize_with_seeds, "item_tokens array<long>, seeds array<long>", "text"
    )
    return stage(
        benchmark.groupBy(text_or_empty().alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select(F.xxhash64("text").alias("item"), "item_id", tokenized.alias("cut"))
        .select(
            "item",
            "item_id",
            "cut.*",
            F.ceil(F.size("cut.item_tokens") * min_coverage - 1e-9).alias("needed"),
        )
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a size-capped, blocked Bloom filter of all seeds, with each seed's bits in one 64-bit word."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bloom_filter = np.zeros(
        min(
            1 << (FILTER_WORDS_PER_SEED * seeds.count()).bit_length(), MAX_FILTER_WORDS
        ),
        np.int64,
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks = (
        seeds.groupBy(F.expr(f"seed & {len(bloom_filter) - 1}"))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    bloom_filter[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return bloom_filter


def _extract_excerpts(
    texts: pa.Array, bloom_filter: np.ndarray, shortest: int
) -> list[tuple[np.ndarray, ...] | None]:
    """Return each text's seeds that pass the Bloom filter, the tokens they cover and the token positions.

    A gap token separates non-adjacent runs. The entry is None for a text with no passing seeds.
    """
    tokens = Words.tokens(texts)
    seeds = window_hashes(hashes := tokens.hashes(), shortest)
    filter_words = bloom_filter[seeds & (len(bloom_filter) - 1)]
    hits = (
        np.bitwise_and.reduce(
            [filter_words >> (seeds >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
        )
        & 1
    )
    excerpts = [None] * len(texts)
    for text_idx, seed_starts in tokens.by_text(
        np.flatnonzero(hits.astype(bool) & tokens.fits(shortest))
    ):
        start, stop = tokens.bounds[text_idx : text_idx + 2]
        covered = coverage_mask(
            stop - start, seed_starts - start, seed_starts - start + shortest
        )
        positions = np.flatnonzero(covered | np.append(False, covered[:-1]))
        excerpts[text_idx] = (
            np.unique(seeds[seed_starts]),
            np.where(covered, hashes[start:stop], _GAP_TOKEN)[positions],
            positions,
        )
    return excerpts


def _build_seed_index(items: DataFrame, shortest: int) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``, with the token count its seeds must cover (``lacking``).

    Boilerplate shared by many items would pair each of them with every document that contains it.
    Each item therefore drops its most frequent seeds, as long as those alone cannot reach the coverage threshold.
    """
    seed_counts = (
        items.select(F.explode(F.array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    max_count_per_token = f"t -> array_max(slice(counts, greatest(t - {shortest - 1}, 1), least(t, {shortest})))"
    return materialize(
        join_lookups(
            seeds,
            {"seed": materialize(seed_counts.filter("count > 1"))},
            spread_by="item",
        )
        .groupBy("item", "needed")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, seed, coalesce(count, 1) AS count))) AS seeds"
            )
        )
        .withColumn("counts", F.col("seeds.count"))
        .withColumn(
            "widest",
            F.expr(
                f"transform(sequence(1, size(counts) + {shortest - 1}), {max_count_per_token})"
            ),
        )
        .withColumn(
            "widest_kept",
            F.expr("get(sort_array(widest, false), CAST(needed - 1 AS INT))"),
        )
        .selectExpr(
            "item",
            "needed - size(filter(widest, count -> count > widest_kept)) AS lacking",
            "filter(seeds, one -> one.count <= widest_kept).seed AS seed",
        )
        .withColumn("seed", F.explode("seed"))
    )


def _tile_excerpt(
    item: list[int], excerpt: list[int], positions: list[int], shortest: int
) -> list[tuple]:
    tiles = greedy_tiles(
        np.array(item, np.int64), np.array(excerpt, np.int64), shortest
    )
    return sorted(
        (item_start, positions[excerpt_start], length)
        for item_start, excerpt_start, length in tiles
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, shortest: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of all scanned rows and the document-item pairs that reach ``min_coverage``."""
    if not 0 < min_coverage <= 1 or shortest < 1:
        raise ValueError(
            "min_coverage must lie above 0 and at most at 1, and a tile needs at least one token."
        )
    items = _prepare_benchmark_items(benchmark, shortest, min_coverage)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(items)
    )
    excerpt = batch_column(
        lambda texts: _extract_excerpts(texts, bloom_filter.value, shortest),
        "seeds array<long>, tokens array<long>, positions array<long>",
        text_or_empty(),
    )
    scanned = stage(docs.select(row_key(), excerpt.alias("excerpt")))
    excerpts = (
        scanned.filter("excerpt IS NOT NULL")
        .dropDuplicates([ROW_KEY])
        .select(ROW_KEY, "excerpt.*")
    )

    doc_seeds = excerpts.select(ROW_KEY, F.explode("seeds").alias("seed"))
    candidates = materialize(
        join_lookups(
            doc_seeds, {"seed": _build_seed_index(items, shortest)}, spread_by=ROW_KEY
        )
        .groupBy(ROW_KEY, "item", "lacking")
        .count()
        .filter(f"count * {shortest} >= lacking")
    )
    tiles = rowwise_column(
        _tile_excerpt,
        _TILES_SCHEMA,
        "item_tokens",
        "tokens",
        "positions",
        F.lit(shortest),
    )
    leaks = materialize(
        join_lookups(candidates, {"item": items.drop("seeds")}, spread_by=ROW_KEY)
        .join(excerpts, ROW_KEY)
        .select(
            ROW_KEY,
            "item_id",
            "needed",
            F.size("item_tokens").alias("n_tokens"),
            tiles.alias("tiles"),
        )
        .withColumn(
            "tiled", F.expr("aggregate(tiles, 0, (total, tile) -> total + tile.length)")
        )
    ).filter("tiled >= needed")
    return scanned.select(ROW_KEY), leaks.selectExpr(
        ROW_KEY, "item_id", "tiled / n_tokens AS coverage", "tiles"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_length: int = SHORTEST_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each pair that reaches ``min_coverage``.

    Tile positions are zero-based token offsets. Matching ignores case and punctuation. Null or empty
    texts and items shorter than one tile never match. Items are deduplicated by text, keeping the
    smallest id, and documents by id and text. Null ids pass through, other columns are ignored, and
    the result is empty if either input is empty.
    """
    _, leaks = _scan_for_leaks(docs, benchmark, min_coverage, min_tile_length)
    return leaks.select(f"{ROW_KEY}.doc_id", "item_id", "coverage", "tiles")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_length: int = SHORTEST_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count and highest-coverage match (or nulls)."""
    row_keys, leaks = _scan_for_leaks(docs, benchmark, min_coverage, min_tile_length)
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("best")
    return row_keys.join(
        leaks.groupBy(ROW_KEY).agg(F.count("*").alias("n_items"), best_match),
        ROW_KEY,
        "left",
    ).selectExpr(
        f"{ROW_KEY}.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_length: int = SHORTEST_TILE,
) -> DataFrame:
    """Remove contaminated rows, preserving the input schema."""
    _, leaks = _scan_for_leaks(docs, benchmark, min_coverage, min_tile_length)
    return exclude_rows(docs, leaks.select(ROW_KEY).distinct())
