"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius share a variant within half the radius of each, rounded
up for one and down for the other. Each fingerprint therefore emits its half-radius Hamming ball,
and the variants are shuffled. The ball is large (2,081 variants at radius 3) and most variants never
collide, so it is first shuffled as buckets (100 at radius 3) of variants that differ only within one
16-bit block. Only buckets emitted by multiple fingerprints are expanded, which loses no matches.

Fingerprints are deduplicated first, so the number sharing a variant is bounded by the ball's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.components import connected_components
from wardlens.llm.identity import ROW_KEY, row_key, replicate_rows
from wardlens.llm.tasks import rowwise_column
from wardlens.llm.words import utf8
from wardlens.operators.lookup import join_lookups
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize, stage

SHINGLE_WORDS = 3
RADIUS = 3
SHINGLE_SEED = 42
BITS, BLOCK_BITS = 64, 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits set in more than half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle,
    and a text with no words hashes to 0.
    """
    return rowwise_column(
        partial(_compute_simhash, shingle_words=shingle_words), "long", utf8()
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _build_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    return [
        _build_bitmask(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _nested_array_literal(values: list, depth: int) -> Column:
    return F.from_json(F.lit(str(values)), "array<" * depth + "long" + ">" * depth)


def _generate_colliding_variants(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Generate each fingerprint's half-radius variants, limited to buckets shared with another fingerprint.

    Two matching fingerprints are identical above their highest differing block and differ in at most
    ``radius - 1`` bits below it. Flipping half of those bits on each side yields the same bucket.
    """
    blocks = [range(start, start + BLOCK_BITS) for start in range(0, BITS, BLOCK_BITS)]
    inner_radius = radius // 2
    outer_radius = (radius + 1) // 2
    lower_flip_masks = _nested_array_literal(
        [_build_flip_masks(range(block.start), inner_radius) for block in blocks], 2
    )
    bucket_masks = _nested_array_literal(
        [~_build_bitmask(block) for block in blocks], 1
    )
    block_flip_masks = _nested_array_literal(
        [
            [
                _build_flip_masks(block, outer_radius - num_flips)
                for num_flips in range(inner_radius + 1)
            ]
            for block in blocks
        ],
        3,
    )
    block = F.col("block")
    base_variant = F.expr("fingerprint ^ flipped")
    return (
        fingerprints_df.select(
            "fingerprint", F.posexplode(lower_flip_masks).alias("block", "flips")
        )
        .select("fingerprint", "block", F.explode("flips").alias("flipped"))
        .withColumn(
            "senders",
            F.count("*").over(
                Window.partitionBy(block, base_variant.bitwiseAND(bucket_masks[block]))
            ),
        )
        .filter("senders > 1")
        .withColumn(
            "flipped_inside", F.explode(block_flip_masks[block][F.bit_count("flipped")])
        )
        .select(
            "fingerprint",
            base_variant.bitwiseXOR(F.col("flipped_inside")).alias("variant"),
        )
    )


def find_spanning_edges(fingerprints_df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return verified pairs of distinct fingerprints that yield the same components as all pairs within ``radius``.

    A fingerprint within ``radius // 2`` of a variant is within ``radius`` of every fingerprint that
    emits it. Those fingerprints are therefore linked to one such ``hub`` instead of pairwise.
    """
    hub_candidate = F.when(
        F.expr("bit_count(fingerprint ^ variant)") <= radius // 2, F.col("fingerprint")
    )
    return (
        _generate_colliding_variants(fingerprints_df, radius)
        .select(
            "fingerprint",
            F.min(hub_candidate).over(Window.partitionBy("variant")).alias("hub"),
        )
        .filter(F.expr("bit_count(fingerprint ^ hub)").between(1, radius))
        .distinct()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return stage(
        docs.select(row_key(), fingerprint(shingle_words).alias("fingerprint"))
    )


def _assign_components(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its component ``root`` and its ``first`` row, sorting null IDs last."""
    if radius < 0:
        raise ValueError("The radius must not be negative.")
    sort_key = F.struct(F.isnull(f"{ROW_KEY}.doc_id").alias("unnamed"), ROW_KEY)
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    roots_df = connected_components(
        find_spanning_edges(repartitioned_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _select_representatives(components_df: DataFrame) -> DataFrame:
    return components_df.groupBy("root").agg(F.min("first")[ROW_KEY].alias("leader"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Ties in a bit's majority
    vote resolve to 0. Duplicate rows are preserved. A row with a null ID joins its component but is
    ignored when choosing the smallest ID. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    components_df = materialize(_assign_components(fingerprints_df, radius))
    labeled_df = join_lookups(
        components_df,
        {"root": materialize(_select_representatives(components_df))},
        spread_by="fingerprint",
    )
    lookups = {
        "fingerprint": materialize(
            labeled_df.selectExpr("fingerprint", "leader.doc_id AS component_id")
        )
    }
    return join_lookups(fingerprints_df, lookups, spread_by=ROW_KEY).select(
        f"{ROW_KEY}.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns."""
    representatives_df = _select_representatives(
        _assign_components(_compute_fingerprints(docs, shingle_words), radius)
    )
    return replicate_rows(
        docs, representatives_df.selectExpr(f"leader AS {ROW_KEY}", "1 AS copies")
    )
