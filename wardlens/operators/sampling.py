"""Deterministic random splits and samples.

Each row's random value is a hash of its ID, so it is independent of storage layout, partitioning and
task retries. The hash is one-to-one for 64-bit IDs, so unique IDs never collide.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_BITS_PER_PASS = 12


def seeded_hash(id_col: str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudo-random 64-bit hash per ID. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}-{seed}"), F.col(id_col).cast("bigint"))


def uniform(id_col: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform pseudo-random number in [0, 1) per ID."""
    return F.shiftrightunsigned(seeded_hash(id_col, salt, seed), 11) / float(2**53)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def holdout_condition(
    df: DataFrame,
    id_col: str,
    label_col: str | None = None,
    share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Build a predicate matching exactly ``share`` of the rows, rounded up, per class if ``label_col`` is given.

    The rows with the lowest hashes are held out. The hash threshold is found without sorting or shuffling
    the rows. Materialize ``df`` if it is expensive to compute. The label must be low-cardinality and non-null.
    """
    row_hash = seeded_hash(id_col, "holdout", seed)
    stratum = F.lit(0) if label_col is None else F.col(label_col)
    thresholds = _find_hash_thresholds(
        df.select(stratum.alias("stratum"), row_hash.alias("draw")), share
    )
    return _any_of(
        (stratum == value) & (row_hash <= threshold)
        for value, threshold in thresholds.items()
    )


def _find_hash_thresholds(hashed_df: DataFrame, share: Fraction) -> dict[object, int]:
    """Find the inclusive hash threshold that selects ``share`` of the rows in each stratum.

    Uses radix selection: each pass counts hashes in 4,096 equal-width buckets and narrows the search to
    the bucket containing the threshold.
    """
    thresholds, remaining_ranks = {}, {}
    candidates_df, shift = hashed_df, 64
    while candidates_df is not None:
        shift = max(shift - _BITS_PER_PASS, 0)
        hash_bucket = F.shiftright("draw", shift)
        histograms = defaultdict(list)
        next_pass_filters = []
        for stratum, *bucket_and_count in (
            candidates_df.groupBy("stratum", hash_bucket).count().collect()
        ):
            histograms[stratum].append(bucket_and_count)
        for stratum, histogram in histograms.items():
            target_rank = remaining_ranks.get(stratum) or math.ceil(
                share * sum(count for _, count in histogram)
            )
            for bucket, count in sorted(histogram):
                if target_rank <= count:
                    break
                target_rank -= count
            if target_rank == count or (target_rank and shift == 0):
                thresholds[stratum] = ((bucket + 1) << shift) - 1
            elif target_rank:
                remaining_ranks[stratum] = target_rank
                next_pass_filters.append(
                    (F.col("stratum") == stratum) & (hash_bucket == bucket)
                )
        candidates_df = (
            hashed_df.filter(_any_of(next_pass_filters)) if next_pass_filters else None
        )
    return thresholds


def random_sample(
    df: DataFrame, id_col: str, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``num_rows`` rows uniformly, numbered by ``draw_number``. Each task keeps only its lowest hashes."""
    sampled_df = (
        df.select(seeded_hash(id_col, "sample", seed).alias("_draw"), "*")
        .orderBy("_draw")
        .limit(num_rows)
    )
    sorted_df = sampled_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    ).select(F.posexplode("rows"))
    return sorted_df.select((F.col("pos") + 1).alias("draw_number"), "col.*").drop(
        "_draw"
    )
