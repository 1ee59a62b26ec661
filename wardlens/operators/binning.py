"""Exact bin edges for numeric features, including high-cardinality ones.

Each task counts its values locally and emits them as sorted arrays, one per value range of a feature. Each range is
then merged by a single task. The ranges come from a quantile sketch, which affects load balancing but not the edges.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 1_000_000
COUNT_BATCH_ROWS = 500_000

_VALUE_COUNTS_SCHEMA = "at bigint, part bigint, values binary, counts binary, rows bigint, distinct_values bigint"


def _pack_value_counts(
    col_idx: int, range_idx: int, values: np.ndarray, counts: np.ndarray
) -> dict[str, int | bytes]:
    arrays = {"values": values.tobytes(), "counts": counts.tobytes()}
    return {
        "at": col_idx,
        "part": range_idx,
        **arrays,
        "rows": int(counts.sum()),
        "distinct_values": len(values),
    }


def _count_ranges(
    cuts: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < COUNT_BATCH_ROWS
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
        for col_idx, column in enumerate(pa.Table.from_batches(buffered).columns):
            values, counts = np.unique(column.to_numpy() + 0.0, return_counts=True)
            range_ends = np.searchsorted(values, cuts[col_idx])
            for range_idx, run in enumerate(
                zip(np.split(values, range_ends), np.split(counts, range_ends))
            ):
                if len(run[0]):
                    yield pa.RecordBatch.from_pylist(
                        [_pack_value_counts(col_idx, range_idx, *run)]
                    )


def _merge_range_counts(runs: pa.Table) -> pa.Table:
    values = np.frombuffer(b"".join(runs["values"].to_pylist()))
    counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64)
    order = np.argsort(values, kind="stable")
    values, first_indices = np.unique(values[order], return_index=True)
    range_key = runs["at"][0].as_py(), runs["part"][0].as_py()
    return pa.Table.from_pylist(
        [
            _pack_value_counts(
                *range_key, values, np.add.reduceat(counts[order], first_indices)
            )
        ]
    )


def _find_starts(
    before: np.ndarray,
    is_category: Sequence[bool],
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each range, yield its category codes (as step -1) and the minimum remaining value in each step."""
    for batch in batches:
        for run in batch.to_pylist():
            col_idx = run["at"]
            values = np.frombuffer(run["values"])
            counts = np.frombuffer(run["counts"], np.int64)
            (row_offset, rank_offset), (total_rows, total_distinct) = (
                before[col_idx, run["part"]],
                before[col_idx, -1],
            )
            step = (row_offset + counts.cumsum() - counts) * steps // total_rows
            step += (rank_offset + np.arange(len(values))) * steps // total_distinct
            if is_category[col_idx]:
                step[values == np.floor(values)] = -1
            indices = np.union1d(
                np.flatnonzero(step < 0), np.unique(step, return_index=True)[1]
            )
            yield pa.record_batch(
                {
                    "at": np.full(len(indices), col_idx),
                    "step": step[indices],
                    "start": values[indices],
                }
            )


def compute_bin_starts(
    df: DataFrame, features: Sequence[str], categorical_cols: Sequence[str], steps: int
) -> list[list[float]]:
    """Return each feature's lower bin edges in ascending order. ``df`` must have no nulls and should be materialized.

    A bin starts at every ``1 / steps`` quantile of the rows and of the distinct values, and at every category code.
    """
    values_df = df.select(
        *(
            F.col(name).cast("double").alias(f"_{col_idx}")
            for col_idx, name in enumerate(features)
        )
    )
    n_ranges = max(math.ceil(values_df.count() / ROWS_PER_RANGE), 1)
    cuts = [[] for _ in features]
    if n_ranges > 1:
        sample_df = values_df.sample(min(1_000 / ROWS_PER_RANGE, 1.0), seed=0)
        cuts = sample_df.approxQuantile(
            values_df.columns,
            [i / n_ranges for i in range(1, n_ranges)],
            0.1 / n_ranges,
        )
    runs_df = values_df.mapInArrow(partial(_count_ranges, cuts), _VALUE_COUNTS_SCHEMA)
    by_range = runs_df.repartition(
        math.ceil(n_ranges * len(features) / 4), "at", "part"
    ).groupBy("at", "part")
    merged_df = materialize(
        by_range.applyInArrow(
            lambda runs: _merge_range_counts(runs), _VALUE_COUNTS_SCHEMA
        )
    )

    sizes = np.zeros((len(features), n_ranges + 1, 2), np.int64)
    for col_idx, range_idx, *size in merged_df.select(
        "at", "part", "rows", "distinct_values"
    ).collect():
        sizes[col_idx, range_idx + 1] = size
    find_starts = partial(
        _find_starts,
        sizes.cumsum(axis=1),
        [name in categorical_cols for name in features],
        steps,
    )
    starts_df = merged_df.mapInArrow(
        find_starts, "at bigint, step bigint, start double"
    )
    starts = [[] for _ in features]
    for col_idx, *_, start in (
        starts_df.groupBy("at", "step", F.expr("IF(step < 0, start, NULL)"))
        .min("start")
        .collect()
    ):
        starts[col_idx].append(start)
    return list(map(sorted, starts))
