"""Skew-resistant row numbers, running totals and next-row lookups.

A standard window processes each group in a single task. This module range-partitions the sort order
into slices of roughly equal size using sampled boundary keys. Windows run within each slice, and only
a few values per slice are carried across boundaries. Slice assignment depends only on a row's key, so
it is deterministic across task retries. All ordering is ascending with nulls first.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from wardlens.operators.shaping import record
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize, stage_bucketed

SLICE = "_slice"
SLICES_PER_PARTITION = 16
MAX_SLICES = 65_536
FEW_SLICES = 32
MIN_ROWS_PER_SLICE = 2_000
SAMPLED_ROWS_PER_SLICE = 20
MAX_LITERAL_ITEMS = 256

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_LOWEST_KEY = "{}"  # all fields null
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangeSlices:
    """Contiguous sort key ranges, numbered from 1. ``cuts`` holds the inclusive lower bound of each."""

    keys: tuple[str, ...]
    cuts: Column
    count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_id: str | None = None,
        by: Sequence[str] = (),
    ) -> RangeSlices:
        """Compute slice boundaries from a sample whose size is bounded by the shuffle partition count.

        Rows are sampled by a hash of their keys or, preferably, of a stored ``row_id``. The latter filter is
        pushed down to the scan, so derived keys are only computed for sampled rows. If rows are also
        partitioned by their leading keys, pass those as ``by``: when there are many boundaries, only those
        in groups larger than a slice are kept.
        """
        sample_size = (
            min(
                shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES
            )
            * SAMPLED_ROWS_PER_SLICE
        )
        hash_expr = f"xxhash64({row_id or ', '.join(keys)})"
        hash_threshold = (
            -(2**63) + (2**64 - 1) * SAMPLED_ROWS_PER_SLICE // MIN_ROWS_PER_SLICE
        )
        # Hash a fixed fraction of rows into ``sample_size`` buckets and keep one per bucket, avoiding a row count.
        sampled_df = (
            rows.filter(f"{hash_expr} <= {hash_threshold}L")
            .groupBy(F.expr(f"pmod({hash_expr}, {sample_size})"))
            .agg(F.expr(f"min_by(struct({', '.join(keys)}), {hash_expr}) AS key"))
        )
        # Sort the sample on an executor and collect only the boundaries to the driver.
        sorted_keys_df = sampled_df.agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        ).select(F.posexplode("keys"))
        bounds_df = sorted_keys_df.filter(
            f"pos > 0 AND pos % {SAMPLED_ROWS_PER_SLICE} = 0"
        )
        bounds = [
            _LOWEST_KEY,
            *(
                key
                for (key,) in bounds_df.select(
                    F.to_json("col", _LOSSLESS_JSON)
                ).collect()
            ),
        ]
        if by and len(bounds) > FEW_SLICES:
            group_keys = (
                [key.get(name) for name in by] for key in map(json.loads, bounds)
            )
            bounds = [
                _LOWEST_KEY,
                *(
                    bound
                    for bound, (prev, curr) in zip(bounds[1:], pairwise(group_keys))
                    if curr == prev
                ),
            ]
        key_type = sampled_df.schema["key"].dataType
        return cls(
            tuple(keys),
            _sorted_constants(rows.sparkSession, bounds, key_type),
            len(bounds),
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice number using a binary search over the boundaries, one bit per projection.

        Each step needs its own projection: chaining aliases within one makes the query plan grow exponentially.
        """
        slice_id = F.col(SLICE)
        # Boundary fields are nullable. Match their type up front to avoid an implicit cast at every step.
        key = F.struct(*self.keys).cast(rows.select(*self.keys).schema.toNullable())
        sliced_df = rows.withColumns({"_key": key, SLICE: F.lit(0)})
        for bit in reversed(range(self.count.bit_length())):
            at_or_above_bound = F.get(self.cuts, slice_id + (2**bit - 1)) <= F.col(
                "_key"
            )
            sliced_df = sliced_df.withColumn(
                SLICE,
                slice_id
                + F.call_function("if", at_or_above_bound, F.lit(2**bit), F.lit(0)),
            )
        return sliced_df.drop("_key")

    def in_cut_groups(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Filter to groups containing a boundary, as only these can span slices. ``by`` must be the leading keys."""
        if not by:
            return rows
        bounds_df = (
            rows.sparkSession.range(0, 1, 1, 1)
            .select(self.cuts.alias("cuts"))
            .select(F.inline("cuts"))
        )
        groups_df = bounds_df.select(F.struct(*by).alias("_cut_group"))
        return rows.join(
            F.broadcast(groups_df), F.struct(*by) == F.col("_cut_group"), "left_semi"
        )


def _sorted_constants(
    spark: SparkSession, json_values: Sequence[str], element_type: DataType
) -> Column:
    """Parse JSON values into a sorted array. Large arrays use a scalar subquery, sent to tasks once in compact form."""
    array = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(json_values)}]"), ArrayType(element_type), _LOSSLESS_JSON
        )
    )
    if len(json_values) <= MAX_LITERAL_ITEMS:
        return array
    return materialize(spark.range(0, 1, 1, 1).select(array.alias("items"))).scalar()


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    first: int = 1,
    guide: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, sorted by the unique key ``order``.

    An extra pass counts the rows per slice, so materialize ``rows`` if it is expensive to compute.
    ``guide`` is a cheaper DataFrame with a similar key distribution to sample boundaries from. For wide
    rows, set ``buckets`` to stage the data in that many buckets instead of shuffling it.
    """
    slices = RangeSlices.of(rows if guide is None else guide, order)
    sliced_df = stage_bucketed(
        slices.assign(rows), [SLICE], buckets if slices.count > 1 else None
    )
    slice_sizes = (
        dict(sliced_df.groupBy(SLICE).count().collect()) if slices.count > 1 else {}
    )
    offset_values = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(1, slices.count)),
        initial=first - 1,
    )
    offsets = _sorted_constants(
        rows.sparkSession, list(map(str, offset_values)), LongType()
    )
    slice_row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    return sliced_df.select(
        (F.try_element_at(offsets, SLICE) + slice_row_number).alias(output_col), "*"
    ).drop(SLICE)


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    highest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group cumulative sums (``running``), totals (``overall``) and running maxima (``highest``).

    Each argument maps output column names to SQL expressions. Maxima ignore nulls, but ``running`` values
    must not be null. ``order`` must be unique within a group. Materialize ``rows`` if it is expensive to compute.
    """
    overall, highest = overall or {}, highest or {}
    slices = RangeSlices.of(rows, [*by, *order])
    sliced_df = slices.assign(rows)

    def sum_over(
        exprs: Mapping[str, str], window: WindowSpec, template: str = "{}"
    ) -> dict[str, Column]:
        return {
            name: F.sum(F.expr(template.format(expr))).over(window)
            for name, expr in exprs.items()
        }

    def max_over(window: WindowSpec, template: str = "{}") -> dict[str, Column]:
        return {
            name: F.max(F.expr(template.format(expr))).over(window)
            for name, expr in highest.items()
        }

    slice_window = Window.partitionBy(*by, SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(_FIRST, 0)
    total_window = slice_window.rowsBetween(_FIRST, _LAST)
    slice_totals_df = sliced_df.withColumns(
        sum_over(running, running_window)
        | sum_over(overall, total_window)
        | max_over(running_window)
    )
    if slices.count == 1:
        return slice_totals_df.drop(SLICE)

    # This window has one row per slice, so it stays small even without grouping keys.
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    prior_slices = group_window.rowsBetween(_FIRST, -1)
    all_slices = group_window.rowsBetween(_FIRST, _LAST)
    carryover_cols = (
        sum_over(running, prior_slices, "sum({})")
        | sum_over(overall, all_slices, "sum({})")
        | max_over(prior_slices, "max({})")
    )
    join_key = F.struct(*by, SLICE).alias("_place")
    # Only a slice's first and last group can cross a boundary, so this has at most two rows per slice.
    carryover_df = (
        slices.assign(slices.in_cut_groups(rows, by))
        .groupBy(*by, SLICE)
        .agg(
            F.count(SLICE).over(all_slices).alias("_slices"),
            record(**carryover_cols).alias("_carried"),
        )
        .filter("_slices > 1")
        .select(join_key, "_carried")
    )
    return (
        slice_totals_df.select("*", join_key)
        .join(F.broadcast(carryover_df), "_place", "left")
        .select(
            *rows.columns,
            *(
                F.expr(f"{name} + coalesce(_carried.{name}, 0) AS {name}")
                for name in running
            ),
            *(
                F.expr(f"coalesce(_carried.{name}, {name}) AS {name}")
                for name in overall
            ),
            *(
                F.expr(f"greatest(_carried.{name}, {name}) AS {name}")
                for name in highest
            ),
        )
    )


def number_rows_by_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by the unique key ``order``. Handles groups of any size."""
    return running_totals(rows, by, order, {output_col: "1"})


def with_next_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    row_id: str,
) -> DataFrame:
    """Add a struct of the ``order`` columns from the next row in the group, or null for the last row.

    ``order`` must include the unique ``row_id``. The successor of a slice's last row is then exactly the
    next slice's lower bound, so only one shuffle is needed.
    """
    slices = RangeSlices.of(rows, [*by, *order], row_id, by)
    next_in_slice = F.lead(F.struct(*order)).over(
        Window.partitionBy(*by, SLICE).orderBy(*order)
    )
    next_bound = F.get(slices.cuts, SLICE)
    is_same_group = next_bound.isNotNull() & (
        F.struct(*(next_bound[key].alias(key) for key in by)) == F.struct(*by)
    )
    first_in_next_slice = F.when(
        is_same_group, F.struct(*(next_bound[key].alias(key) for key in order))
    )
    return (
        slices.assign(rows)
        .withColumn(output_col, F.coalesce(next_in_slice, first_in_next_slice))
        .drop(SLICE)
    )
