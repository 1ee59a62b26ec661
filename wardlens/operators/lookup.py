"""Skew-aware joins of large DataFrames to lookup tables with unique join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import map_literal
from wardlens.session import run_concurrently, shuffle_partitions
from wardlens.sources.scratch import stage_bucketed

MAX_SALTED_KEYS = 512
SALTS_PER_PARTITION = 32
KEY_SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS_TO_SALT = 5

_BYTES_PER_VALUE = 8


def join_lookups(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: str,
    buckets: int | None = None,
) -> DataFrame:
    """Left-join each table in ``lookups``, which maps a join key to a table in which that key is unique.

    Each table is measured first and broadcast only if it fits the session's broadcast threshold. Larger
    tables use a sort-merge join, with hot keys salted across all tasks by hashing ``spread_by``,
    a high-cardinality column. Materialize tables that are costly to recompute.

    For wide rows or a result that is read repeatedly, pass ``buckets``: both sides of a sort-merge join
    are then staged with that many buckets, which replaces the shuffle.
    """
    tasks = (
        partial(_prepare_join, rows, key, table, spread_by, buckets)
        for key, table in lookups.items()
    )
    return reduce(
        lambda df, join: join(df), run_concurrently(rows.sparkSession, *tasks), rows
    )


def _prepare_join(
    rows: DataFrame, key: str, table: DataFrame, spread_by: str, buckets: int | None
) -> Callable[[DataFrame], DataFrame]:
    if size_in_bytes(table) <= _broadcast_threshold(rows.sparkSession):
        return lambda left_df: left_df.join(F.broadcast(table), key, "left")

    num_salts = _salts_per_key(rows, key)
    join_keys = [key, "_salt"]
    replicated_df = stage_bucketed(
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        join_keys,
        buckets,
    )

    def join_salted(left_df: DataFrame) -> DataFrame:
        salted_df = stage_bucketed(
            left_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)),
            join_keys,
            buckets,
        )
        return salted_df.join(replicated_df.hint("merge"), join_keys, "left").drop(
            "_salt"
        )

    return join_salted


def _salts_per_key(rows: DataFrame, key: str) -> Column:
    """Return the number of salts for each key value: 1, except for hot keys detected by sampling.

    Hot keys, including null, share a fixed salt budget in proportion to frequency, which bounds lookup row replication.
    """
    counts_df = (
        rows.select(key)
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(key))
        .count()
    )
    hot_keys_df = (
        counts_df.filter(F.col("count") >= MIN_SAMPLED_ROWS_TO_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_key_counts = dict(hot_keys_df.collect())
    salt_budget = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    total = sum(hot_key_counts.values())
    salt_counts = {
        key_hash: math.ceil(salt_budget * count / total)
        for key_hash, count in hot_key_counts.items()
        if salt_budget * count > total
    }
    if not salt_counts:
        return F.lit(1)
    hash_sql = f"xxhash64(`{key}`)"
    return F.expr(
        f"IF({hash_sql} IN ({', '.join(map(str, salt_counts))}), {map_literal(salt_counts)}[{hash_sql}], 1)"
    )


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the size of a table of scalars and numeric arrays as a fixed size per value plus string lengths."""
    string_sizes = [
        f"octet_length(`{column}`)"
        for column, dtype in table.dtypes
        if dtype == "string"
    ]
    array_sizes = [
        f"{_BYTES_PER_VALUE} * array_size(`{column}`)"
        for column, dtype in table.dtypes
        if "array" in dtype
    ]
    variable_sizes = (f"coalesce({size}, 0)" for size in string_sizes + array_sizes)
    row_size_sql = " + ".join(
        [f"{_BYTES_PER_VALUE * len(table.columns)}L", *variable_sizes]
    )
    return table.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit or "b"))
