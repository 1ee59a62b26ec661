"""Resharding that minimizes data movement and rewrites only the files that lose rows.

A shard is a list of Parquet files. A minimum-cost flow from the old shard sizes to the new
capacities determines how many bytes to transfer between shards. Files that fit within a shard's
retained bytes stay in place. The rest are split into row blocks, the blocks are assigned to the
planned routes, and each task writes its rows directly to their target shards. No rows are shuffled,
and only file and block sizes are collected to the driver.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.errors import JobError
from wardlens.llm.flow import Arc, min_cost_flow
from wardlens.llm.identity import unique_column_name
from wardlens.llm.words import utf8
from wardlens.operators.shaping import literal_rows
from wardlens.sources import folders
from wardlens.sources.scratch import output_folder

ROW_OVERHEAD = 8
MOVE_COST = 100
BLOCKS_PER_SHARD = 256
# Maximum number of files per scan, which bounds the file list broadcast to its tasks.
FILES_PER_SCAN = 10_000


class ShardFile(NamedTuple):
    """A file in a shard, with its row count and total row size."""

    shard: int
    uri: str
    rows: int
    size: int


def row_size() -> Column:
    """Return the row size: the UTF-8 byte length of ``text`` (0 if null) plus a fixed overhead."""
    return F.length(utf8()).cast("long") + ROW_OVERHEAD


def _row_location(files: DataFrame) -> Column:
    """Return the metadata column containing each row's file path and row index."""
    return files.metadataColumn("_metadata")


def _collect_file_stats(files: DataFrame) -> list[tuple[str, int, int]]:
    stats_df = files.groupBy(_row_location(files)["file_path"]).agg(
        F.count("*"), F.sum(row_size())
    )
    return sorted(map(tuple, stats_df.collect()))


def _uri_to_reader_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark readers expand globs but do not percent-decode."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def _is_plain_parquet_table(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a direct scan of one Parquet file or directory without partition columns."""
    if rows._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return False
    uris = rows.inputFiles()
    return bool(uris) and all(
        uri.endswith(".parquet") and "=" not in uri.split("/")[-2] for uri in uris
    )


@dataclass(frozen=True)
class ShardSet:
    """A sharded table. Rows in a shard are ordered by their file's position in ``files``, then by row index."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def adopt(
        cls, rows: DataFrame, num_shards: int, output_dir: str | None = None
    ) -> ShardSet:
        """Assign a plain Parquet table's files to shards round-robin, in place. Other inputs are written first."""
        spark = rows.sparkSession
        if not _is_plain_parquet_table(rows):
            rows.write.parquet(
                folder := folders.join(output_folder(spark, output_dir), "adopted")
            )
            rows = spark.read.schema(rows.schema).parquet(folder)
        files = [
            ShardFile(i % num_shards, *stats)
            for i, stats in enumerate(_collect_file_stats(rows))
        ]
        return cls(spark, rows.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardSet:
        """Load the shard set that ``reshard`` saved to ``folder``."""
        manifest_rows = spark.read.parquet(folders.join(folder, "manifest")).collect()
        files = [ShardFile(*fields) for _, *fields in sorted(manifest_rows)]
        return cls(
            spark, spark.read.parquet(folders.join(folder, "schema")).schema, files
        )

    def save(self, folder: str) -> None:
        """Write the schema and manifest. The manifest is written last because it commits the shard set."""
        self.scan([]).write.parquet(folders.join(folder, "schema"))
        entries = ({"place": i} | file._asdict() for i, file in enumerate(self.files))
        manifest_df = literal_rows(
            self.spark,
            entries,
            "place int, shard int, uri string, rows long, size long",
        )
        manifest_df.write.parquet(folders.join(folder, "manifest"))

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def scan(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read the given files into a DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            *(_uri_to_reader_path(file.uri) for file in files)
        )

    def scan_with(
        self, values: Mapping[ShardFile, list[int]]
    ) -> tuple[DataFrame, Column, Column, Column]:
        """Read the given files and return the DataFrame with its file URI, per-file values and row index columns."""
        empty_df = self.scan([])
        uri_col, values_col, index_col = (
            unique_column_name(empty_df, name)
            for name in ("file_uri", "file_values", "file_position")
        )

        def scan_batch(files: Sequence[ShardFile]) -> DataFrame:
            entries = ({uri_col: file.uri, values_col: values[file]} for file in files)
            lookup_df = literal_rows(
                self.spark, entries, f"{uri_col} string, {values_col} array<long>"
            )
            df = self.scan(files)
            indexed_df = df.withColumns(
                {
                    uri_col: _row_location(df)["file_path"],
                    index_col: _row_location(df)["row_index"],
                }
            )
            return indexed_df.join(F.broadcast(lookup_df), uri_col, "left")

        scans = map(scan_batch, list(batched(values, FILES_PER_SCAN)) or [()])
        return (
            reduce(DataFrame.union, scans),
            F.col(uri_col),
            F.col(values_col),
            F.col(index_col),
        )

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot``, the contiguous row index within the shard."""
        row_counts: Counter[int] = Counter()
        shard_offsets = {}
        for file in self.files:
            shard_offsets[file] = [file.shard, row_counts[file.shard]]
            row_counts[file.shard] += file.rows
        df, _, shard_offset, row_index = self.scan_with(shard_offsets)
        data_cols = (
            df[f"`{name}`"]
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        )
        return df.select(
            *data_cols,
            shard_offset[0].cast("int").alias("shard"),
            (shard_offset[1] + row_index).alias("slot"),
        )


def even_capacities(total: int, num_shards: int) -> list[int]:
    """Return capacities that differ by at most one and sum to ``total``, so every shard is filled."""
    return [(total + shard) // num_shards for shard in reversed(range(num_shards))]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    route_costs: Mapping[tuple[int, int], int] | None = None,
) -> dict[int, Counter[int]]:
    """Compute the bytes to transfer from each source shard to each target shard at minimum total cost.

    Keeping data in place is free, and moving it costs MOVE_COST per byte. ``route_costs`` sets lower
    costs for specific (source, target) pairs, such as shards on the same device. All other transfers
    pass through one transit node, so the network is linear rather than quadratic in the shard count.
    """
    total = sum(sizes.values())
    if sum(capacities) < total or min(capacities, default=0) < 0:
        raise JobError(
            f"The capacities must not be negative and must hold all {total} bytes."
        )
    direct_costs = dict(route_costs or {}) | {(shard, shard): 0 for shard in sizes}
    direct_arcs = [
        Arc(("old", source), ("new", target), total, cost)
        for (source, target), cost in direct_costs.items()
    ]
    to_transit = [
        Arc(("old", source), "transit", total, MOVE_COST) for source in sorted(sizes)
    ]
    from_transit = [
        Arc("transit", ("new", target), total, 0) for target in range(len(capacities))
    ]
    supply_arcs = [
        Arc("source", ("old", source), size, 0)
        for source, size in sorted(sizes.items())
    ]
    demand_arcs = [
        Arc(("new", target), "sink", capacity, 0)
        for target, capacity in enumerate(capacities)
    ]
    arcs = [*direct_arcs, *to_transit, *from_transit, *supply_arcs, *demand_arcs]
    flow = dict(zip(arcs, min_cost_flow(arcs, "source", "sink")))

    transfers: dict[int, Counter[int]] = {source: Counter() for source in sizes}
    for arc in filter(flow.get, direct_arcs):
        transfers[arc.tail[1]][arc.head[1]] += flow[arc]
    for arc in to_transit:
        while flow[arc]:
            while not flow[from_transit[-1]]:
                from_transit.pop()
            amount = min(flow[arc], flow[from_transit[-1]])
            transfers[arc.tail[1]][from_transit[-1].head[1]] += amount
            flow[arc] -= amount
            flow[from_transit[-1]] -= amount
    return transfers


def _assign_blocks_to_shards(
    shard_set: ShardSet,
    files_to_rewrite: Sequence[ShardFile],
    remaining_bytes: Mapping[int, Counter[int]],
    block_size: int,
) -> dict[ShardFile, list[int]]:
    """Assign each file's blocks to target shards, largest first, using the route with the most remaining bytes."""
    block_counts = {
        file.uri: min(file.rows, -(-file.size // block_size))
        for file in files_to_rewrite
    }
    df, file_uri, count, row_index = shard_set.scan_with(
        {file: [block_counts[file.uri]] for file in files_to_rewrite}
    )
    blocks = df.groupBy(file_uri, row_index % count[0]).agg(F.sum(row_size())).collect()

    shard_by_uri = {file.uri: file.shard for file in files_to_rewrite}
    route_heaps = {
        shard: sorted((-remaining, target) for target, remaining in quotas.items())
        for shard, quotas in remaining_bytes.items()
    }
    destinations = {uri: [0] * count for uri, count in block_counts.items()}
    for uri, block, size in sorted(blocks, key=lambda row: (-row[2], row)):
        neg_remaining, target = route_heaps[shard_by_uri[uri]][0]
        heapq.heapreplace(
            route_heaps[shard_by_uri[uri]], (neg_remaining + size, target)
        )
        destinations[uri][block] = target
    return {file: destinations[file.uri] for file in files_to_rewrite}


def _rewrite_shard_files(
    shard_set: ShardSet, destinations: Mapping[ShardFile, list[int]], folder: str
) -> list[ShardFile]:
    df, uri, block_targets, row_index = shard_set.scan_with(destinations)
    shard_col = unique_column_name(df, "shard")
    routed_df = df.withColumn(
        shard_col, block_targets[(row_index % F.size(block_targets)).cast("int")]
    )
    sorted_df = routed_df.sortWithinPartitions(shard_col, uri, row_index)
    sorted_df.select(
        *(f"`{name}`" for name in shard_set.schema.names), shard_col
    ).write.partitionBy(shard_col).parquet(folder)
    file_stats = _collect_file_stats(shard_set.spark.read.parquet(folder))
    return [
        ShardFile(int(uri.split("/")[-2].rpartition("=")[2]), uri, num_rows, size)
        for uri, num_rows, size in file_stats
    ]


def reshard(
    shard_set: ShardSet,
    capacities: Sequence[int],
    output_dir: str | None = None,
    route_costs: Mapping[tuple[int, int], int] | None = None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> ShardSet:
    """Redistribute rows to match new capacities, within one block per route. Existing files are left intact.

    New files and the manifest are written to ``output_dir``, which must not already contain a shard
    set. A block is every n-th row of a file, so duplicates and null IDs need no special handling. A
    null text counts only as row overhead. A text larger than a shard's capacity is not split and
    overfills the shard. All columns are preserved, and empty input produces an empty shard set.
    """
    remaining_bytes = plan_transfers(shard_set.sizes(), capacities, route_costs)
    retained_files = set()
    for file in sorted(shard_set.files, key=lambda file: -file.size):
        if file.size <= remaining_bytes[file.shard][file.shard]:
            remaining_bytes[file.shard][file.shard] -= file.size
            retained_files.add(file)
    files = [file for file in shard_set.files if file in retained_files]
    folder = output_folder(shard_set.spark, output_dir)
    if files_to_rewrite := [
        file for file in shard_set.files if file not in retained_files
    ]:
        block_size = max(
            shard_set.sizes().total() // (len(capacities) * blocks_per_shard), 1
        )
        destinations = _assign_blocks_to_shards(
            shard_set, files_to_rewrite, remaining_bytes, block_size
        )
        files += _rewrite_shard_files(
            shard_set, destinations, folders.join(folder, "data")
        )
    resharded = replace(shard_set, files=files)
    resharded.save(folder)
    return resharded


def balance_shards(
    rows: DataFrame, num_shards: int, output_dir: str | None = None
) -> ShardSet:
    """Split a table into shards of approximately equal size."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    shard_set = ShardSet.adopt(rows, num_shards, output_dir)
    return reshard(
        shard_set, even_capacities(shard_set.sizes().total(), num_shards), output_dir
    )
