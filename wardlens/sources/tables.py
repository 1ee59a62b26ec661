"""Versioned Parquet tables with atomic commits.

Each write goes to a new version directory and becomes visible only once its commit marker exists. A
failed write leaves the previous version intact, a job may read the table it is overwriting, and
nothing is ever deleted. Cleanup of superseded versions is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.errors import MissingInputError
from wardlens.sources import folders
from wardlens.sources.scratch import COMPACT_CODEC, output_folder

_COMMIT_MARKER = "_FINISHED"
_VERSION_PATTERN = re.compile(r"\d{8}-.+")
_WHOLE, _ADDED = "whole", "added"


class VersionedFolder:
    """Numbered version directories under a base path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _names(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, folders.list_dir(self.spark, self.location)
            )
        )

    def finished(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for name in reversed(self._names()):
            if folders.exists(
                self.spark, folders.join(self.location, name, _COMMIT_MARKER)
            ):
                yield folders.join(self.location, name)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version_dir in self.finished():
            return version_dir
        raise MissingInputError(f"Nothing finished is stored at {self.location}.")

    @contextmanager
    def new(self, label: str = _WHOLE) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block succeeds."""
        version = 1 + max((int(name[:8]) for name in self._names()), default=0)
        version_dir = folders.join(self.location, f"{version:08d}-{label}")
        yield version_dir
        folders.create_file(self.spark, folders.join(version_dir, _COMMIT_MARKER))


class Partitioning(NamedTuple):
    """A Hive-style partition spec: column name, integer SQL expression and sort order within partitions."""

    name: str
    value: str
    sort_by: tuple[str, ...] = ()


class Table:
    """A versioned table consisting of its latest full snapshot plus subsequent appends."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None,
        name: str,
        schema: StructType | str | None = None,
        partitioning: Partitioning | None = None,
    ):
        """Reference the table ``name`` under ``base_dir``, which defaults to a unique scratch path."""
        self.spark = spark
        self.location = folders.join(output_folder(spark, base_dir), name)
        self.schema = schema
        self.partitioning = partitioning
        self._versions = VersionedFolder(spark, self.location)

    def current_folders(self) -> list[str]:
        """Return the version directories that make up the current table, oldest first."""
        version_dirs = []
        for version_dir in self._versions.finished():
            version_dirs.insert(0, version_dir)
            if version_dir.endswith(_WHOLE):
                break
        return version_dirs

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._versions.finished())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``. Fails if no version has been committed."""
        paths = self.current_folders()
        if not paths:
            raise MissingInputError(f"No finished table is stored at {self.location}.")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        if partitions is not None:
            partition_names = {
                f"{self.partitioning.name}={value}" for value in partitions
            }
            matches = (
                (path, partition_names.intersection(folders.list_dir(self.spark, path)))
                for path in paths
            )
            paths = [
                folders.join(path, name)
                for path, names in matches
                for name in sorted(names)
            ]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and read it back to confirm the write.

        ``batch_id`` identifies the last micro-batch included in ``df``.
        """
        self._write(df, _WHOLE, batch_id)
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``. Idempotent per ``batch_id``, so a micro-batch replayed after a restart is written once."""
        if batch_id is None or batch_id > self._last_batch():
            self._write(df, _ADDED, batch_id)
        else:
            # Spark commits streaming state only when a batch is evaluated, so a replayed batch must still run.
            df.write.format("noop").mode("append").save()

    def _last_batch(self) -> int:
        matches = (
            re.search(r"-batch(\d+)-\w+$", version_dir)
            for version_dir in self._versions.finished()
        )
        return next((int(match[1]) for match in matches if match), -1)

    def _write(self, df: DataFrame, write_type: str, batch_id: int | None) -> None:
        with self._versions.new(
            write_type if batch_id is None else f"batch{batch_id}-{write_type}"
        ) as version_dir:
            if self.partitioning:
                partition_column, partition_expr, sort_by = self.partitioning
                sorted_df = df.selectExpr(
                    "*", f"{partition_expr} AS {partition_column}"
                ).sortWithinPartitions(partition_column, *sort_by)
                sorted_df.write.partitionBy(partition_column).parquet(
                    version_dir, compression=COMPACT_CODEC
                )
            else:
                df.write.parquet(version_dir)
        self.schema = df.schema


class UpsertTable:
    """A merge-on-read table with one row per key, designed for frequent upserts.

    ``combine`` merges any mix of existing and new rows into one per key. An upsert appends only the
    incoming rows, and the table is compacted once the deltas reach the size of the base, so the
    amortized cost per batch scales with the batch size rather than the table size.
    """

    MIN_CHANGES_TO_FOLD = 8

    def __init__(self, table: Table, combine: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.combine = combine

    def read(self) -> DataFrame:
        """Return the current merged row for each key."""
        return self.combine(self.table.read())

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones. Idempotent per ``batch_id``."""
        self.table.append(df, batch_id)
        version_dirs = self.table.current_folders()
        if len(version_dirs) > self.MIN_CHANGES_TO_FOLD:
            base_size, *delta_sizes = (
                folders.size_in_bytes(self.table.spark, path) for path in version_dirs
            )
            if sum(delta_sizes) >= base_size:
                self.table.replace(self.read(), batch_id)
