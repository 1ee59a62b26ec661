"""Read raw tables as streams and process the available data in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources import folders
from wardlens.sources.raw import RawTable
from wardlens.sources.tables import Table

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MIN_BYTES_PER_FILE = 2**19


def read_stream(
    spark: SparkSession,
    table: RawTable,
    data_dir: str,
    out_dir: str,
    num_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a raw table as a stream that processes the backlog in about ``num_batches`` micro-batches.

    A directory is streamed in place, and new files are picked up. A single-file table cannot grow or be
    split across micro-batches, so it is first repartitioned into multiple files under ``out_dir``.
    """
    df = table.read(spark, data_dir)
    path = table.location(data_dir)
    if folders.is_file(spark, path):
        replay_table = Table(spark, out_dir, f"{table.name}_replay", table.schema)
        if not replay_table.exists():
            target_files_per_batch = math.ceil(
                folders.size_in_bytes(spark, path) / num_batches / MIN_BYTES_PER_FILE
            )
            replay_table.replace(
                df.repartition(
                    num_batches
                    * min(target_files_per_batch, spark.sparkContext.defaultParallelism)
                )
            )
        df, (path,) = replay_table.read(), replay_table.current_folders()
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / num_batches), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its ID, checkpointing under ``name`` in ``out_dir``.

    An interrupted micro-batch is replayed with the same rows and batch ID.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", folders.join(out_dir, "stream_progress", name)
    ).start().awaitTermination()
