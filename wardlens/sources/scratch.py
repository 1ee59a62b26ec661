"""Scratch storage for checkpoints and staged data that is shared by all executors and survives executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import JobError
from wardlens.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

COMPACT_CODEC = "zstd"
ROWS_PER_BUCKET = 1_000_000
# Each task writes one file per bucket, so above this limit a regular shuffle is cheaper.
MAX_BUCKETS = 512

_setup_lock = threading.Lock()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is kept for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="wardlens-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise JobError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            context.setCheckpointDir(configured_dir or _local_temp_dir().name)
    return configured_dir or context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the scratch directory."""
    return (
        str(out_dir)
        if out_dir
        else folders.join(shared_folder(spark), f"run-{uuid.uuid4().hex}")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use for narrow or aggregated results that are read multiple times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage ``df`` as Parquet in the scratch directory. Use for reused wide tables that benefit from column pruning."""
    staging_dir = output_folder(df.sparkSession, None)
    df.write.parquet(staging_dir, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def choose_num_buckets(df: DataFrame) -> int:
    """Return the bucket count to use with :func:`stage_bucketed`. ``df`` should be cheap to count."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_BUCKET),
    )


def stage_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None
) -> DataFrame:
    """Stage ``df`` as Parquet bucketed by ``keys`` so that joins and windows on those keys avoid a shuffle.

    A wide table is much smaller in columnar format than as shuffle data, and the files can be read repeatedly.
    Returns ``df`` unchanged if ``num_buckets`` is None or exceeds ``MAX_BUCKETS``.
    """
    if num_buckets is None or num_buckets > MAX_BUCKETS:
        return df
    spark = df.sparkSession
    table_name = f"wardlens_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=output_folder(spark, None),
        compression=COMPACT_CODEC,
    )
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table leaves its files in place, and the DataFrame retains the bucketing metadata.
        spark.sql(f"DROP TABLE {table_name}")
