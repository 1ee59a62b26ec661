"""Builders and readers for the three clean tables, keyed by dataset name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.ingest import admissions, er_visits, wait_times
from wardlens.session import run_concurrently
from wardlens.sources.raw import ADMISSIONS, WAIT_TIMES
from wardlens.sources.scratch import COMPACT_CODEC, stage
from wardlens.sources.tables import Table

TABLE_NAMES = {
    "admissions": admissions.CLEAN_TABLE,
    "er_visits": er_visits.CLEAN_TABLE,
    "wait_times": wait_times.CLEAN_TABLE,
}

CleanTables = dict[str, DataFrame]

_READERS = {
    "admissions": lambda *args: admissions.read_clean_admissions(*args).drop(
        "received_at"
    ),
    "er_visits": er_visits.read_clean_er_visits,
    "wait_times": lambda *args: wait_times.read_clean_wait_times(*args).drop(
        "received_at"
    ),
}
_GENERATED_IDS = {"admissions": "admission_id", "wait_times": "wait_time_id"}


def build_clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """Build the clean tables directly from the raw tables, without generated IDs."""
    return dict(
        zip(
            _READERS,
            run_concurrently(
                spark,
                *(partial(reader, spark, data_dir) for reader in _READERS.values()),
            ),
        )
    )


def keyed_clean_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Return a dataset's clean rows, using ``source_row`` in place of its generated ID.

    The ID is the rank of ``source_row``, so it is a valid key if and only if ``source_row`` is. Checks can
    therefore skip ID generation.
    """
    df = _READERS[dataset](spark, data_dir)
    return (
        df.withColumn(_GENERATED_IDS[dataset], F.col("source_row"))
        if dataset in _GENERATED_IDS
        else df
    )


def stage_clean_tables(
    spark: SparkSession, data_dir: str, **columns: Sequence[str]
) -> CleanTables:
    """Clean and stage the given columns of each named dataset, so repeated reads avoid recomputation."""

    def stage_dataset(dataset: str) -> DataFrame:
        return stage(
            _READERS[dataset](spark, data_dir).select(*columns[dataset]), COMPACT_CODEC
        )

    return dict(
        zip(
            columns,
            run_concurrently(
                spark, *(partial(stage_dataset, dataset) for dataset in columns)
            ),
        )
    )


def build_clean_tables_with_ids(spark: SparkSession, data_dir: str) -> CleanTables:
    """Build the clean tables with generated IDs directly from the raw tables, matching the ingest jobs' output."""
    clean_dfs = run_concurrently(
        spark,
        lambda: admissions.build_admissions_table(ADMISSIONS.read(spark, data_dir)),
        lambda: er_visits.read_clean_er_visits(spark, data_dir),
        lambda: wait_times.build_wait_times_table(WAIT_TIMES.read(spark, data_dir)),
    )
    return dict(zip(TABLE_NAMES, clean_dfs))


def read_clean_tables(spark: SparkSession, tables_dir: str) -> CleanTables:
    """Read the clean tables that the ingest jobs wrote to ``tables_dir``."""
    return {
        dataset: Table(spark, tables_dir, name).read()
        for dataset, name in TABLE_NAMES.items()
    }
