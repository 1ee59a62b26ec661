"""Incremental loads that append or upsert without rewriting existing data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.checks import passes_checks
from wardlens.operators.dedupe import deduplicate_by_key, latest_first
from wardlens.operators.ordering import number_rows
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.plans.warehouse.dimensions import patients
from wardlens.plans.warehouse.facts import (
    WAIT_GRAIN,
    fact_row_checks,
    reporting_level_priority,
)
from wardlens.plans.warehouse.schema import FACT_WAIT_TIMES
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table, UpsertTable

_WAIT_TIME_COLUMNS = (
    "reporting_level",
    "unit_of_measurement",
    "indicator_result",
    "source_row",
    "received_at",
)


def append_new_patients(table: Table, admissions: DataFrame, load_number: int) -> None:
    """Append new patients with the next available surrogate keys. Existing rows are not rewritten."""
    new_patients_df = patients(admissions)
    max_patient_id = 0
    if table.exists():
        existing_df = table.read()
        new_patients_df = new_patients_df.join(existing_df, "patient_name", "left_anti")
        max_patient_id = existing_df.agg(F.max("patient_id")).first()[0] or 0
    numbered_df = number_rows(
        materialize(new_patients_df),
        ["patient_name"],
        "patient_id",
        first=max_patient_id + 1,
    )
    table.append(numbered_df.withColumn("load_number", F.lit(load_number)))


def _deduplicate_wait_times(figures: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        figures,
        WAIT_GRAIN,
        [reporting_level_priority(), latest_first("received_at"), "source_row"],
    )


def open_wait_times_table(spark: SparkSession, out_dir: str | None) -> UpsertTable:
    """Open the wait times table, which keeps one row per key by reporting level priority, then latest release."""
    return UpsertTable(
        Table(spark, out_dir, "wait_times_current"), _deduplicate_wait_times
    )


def upsert_release(table: UpsertTable, wait_times: DataFrame) -> None:
    """Upsert a release's valid rows into the table. Only the incoming rows are shuffled and written."""
    figures = wait_times.filter(passes_checks(fact_row_checks(FACT_WAIT_TIMES))).select(
        *WAIT_GRAIN, *_WAIT_TIME_COLUMNS
    )
    table.upsert(_deduplicate_wait_times(figures))


def _split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("received_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def merge_dim_patient(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load the patients received before the cutoff, then merge in the rest, preserving existing surrogate keys."""
    table = Table(spark, out_dir, "dim_patient_merged")
    for load_number, batch_df in enumerate(
        _split_at_cutoff(read_clean_admissions(spark, data_dir), cutoff), 1
    ):
        append_new_patients(table, batch_df, load_number)
    return table.read()


def merge_wait_time_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2021, 1, 1),
) -> DataFrame:
    """Load the releases received before the cutoff, then upsert new and restated rows from later releases."""
    table = open_wait_times_table(spark, out_dir)
    for batch_df in _split_at_cutoff(read_clean_wait_times(spark, data_dir), cutoff):
        upsert_release(table, batch_df)
    return table.read()
