"""Cleaning and ingestion of published procedure wait times."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import percent
from wardlens.functions.parsing import parse_figure, parse_year
from wardlens.functions.text import canonical_label, normalize_text
from wardlens.operators.ordering import number_rows
from wardlens.operators.shaping import with_columns_no_inline
from wardlens.sources.raw import WAIT_TIMES
from wardlens.sources.scratch import choose_num_buckets
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)

CLEAN_TABLE = "wait_times_clean"

# Procedure names containing acronyms that title-casing would corrupt.
ACRONYMS = ("CABG", "CT Scan", "MRI Scan")


def _with_parsed_year(raw_df: DataFrame) -> DataFrame:
    return with_columns_no_inline(
        raw_df.drop("extra_1", "extra_2"), data_year=parse_year("data_year")
    )


def _normalize_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "reporting_level": normalize_text(
                "reporting_level", domain.REPORTING_LEVELS
            ),
            "province": normalize_text("province"),
            "region": F.coalesce(normalize_text("region"), F.lit("Provincial")),
            "indicator": normalize_text(
                "indicator", domain.JOINT_REPLACEMENTS + ACRONYMS
            ),
            "metric": canonical_label("metric", domain.METRICS),
            "unit_of_measurement": canonical_label(
                "unit_of_measurement", domain.UNITS, {"%": "Percent"}
            ),
            "indicator_result": parse_figure("indicator_result"),
        }
    )


def clean_wait_times(raw_df: DataFrame) -> DataFrame:
    """Keep calendar-year records, normalize labels and set suppressed results to null.

    Fiscal years and quarters are dropped because they overlap calendar years. Note rows and blank rows are also dropped.
    """
    return _normalize_columns(
        _with_parsed_year(raw_df).filter(F.isnotnull("data_year"))
    )


def read_clean_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean wait times, omitting ``wait_time_id`` to avoid a shuffle. ``source_row`` gives the same order."""
    return clean_wait_times(WAIT_TIMES.read(spark, data_dir))


def build_wait_times_table(
    raw_df: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Build the clean wait times table, assigning a sequential ``wait_time_id`` in source order."""
    valid_df = (
        _with_parsed_year(raw_df).filter(F.isnotnull("data_year")).drop("received_at")
    )
    return _normalize_columns(
        number_rows(
            valid_df, ["source_row"], "wait_time_id", guide=raw_df, buckets=num_buckets
        )
    )


def ingest_wait_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean raw procedure wait times, assign IDs, overwrite the clean table and return the stored rows."""
    raw_df = WAIT_TIMES.read(spark, data_dir)
    table = Table(spark, out_dir, CLEAN_TABLE)
    stored_df = table.replace(
        build_wait_times_table(raw_df, choose_num_buckets(raw_df))
    )
    rows_out, non_null_count = stored_df.agg(
        F.count("*"), F.count("indicator_result")
    ).first()
    log.info(
        "Procedure waits: %d kept, %d dropped, %d without a result; stored at %s",
        rows_out,
        raw_df.count() - rows_out,
        rows_out - non_null_count,
        table.location,
    )
    return stored_df


def wait_times_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row ingest report with row counts, year range, coverage and suppressed result counts."""
    is_valid = F.isnotnull("data_year")
    suppressed_count = F.count_if(is_valid & F.isnull("indicator_result"))
    return _normalize_columns(_with_parsed_year(WAIT_TIMES.read(spark, data_dir))).agg(
        F.count("*").alias("rows_in"),
        F.count_if(~is_valid).alias("rows_dropped"),
        F.count_if(is_valid).alias("rows_out"),
        F.min("data_year").alias("first_year"),
        F.max("data_year").alias("last_year"),
        F.count_distinct(F.when(is_valid, F.col("province"))).alias("provinces"),
        F.count_distinct(F.when(is_valid, F.col("indicator"))).alias("indicators"),
        suppressed_count.alias("null_results"),
        percent(suppressed_count, F.count_if(is_valid)).alias("pct_null_results"),
    )
