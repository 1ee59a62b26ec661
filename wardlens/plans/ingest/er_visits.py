"""Cleaning and ingestion of ER visits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import percent
from wardlens.functions.clinical import meets_triage_benchmark, wait_category
from wardlens.functions.parsing import parse_local_time
from wardlens.functions.text import normalize_text
from wardlens.operators.shaping import with_columns_no_inline
from wardlens.sources.raw import ER_VISITS
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)

CLEAN_TABLE = "er_visits_clean"

# Maps each wait time column to the name of its negative-value flag and audit count.
WAIT_COLUMNS = {
    "time_to_registration_min": "negative_registration",
    "time_to_triage_min": "negative_triage",
    "time_to_doctor_min": "negative_doctor",
    "total_wait_time_min": "negative_total",
}

_KNOWN_LABELS = {
    "region": domain.VISIT_REGIONS,
    "day_of_week": domain.WEEKDAYS,
    "season": domain.SEASONS,
    "time_of_day": domain.TIMES_OF_DAY,
    "urgency_level": domain.URGENCY_LEVELS,
    "patient_outcome": domain.OUTCOMES,
}


def _parse(raw_df: DataFrame) -> DataFrame:
    """Parse and enrich every raw row, flagging negative wait times and replacing them with null."""
    typed_df = with_columns_no_inline(
        raw_df, visit_datetime=parse_local_time("visit_datetime")
    ).withColumns(
        {
            **{
                column: normalize_text(column, known_labels)
                for column, known_labels in _KNOWN_LABELS.items()
            },
            **{
                wait_col: F.expr(f"IF({wait_col} >= 0, {wait_col}, NULL)")
                for wait_col in WAIT_COLUMNS
            },
            **{
                flag_col: F.expr(f"{wait_col} < 0")
                for wait_col, flag_col in WAIT_COLUMNS.items()
            },
        }
    )
    return typed_df.withColumns(
        {
            "visit_date": F.to_date("visit_datetime"),
            "visit_year": F.year("visit_datetime"),
            "visit_month": F.month("visit_datetime"),
            "visit_hour": F.hour("visit_datetime"),
            "wait_time_category": wait_category("total_wait_time_min"),
            "benchmark_met": meets_triage_benchmark(
                "urgency_level", "time_to_doctor_min"
            ),
        }
    )


def _has_visit_datetime() -> Column:
    return F.isnotnull("visit_datetime")


def _drop_undated_visits(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(_has_visit_datetime()).drop(*WAIT_COLUMNS.values())


def _audit_counts() -> list[Column]:
    is_valid = _has_visit_datetime()
    return [
        F.count("*").alias("rows_in"),
        F.count_if(~is_valid).alias("rows_dropped"),
        F.count_if(is_valid).alias("rows_out"),
        *(
            F.count_if(is_valid & F.col(flag_col)).alias(flag_col)
            for flag_col in WAIT_COLUMNS.values()
        ),
    ]


def clean_er_visits(raw_df: DataFrame) -> DataFrame:
    """Keep visits with a valid timestamp; add calendar fields, wait category and a triage benchmark flag.

    Negative wait times become null. Stateless, so streaming-safe.
    """
    return _drop_undated_visits(_parse(raw_df))


def read_clean_er_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean raw ER visits, returning them with the clean table's schema."""
    return clean_er_visits(ER_VISITS.read(spark, data_dir)).drop("received_at")


def ingest_er_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean raw ER visits, overwrite the clean table and return the stored rows."""
    observation = Observation()
    parsed_df = _parse(ER_VISITS.read(spark, data_dir).drop("received_at")).observe(
        observation, *_audit_counts()
    )
    table = Table(spark, out_dir, CLEAN_TABLE)
    stored_df = table.replace(_drop_undated_visits(parsed_df))
    log.info("Emergency visits: %s; stored at %s", observation.get, table.location)
    return stored_df


def er_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row ingest report with row counts, negative wait counts, averages and benchmark compliance."""
    is_valid = _has_visit_datetime()
    benchmark_met_count = F.count_if(is_valid & F.col("benchmark_met"))
    return _parse(ER_VISITS.read(spark, data_dir)).agg(
        *_audit_counts(),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.avg(F.when(is_valid, F.col("total_wait_time_min"))).alias(
            "avg_total_wait_min"
        ),
        F.avg(F.when(is_valid, F.col("time_to_doctor_min"))).alias(
            "avg_time_to_doctor_min"
        ),
        benchmark_met_count.alias("benchmark_met_visits"),
        percent(benchmark_met_count, F.count_if(is_valid)).alias("pct_benchmark_met"),
    )
