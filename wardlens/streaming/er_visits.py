"""Streaming ER jobs: visit upserts and daily wait time metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.dedupe import deduplicate_by_key
from wardlens.plans.ingest.er_visits import clean_er_visits
from wardlens.sources.raw import ER_VISITS
from wardlens.sources.scratch import output_folder
from wardlens.sources.tables import Table, UpsertTable
from wardlens.streaming.batches import process_available_batches, read_stream

_REPORT_COLUMNS = (
    "source_row",
    "received_at",
    "hospital_name",
    "visit_datetime",
    "urgency_level",
    "total_wait_time_min",
    "wait_time_category",
    "benchmark_met",
    "patient_outcome",
)
_DAILY_GROUP_KEYS = ("visit_date", "region", "urgency_level")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    latest_report = F.max_by(
        F.struct(*_REPORT_COLUMNS), F.struct("received_at", "source_row")
    )
    visits_df = reports.groupBy("visit_id").agg(
        latest_report.alias("newest"), F.sum("reports").alias("reports")
    )
    return visits_df.select("visit_id", "newest.*", "reports")


def upsert_visits(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the most recently received report for each visit, along with the visit's report count."""
    visits_table = UpsertTable(
        Table(raw_df.sparkSession, out_dir, "er_visits_current"), _get_latest_reports
    )
    reports_df = (
        clean_er_visits(raw_df)
        .filter(all_not_null_sql("visit_id"))
        .selectExpr("visit_id", *_REPORT_COLUMNS, "1L AS reports")
    )
    process_available_batches(
        reports_df,
        lambda batch_df, batch_id: visits_table.upsert(
            _get_latest_reports(batch_df), batch_id
        ),
        out_dir,
        "er_visits_current",
    )
    return visits_table.read()


def _get_latest_daily_metrics(days: DataFrame) -> DataFrame:
    """Return the latest metrics per daily group. Counts only increase, so the latest row has the most visits."""
    return deduplicate_by_key(days, _DAILY_GROUP_KEYS, [-F.col("visits")])


def track_daily_waits(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Incrementally aggregate wait times and benchmark compliance by visit date, region and urgency.

    The streaming state holds one row per group.
    """
    metrics_table = UpsertTable(
        Table(raw_df.sparkSession, out_dir, "er_daily_waits"), _get_latest_daily_metrics
    )
    metrics_df = (
        clean_er_visits(raw_df)
        .filter(all_not_null_sql("region", "urgency_level"))
        .groupBy(*_DAILY_GROUP_KEYS)
        .agg(
            F.count("*").alias("visits"),
            F.avg("total_wait_time_min").alias("avg_total_wait_min"),
            F.max("total_wait_time_min").alias("max_wait_min"),
            percent(F.count_if("benchmark_met"), F.count("*")).alias(
                "pct_benchmark_met"
            ),
        )
    )
    process_available_batches(
        metrics_df, metrics_table.upsert, out_dir, "er_daily_waits", mode="update"
    )
    return metrics_table.read()


def stream_er_visit_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new ER reports, including duplicates and corrections, and return the current state of each visit."""
    out_dir = output_folder(spark, out_dir)
    return upsert_visits(read_stream(spark, ER_VISITS, data_dir, out_dir), out_dir)


def stream_er_daily_waits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process new ER reports and return daily wait time metrics, updated for late-arriving reports."""
    out_dir = output_folder(spark, out_dir)
    return track_daily_waits(read_stream(spark, ER_VISITS, data_dir, out_dir), out_dir)
