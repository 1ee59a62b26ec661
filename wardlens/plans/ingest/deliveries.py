"""Validation and ingestion of incoming CSV files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.ordering import number_rows
from wardlens.operators.shaping import union_labelled
from wardlens.session import run_concurrently
from wardlens.sources import feeds, folders
from wardlens.sources.feeds import Feed
from wardlens.sources.raw import LANDING_LINES
from wardlens.sources.scratch import materialize, stage
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)


def _filter_feed_lines(landing_df: DataFrame, feed: Feed) -> DataFrame:
    return landing_df.filter(F.col("feed") == feed.name).select(
        "line_id", "file_name", "line_text"
    )


def _report_rejected_files(headers_df: DataFrame, feed: Feed) -> None:
    """Write all rejected file names and their missing columns to a table, and log the count and location."""
    table = Table(headers_df.sparkSession, None, f"{feed.name}_refused_files")
    rejected_count = table.replace(
        headers_df.filter("missing_columns != ''").select(
            "file_name", "missing_columns"
        )
    ).count()
    level = logging.WARNING if rejected_count else logging.INFO
    log.log(
        level,
        "%s: %d files refused, listed at %s",
        feed.name,
        rejected_count,
        table.location,
    )


def read_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines once into its raw columns, reporting rejected files and malformed lines."""
    headers_df = feeds.file_headers(lines, feed)
    _report_rejected_files(headers_df, feed)
    accepted_df = feeds.data_lines(lines, headers_df.filter("missing_columns = ''"))
    parsed_df = stage(
        feeds.parse_records(
            accepted_df, feed, [*lines.drop("line_text").columns, "readable"]
        )
    )
    log.info(
        "%s: %d malformed lines left out",
        feed.name,
        parsed_df.filter("NOT readable").count(),
    )
    return parsed_df.filter("readable").drop("readable")


def check_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report missing columns and counts of parseable and malformed lines for each file in a feed."""
    headers_df = feeds.file_headers(lines, feed)
    line_counts_df = (
        feeds.data_lines(lines, headers_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"), F.count_if("readable").alias("rows_read")
        )
    )
    return (
        headers_df.join(line_counts_df, "file_name", "left")
        .fillna(0, ["data_lines", "rows_read"])
        .selectExpr(
            "file_name",
            "missing_columns",
            "missing_columns = '' AS accepted",
            "data_lines",
            "rows_read",
            "IF(missing_columns = '', data_lines - rows_read, NULL) AS malformed_lines",
        )
    )


def _read_landed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_feed(
        _filter_feed_lines(LANDING_LINES.read(spark, data_dir), feed), feed
    )


def read_admissions_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed admissions files, ignoring header order, case and punctuation."""
    return _read_landed(spark, data_dir, feeds.ADMISSIONS_FEED)


def read_er_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ER visit files, mapping their verbose headers to the raw table's column names."""
    return _read_landed(spark, data_dir, feeds.ER_FEED)


def read_wait_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed wait time sheets, skipping the title line and selecting the eight expected columns."""
    return _read_landed(spark, data_dir, feeds.WAIT_SHEET_FEED)


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file before ingestion, so that corrections can be requested from the sender."""
    landing_df = LANDING_LINES.read(spark, data_dir)
    tasks = (
        partial(check_files, _filter_feed_lines(landing_df, feed), feed)
        for feed in feeds.FEEDS.values()
    )
    return union_labelled(
        dict(zip(feeds.FEEDS, run_concurrently(spark, *tasks))), "feed"
    )


def import_files(
    spark: SparkSession, feed_name: str, input_path: str, data_dir: str
) -> DataFrame:
    """Append a batch of CSV files to a feed's raw table in ``data_dir`` and return the full table.

    ``source_row`` numbering continues from earlier batches, ordered by file name and line position.
    """
    feed = feeds.FEEDS[feed_name]
    table, max_source_row = feed.table, 0
    if folders.exists(spark, table.location(data_dir)):
        max_source_row = (
            table.read(spark, data_dir).agg(F.max("source_row")).first()[0] or 0
        )
    lines = materialize(feeds.file_lines(spark, input_path))
    numbered_df = number_rows(
        lines, ["file_name", "block", "line"], "line_id", first=max_source_row + 1
    ).drop("block", "line")
    records_df = read_feed(materialize(numbered_df), feed).withColumnRenamed(
        "line_id", "source_row"
    )
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name not in records_df.columns
    }
    records_df.withColumns(missing_cols).select(*table.columns).write.mode(
        "append"
    ).parquet(table.location(data_dir))
    return table.read(spark, data_dir)
