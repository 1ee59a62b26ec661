"""Parse CSV feeds, resolving column positions from each file's header.

The input is one row per line (``feed, file_name, line_id, line_text``). Only the headers are
grouped by file; records are parsed in parallel across partitions, so one large file scales as well
as many small ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.errors import MissingInputError
from wardlens.functions.csv_lines import field_value, split_record
from wardlens.functions.parsing import parse_double_field, parse_int_field
from wardlens.functions.text import snake_case
from wardlens.operators.lookup import join_lookups
from wardlens.operators.shaping import with_columns_no_inline
from wardlens.sources import folders, raw
from wardlens.sources.scratch import materialize

_PARSERS = {
    "int": parse_int_field,
    "double": parse_double_field,
    "string": lambda text: text,
}


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its target raw table and the source header of each required column."""

    name: str
    table: raw.RawTable
    headers: dict[str, str]
    title_lines: int = 0
    any_spelling: bool = False


ADMISSIONS_FEED = Feed(
    "admissions",
    raw.ADMISSIONS,
    {column: column for column in raw.ADMISSIONS.source_columns},
    any_spelling=True,
)

ER_FEED = Feed(
    "er_visits",
    raw.ER_VISITS,
    # Header names as exported by the ER source system.
    {
        "visit_id": "Visit ID",
        "patient_id": "Patient ID",
        "hospital_id": "Hospital ID",
        "hospital_name": "Hospital Name",
        "region": "Region",
        "visit_datetime": "Visit Date",
        "day_of_week": "Day of Week",
        "season": "Season",
        "time_of_day": "Time of Day",
        "urgency_level": "Urgency Level",
        "nurse_patient_ratio": "Nurse-to-Patient Ratio",
        "specialist_count": "Specialist Availability",
        "facility_beds": "Facility Size (Beds)",
        "time_to_registration_min": "Time to Registration (min)",
        "time_to_triage_min": "Time to Triage (min)",
        "time_to_doctor_min": "Time to Medical Professional (min)",
        "total_wait_time_min": "Total Wait Time (min)",
        "patient_outcome": "Patient Outcome",
        "patient_satisfaction": "Patient Satisfaction",
    },
)

WAIT_SHEET_FEED = Feed(
    "wait_times",
    raw.WAIT_TIMES,
    # Header names in the published spreadsheet, where the header row follows a title row.
    {
        "reporting_level": "Reporting level",
        "province": "Province",
        "region": "Region",
        "indicator": "Indicator",
        "metric": "Metric",
        "data_year": "Data year",
        "unit_of_measurement": "Unit of measurement",
        "indicator_result": "Indicator result",
    },
    title_lines=1,
)

FEEDS = {feed.name: feed for feed in (ADMISSIONS_FEED, ER_FEED, WAIT_SHEET_FEED)}


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, with ``file_name, block, line`` as the sort key.

    Large files are split into blocks and read in parallel. ``received_at`` is the file's modification time.
    """
    if not folders.exists(spark, path):
        raise MissingInputError(f"No delivered files were found at {path}.")
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
    )


def file_headers(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return header metadata per file: ``header_line``, ``width``, column ``positions`` and ``missing_columns``."""
    line_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("line_id")
    )
    # Filtering on the row number lets each task drop all but a file's first lines before the shuffle.
    first_lines_df = lines_df.withColumn("from_top", line_number).filter(
        F.col("from_top") <= feed.title_lines + 1
    )
    is_header = F.col("from_top") == feed.title_lines + 1
    headers_df = first_lines_df.groupBy("file_name").agg(
        F.max(F.when(is_header, F.col("line_id"))).alias("header_line"),
        F.max(F.when(is_header, F.col("line_text"))).alias("header"),
    )

    def parse_header_name(field: Column) -> Column:
        return (
            snake_case(field_value(field)) if feed.any_spelling else field_value(field)
        )

    positions = F.transform(
        F.lit(list(feed.headers.values())),
        lambda header_name: F.coalesce(
            F.array_position("names", header_name).cast("int"), F.lit(0)
        ),
    )
    missing_columns = F.filter(
        F.lit(list(feed.headers)), lambda _, i: F.get("positions", i) == 0
    )
    positions_df = headers_df.withColumn(
        "names", F.transform(split_record(F.col("header")), parse_header_name)
    ).withColumn("positions", positions)
    return materialize(
        positions_df.select(
            "file_name",
            "header_line",
            F.size("names").alias("width"),
            "positions",
            F.array_join(F.sort_array(missing_columns), ",").alias("missing_columns"),
        )
    )


def data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split the lines after each file's header into ``fields`` and flag whether they are ``readable``."""
    data_df = join_lookups(
        lines_df, {"file_name": headers_df}, spread_by="line_id"
    ).filter("line_id > header_line")
    fields_df = with_columns_no_inline(data_df, fields=split_record(F.col("line_text")))
    return fields_df.withColumn(
        "readable", F.expr("(missing_columns = '' AND size(fields) = width) IS TRUE")
    )


def parse_records(
    fields_df: DataFrame, feed: Feed, passthrough_columns: list[str]
) -> DataFrame:
    """Parse the output of :func:`data_lines` into the raw table's column types.

    ``passthrough_columns`` come first, followed by the parsed columns, which are null for unreadable lines.
    """
    field_values = F.transform(
        "positions", lambda position: field_value(F.element_at("fields", position))
    )
    values_df = with_columns_no_inline(
        fields_df, texts=F.when(F.col("readable"), field_values)
    )
    typed_columns = (
        _PARSERS[feed.table.columns[name]](F.get("texts", i)).alias(name)
        for i, name in enumerate(feed.headers)
    )
    return values_df.select(*passthrough_columns, *typed_columns)
