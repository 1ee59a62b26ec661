"""Streaming admissions jobs: ingestion with daily metrics, and readmission alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.domain import READMISSION_DAYS
from wardlens.functions.clinical import is_readmission
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.checks import passes_checks
from wardlens.operators.dedupe import deduplicate_by_key
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import with_next_row
from wardlens.plans.ingest.admissions import (
    clean_admissions,
    is_valid_stay,
    parse_admissions,
)
from wardlens.plans.quality.suites import STAY_CHECKS
from wardlens.session import run_concurrently
from wardlens.sources.raw import ADMISSIONS
from wardlens.sources.scratch import materialize, output_folder
from wardlens.sources.tables import Partitioning, Table, UpsertTable
from wardlens.streaming.batches import process_available_batches, read_stream

STREAMED_TABLE = "admissions_streamed"
# Nearly every stay's readmission window ends within this many calendar months of admission.
MAX_WINDOW_MONTHS = 3

_LONG_STAY_PARTITION = -1
_STAY_SCHEMA = "source_row bigint, name string, date_of_admission date, discharge_date date, watched_until date, batch bigint"
_COUNT_COLUMNS = ("rows_in", "rows_dropped", "rows_out", "rows_failing")


def _aggregate_daily_metrics(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("received_date").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        F.expr(
            "CAST(coalesce(sum(total_billing), 0) AS decimal(20,2)) AS total_billing"
        ),
    )


def ingest_stream(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Append a stream's clean admissions to a table exactly once and return ingestion metrics per received date."""
    spark = raw_df.sparkSession
    is_valid = is_valid_stay()
    clean_table = Table(spark, out_dir, STREAMED_TABLE)
    metrics_table = UpsertTable(
        Table(spark, out_dir, "admissions_by_delivery_day"), _aggregate_daily_metrics
    )
    metric_columns = [
        F.to_date("received_at").alias("received_date"),
        F.lit(1).alias("rows_in"),
        (~is_valid).cast("int").alias("rows_dropped"),
        is_valid.cast("int").alias("rows_out"),
        (is_valid & ~passes_checks(STAY_CHECKS)).cast("int").alias("rows_failing"),
        F.when(is_valid, F.col("billing_amount")).alias("total_billing"),
    ]

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: clean_table.append(parsed_df.filter(is_valid), batch_id),
            lambda: metrics_table.upsert(
                _aggregate_daily_metrics(parsed_df.select(*metric_columns)), batch_id
            ),
        )

    process_available_batches(
        parse_admissions(raw_df), write_batch, out_dir, STREAMED_TABLE
    )
    return metrics_table.read()


def _month_index_sql(date_column: str) -> str:
    return f"(year({date_column}) * 12 + month({date_column}) - 1)"


def stay_history(spark: SparkSession, base_dir: str) -> Table:
    """Return the stay history table, partitioned by admission month and sorted by name.

    The few stays whose readmission window exceeds ``MAX_WINDOW_MONTHS`` go to a separate partition.
    """
    admission_month = _month_index_sql("date_of_admission")
    partition_expr = f"IF({_month_index_sql('watched_until')} - {admission_month} > {MAX_WINDOW_MONTHS}, {_LONG_STAY_PARTITION}, {admission_month})"
    return Table(
        spark,
        base_dir,
        "stay_history",
        _STAY_SCHEMA,
        Partitioning("month", partition_expr, ("name",)),
    )


def find_candidate_stays(history_table: Table, new_stays_df: DataFrame) -> DataFrame:
    """Return the stored stays that could form a readmission pair with a new stay.

    Only the long-stay partition and the months around the new stays are read, so a very late stay adds a
    few partitions rather than every month since. The collected list is small, with one entry per month.
    """
    months_expr = f"explode(sequence({_month_index_sql('date_of_admission')} - {MAX_WINDOW_MONTHS}, {_month_index_sql('watched_until')}))"
    months = [
        month for (month,) in new_stays_df.selectExpr(months_expr).distinct().collect()
    ]
    date_bounds = F.min("date_of_admission").alias("since"), F.max(
        "watched_until"
    ).alias("until")
    date_ranges_df = materialize(new_stays_df.groupBy("name").agg(*date_bounds))
    candidates_df = join_lookups(
        history_table.read([_LONG_STAY_PARTITION, *months]),
        {"name": date_ranges_df},
        spread_by="source_row",
    )
    return candidates_df.filter("watched_until >= since AND date_of_admission <= until")


def _find_readmissions(stays_df: DataFrame, batch_id: int) -> DataFrame:
    """Pair each stay with the patient's next stay in its readmission window, if either belongs to this batch."""
    paired_df = with_next_row(
        stays_df,
        ["name"],
        ["date_of_admission", "source_row", "batch"],
        "next",
        "source_row",
    )
    return paired_df.filter(
        f"next.date_of_admission <= watched_until AND {batch_id} IN (batch, next.batch)"
    ).selectExpr(
        "source_row",
        "name",
        "discharge_date",
        "next.source_row AS next_source_row",
        "next.date_of_admission AS next_admission_date",
        "datediff(next.date_of_admission, discharge_date) AS days_to_readmission",
    )


def _get_earliest_readmissions(followers: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        followers, ["source_row"], ["next_admission_date", "next_source_row"]
    )


def maintain_readmission_alerts(raw_df: DataFrame, out_dir: str) -> DataFrame:
    """Incrementally update 30-day readmission alerts. A late-arriving stay can update or retract an alert.

    A stay's readmission window runs from admission until 30 days after discharge. The earliest subsequent
    stay in that window is used, so arrival order does not matter. History is stored in a table rather than
    in per-patient streaming state because a single placeholder name can have an unbounded number of stays.
    """
    spark = raw_df.sparkSession
    history_table = UpsertTable(stay_history(spark, out_dir), combine=lambda df: df)
    alerts_table = UpsertTable(
        Table(spark, out_dir, "readmission_alerts"), _get_earliest_readmissions
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        rebalanced_df = batch_df.withColumn(
            "month", F.expr(_month_index_sql("date_of_admission"))
        ).hint("rebalance", "month")
        new_stays_df = materialize(
            rebalanced_df.drop("month").withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )
        history_table.upsert(new_stays_df, batch_id)
        alerts_table.upsert(
            _find_readmissions(
                materialize(find_candidate_stays(history_table.table, new_stays_df)),
                batch_id,
            ),
            batch_id,
        )

    window_end = F.expr(
        f"coalesce(discharge_date + {READMISSION_DAYS}, date_of_admission) AS watched_until"
    )
    stays_df = clean_admissions(raw_df).select(
        "source_row", "name", "date_of_admission", "discharge_date", window_end
    )
    process_available_batches(
        stays_df.filter(all_not_null_sql("name", "date_of_admission")),
        update_alerts,
        out_dir,
        "readmission_alerts",
    )
    return alerts_table.read().filter(is_readmission(F.col("days_to_readmission")))


def stream_admissions_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, validate and store new admissions, and return ingestion metrics per received date."""
    out_dir = output_folder(spark, out_dir)
    return ingest_stream(read_stream(spark, ADMISSIONS, data_dir, out_dir), out_dir)


def stream_readmission_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process new admissions and return all stays currently flagged as followed by a readmission."""
    out_dir = output_folder(spark, out_dir)
    return maintain_readmission_alerts(
        read_stream(spark, ADMISSIONS, data_dir, out_dir), out_dir
    )
