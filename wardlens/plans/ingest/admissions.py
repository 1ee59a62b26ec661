"""Cleaning and ingestion of hospital admissions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import exact_mean, to_money
from wardlens.functions.clinical import age_group
from wardlens.functions.parsing import parse_date
from wardlens.functions.text import normalize_text
from wardlens.operators.ordering import number_rows
from wardlens.operators.shaping import with_columns_no_inline
from wardlens.sources.raw import ADMISSIONS
from wardlens.sources.scratch import choose_num_buckets
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)

CLEAN_TABLE = "admissions_clean"

_NEGATIVE_STAY = "(length_of_stay_days < 0) IS TRUE"
_NEGATIVE_BILLING = "(billing_amount < 0) IS TRUE"


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    typed_df = with_columns_no_inline(
        raw_df,
        date_of_admission=parse_date("date_of_admission"),
        discharge_date=parse_date("discharge_date"),
        billing_amount=to_money(F.col("billing_amount")),
    )
    return typed_df.withColumn(
        "length_of_stay_days", F.datediff("discharge_date", "date_of_admission")
    )


def _normalize_labels(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumns(
        {
            "name": normalize_text("name"),
            "gender": normalize_text("gender", domain.GENDERS),
            "blood_type": normalize_text(
                "blood_type", domain.BLOOD_TYPES, keep_upper="AB"
            ),
            "medical_condition": normalize_text("medical_condition", domain.CONDITIONS),
            "insurance_provider": normalize_text("insurance_provider"),
            "admission_type": normalize_text("admission_type", domain.ADMISSION_TYPES),
            "medication": normalize_text("medication"),
            "test_results": normalize_text("test_results", domain.TEST_RESULTS),
            "age_group": age_group("age"),
        }
    )


def parse_admissions(raw_df: DataFrame) -> DataFrame:
    """Cast dates and billing amounts, normalize labels, and add length of stay and age group to every row."""
    return _normalize_labels(_cast_columns(raw_df))


def is_valid_stay() -> Column:
    """Return the filter condition for valid parsed rows. Nulls pass the filter; the quality gate reports them."""
    return F.expr(f"NOT ({_NEGATIVE_STAY} OR {_NEGATIVE_BILLING})")


def clean_admissions(raw_df: DataFrame) -> DataFrame:
    """Parse admissions and drop rows with a negative length of stay or billing amount. Stateless, so streaming-safe."""
    return parse_admissions(raw_df).filter(is_valid_stay())


def read_clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean admissions, omitting ``admission_id`` to avoid a shuffle. ``source_row`` gives the same order."""
    return clean_admissions(ADMISSIONS.read(spark, data_dir))


def build_admissions_table(
    raw_df: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Build the clean admissions table, assigning a sequential ``admission_id`` in source order."""
    valid_df = _cast_columns(raw_df).filter(is_valid_stay()).drop("received_at")
    return _normalize_labels(
        number_rows(
            valid_df, ["source_row"], "admission_id", guide=raw_df, buckets=num_buckets
        )
    )


def ingest_admissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean raw admissions, assign IDs, overwrite the clean table and return the stored rows."""
    raw_df = ADMISSIONS.read(spark, data_dir)
    table = Table(spark, out_dir, CLEAN_TABLE)
    stored_df = table.replace(
        build_admissions_table(raw_df, choose_num_buckets(raw_df))
    )
    rows_in = raw_df.count()
    rows_out = stored_df.count()
    log.info(
        "Admissions: %d read, %d kept, %d dropped; stored at %s",
        rows_in,
        rows_out,
        rows_in - rows_out,
        table.location,
    )
    return stored_df


def admissions_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row ingest report with row counts, drop reasons and statistics for valid admissions."""
    has_negative_stay = F.expr(_NEGATIVE_STAY)
    has_negative_billing = F.expr(f"{_NEGATIVE_BILLING} AND NOT ({_NEGATIVE_STAY})")
    is_valid = is_valid_stay()
    admission_date = F.col("date_of_admission")
    billing = F.col("billing_amount")
    stay_days = F.col("length_of_stay_days")
    return parse_admissions(ADMISSIONS.read(spark, data_dir)).agg(
        F.count("*").alias("rows_in"),
        F.count_if(F.isnull(admission_date)).alias("null_admission_dates"),
        F.count_if(F.isnull("discharge_date")).alias("null_discharge_dates"),
        F.count_if(has_negative_stay).alias("dropped_negative_stay"),
        F.count_if(has_negative_billing).alias("dropped_negative_billing"),
        F.min(F.when(has_negative_billing, billing)).alias("min_dropped_billing"),
        F.count_if(is_valid).alias("rows_out"),
        F.min(F.when(is_valid, admission_date)).alias("first_admission"),
        F.max(F.when(is_valid, admission_date)).alias("last_admission"),
        exact_mean(F.when(is_valid, billing)).cast("double").alias("avg_billing"),
        F.avg(F.when(is_valid, stay_days)).alias("avg_stay_days"),
    )
