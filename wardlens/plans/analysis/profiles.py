"""Data profiling of the tables before and after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.profiling import (
    approximate_cardinality,
    column_profile,
    preview,
    rank_by_frequency,
    value_counts,
)
from wardlens.operators.shaping import explode_records, record, union_labelled
from wardlens.plans.ingest.clean_tables import build_clean_tables
from wardlens.sources.raw import ADMISSIONS, ER_VISITS, WAIT_TIMES, RawTable

RAW_CATEGORIES = (
    (
        ADMISSIONS,
        ("medical_condition", "admission_type", "test_results", "insurance_provider"),
    ),
    (ER_VISITS, ("urgency_level", "region", "patient_outcome")),
    (WAIT_TIMES, ("province", "indicator", "metric", "data_year")),
)

PREVIEWED_RECORDS = ((ADMISSIONS, 3), (ER_VISITS, 5), (WAIT_TIMES, 5))

CLEAN_CATEGORIES = {
    "admissions": ("age_group", "blood_type"),
    "er_visits": ("wait_time_category", "urgency_level"),
    "wait_times": ("indicator", "metric", "unit_of_measurement"),
}


def _source_columns(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    return table.read(spark, data_dir).select(*table.source_columns)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every source column, and flag all-null columns."""
    tables = (ADMISSIONS, ER_VISITS, WAIT_TIMES)
    profiles = {
        table.name: column_profile(_source_columns(spark, data_dir, table))
        for table in tables
    }
    return union_labelled(profiles, "table_name")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw admissions column's cardinality, to cheaply distinguish categoricals from identifiers."""
    return approximate_cardinality(_source_columns(spark, data_dir, ADMISSIONS))


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the raw categorical columns, counting each spelling variant separately."""
    counts = {
        table.name: value_counts(table.read(spark, data_dir), columns)
        for table, columns in RAW_CATEGORIES
    }
    ranked_df = rank_by_frequency(
        union_labelled(counts, "table_name"), ["table_name", "column_name"]
    )
    return ranked_df.withColumnRenamed("value", "raw_value")


def clean_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the categorical columns that cleaning derives or normalizes."""
    clean_dfs = build_clean_tables(spark, data_dir)
    counts = {
        dataset: value_counts(clean_dfs[dataset], columns)
        for dataset, columns in CLEAN_CATEGORIES.items()
    }
    return rank_by_frequency(
        union_labelled(counts, "dataset"), ["dataset", "column_name"]
    )


def _preview_fields(
    df: DataFrame, table: RawTable, limit: int, from_end: bool
) -> DataFrame:
    """Unpivot the first or last ``limit`` records to one row per field, numbering records from that end."""

    def build_field_struct(name: str) -> Column:
        value = F.col("record")[name]
        is_text = table.columns[name] == "string"
        text = value if is_text else F.lit(None)
        number = F.lit(None) if is_text else F.nanvl(value.cast("double"), F.lit(None))
        return record(
            column_name=name,
            text_value=text.cast("string"),
            number_value=number.cast("double"),
        )

    sorted_records = F.sort_array(
        F.collect_list(F.struct("source_row", *table.source_columns)), asc=not from_end
    )
    preview_df = preview(df, "source_row", limit, from_end).agg(
        sorted_records.alias("records")
    )
    return preview_df.select(F.posexplode("records").alias("at", "record")).select(
        (F.col("at") + 1).alias("edge_position"),
        "record.source_row",
        explode_records(map(build_field_struct, table.source_columns)),
    )


def raw_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last records of each raw table, with one row per field."""

    def preview_table(table: RawTable, limit: int) -> DataFrame:
        raw_df = table.read(spark, data_dir)
        previews = {
            edge: _preview_fields(raw_df, table, limit, edge == "last")
            for edge in ("first", "last")
        }
        return union_labelled(previews, "edge")

    return union_labelled(
        {table.name: preview_table(table, limit) for table, limit in PREVIEWED_RECORDS},
        "table_name",
    )
