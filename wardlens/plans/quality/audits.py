"""Warehouse constraint audits: pre-load on the clean rows and post-load on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.checks import max_length, non_negative, not_null, run_checks
from wardlens.operators.keys import match_counts, count_duplicates
from wardlens.operators.shaping import union_all, union_labelled
from wardlens.plans.ingest.clean_tables import build_clean_tables
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.plans.warehouse import dimensions, schema
from wardlens.plans.warehouse.facts import WAIT_GRAIN
from wardlens.plans.warehouse.refresh import Warehouse, warehouse_full_refresh
from wardlens.plans.warehouse.schema import StarTable
from wardlens.sources.scratch import output_folder

# Not-null, non-negative and maximum length constraints that a relational copy of the warehouse enforces
# but the quality gate does not check.
COLUMN_RULES = {
    "admissions": [
        *not_null("hospital"),
        *max_length(
            name=100,
            hospital=200,
            doctor=200,
            insurance_provider=100,
            medication=100,
            medical_condition=100,
        ),
    ],
    "er_visits": [
        *not_null("patient_id", "hospital_name", "day_of_week", "time_of_day"),
        *non_negative("nurse_patient_ratio", "specialist_count", "facility_beds"),
        *max_length(visit_id=50, patient_id=20, hospital_name=200, region=100),
        *max_length(day_of_week=10, time_of_day=20, patient_outcome=50),
    ],
    "wait_times": [
        *not_null("reporting_level"),
        *max_length(
            reporting_level=20, province=100, indicator=200, unit_of_measurement=50
        ),
    ],
}


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows that violate column constraints not covered by the quality gate."""
    clean_tables = build_clean_tables(spark, data_dir)
    results = {
        dataset: run_checks(clean_tables[dataset], rules)
        for dataset, rules in COLUMN_RULES.items()
    }
    return (
        union_labelled(results, "dataset")
        .withColumnRenamed("check_kind", "rule_kind")
        .drop("extreme_found")
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows with no matching dimension row, for each of the ten foreign keys."""
    clean_tables = build_clean_tables(spark, data_dir)
    dimension_members = {
        table.name: dimensions.build_dimension_members(table, clean_tables)
        for table in schema.DIMENSIONS
    }
    audits = {
        fact.name: match_counts(
            clean_tables[dataset].select(
                *(F.col(fk.source).alias(fk.column) for fk in fact.foreign_keys)
            ),
            {
                fk.column: fk.names(dimension_members[fk.dimension.name])
                for fk in fact.foreign_keys
            },
        )
        for dataset, fact in schema.FACTS.items()
    }
    return union_labelled(audits, "fact_table").withColumn(
        "passed", F.col("unmatched_rows") == 0
    )


def wait_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (procedure, province, year, metric) keys and report whether their results conflict."""
    result_counts_df = (
        read_clean_wait_times(spark, data_dir)
        .groupBy(*WAIT_GRAIN, "indicator_result")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(reporting_level = 'Provincial') AS provincial_rows"),
            F.expr("count_if(reporting_level = 'Regional') AS regional_rows"),
        )
    )
    return (
        result_counts_df.groupBy(*WAIT_GRAIN)
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("row_count", "provincial_rows", "regional_rows")
            ),
            F.count("indicator_result").alias("distinct_results"),
            F.min("indicator_result").alias("min_result"),
            F.max("indicator_result").alias("max_result"),
        )
        .filter("row_count > 1")
        .filter(all_not_null_sql(*WAIT_GRAIN))
    )


def _check_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], check_kind: str
) -> DataFrame:
    check_metadata = {
        "column_name": F.lit(",".join(key_cols)),
        "check_kind": F.lit(check_kind),
    }
    return count_duplicates(df, key_cols).toDF("bad_rows").withColumns(check_metadata)


def _check_table_integrity(warehouse: Warehouse, table: StarTable) -> DataFrame:
    df = warehouse.read(table)
    rules = list(dict.fromkeys([*not_null(table.primary_key), *table.constraints]))
    results = [
        run_checks(df, rules),
        _check_duplicate_keys(df, [table.primary_key], "primary_key"),
    ]
    if table.natural_key:
        results.append(_check_duplicate_keys(df, table.natural_key, "unique"))
    if table.foreign_keys:
        dimension_keys = {
            fk.column: fk.pairs(warehouse.read(fk.dimension)).select(fk.column)
            for fk in table.foreign_keys
        }
        results.append(
            match_counts(df, dimension_keys).selectExpr(
                "key_column AS column_name",
                "'foreign_key' AS check_kind",
                "unmatched_rows AS bad_rows",
            )
        )
    return union_all(results).selectExpr(
        "column_name", "check_kind AS rule_kind", "bad_rows", "bad_rows = 0 AS passed"
    )


def check_warehouse_integrity(warehouse: Warehouse) -> DataFrame:
    """Verify every declared key and constraint on a stored warehouse, as a database would on insert."""
    return union_labelled(
        {
            table.name: _check_table_integrity(warehouse, table)
            for table in schema.TABLES
        },
        "table_name",
    )


def warehouse_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse, then verify its keys and constraints on the stored tables."""
    out_dir = output_folder(spark, out_dir)
    warehouse_full_refresh(spark, data_dir, out_dir)
    return check_warehouse_integrity(Warehouse(spark, out_dir))
