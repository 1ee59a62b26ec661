"""The data quality gate for warehouse loads, and diagnostics for failed checks."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.checks import (
    find_failing_rows,
    run_checks,
    find_unexpected_values,
)
from wardlens.operators.profiling import null_counts
from wardlens.operators.shaping import union_labelled, with_global_aggregates
from wardlens.plans.ingest.clean_tables import (
    CleanTables,
    build_clean_tables,
    keyed_clean_rows,
    build_clean_tables_with_ids,
)
from wardlens.plans.quality.suites import SUITES
from wardlens.session import run_concurrently
from wardlens.sources.scratch import materialize, output_folder
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)


def check_all(clean_tables: CleanTables) -> DataFrame:
    """Run every check, even after one has failed, and log each failure; return one row per check."""
    suite_results = {
        dataset: run_checks(clean_tables[dataset], checks)
        for dataset, checks in SUITES.items()
    }
    results_df = materialize(union_labelled(suite_results, "dataset"))
    for check in results_df.filter("NOT passed").collect():
        log.warning(
            "%s: %s:%s fails on %d rows",
            check.dataset,
            check.column_name,
            check.check_kind,
            check.bad_rows,
        )
    return results_df


def evaluate_quality_gate(results_df: DataFrame) -> DataFrame:
    """Aggregate check results by dataset. ``safe_to_load`` is true only if every dataset passes."""
    failed_check_name = F.when(
        ~F.col("passed"), F.concat_ws(":", "column_name", "check_kind")
    )
    summary_df = results_df.groupBy("dataset").agg(
        F.count("*").cast("int").alias("total_checks"),
        F.count_if("passed").cast("int").alias("passed_checks"),
        F.array_join(F.sort_array(F.collect_list(failed_check_name)), ",").alias(
            "failed_checks"
        ),
        F.when(F.bool_and("passed"), "PASS").otherwise("FAIL").alias("status"),
    )
    return with_global_aggregates(
        summary_df, safe_to_load=F.bool_and(F.col("status") == "PASS")
    ).orderBy("dataset")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fifty checks and report whether the warehouse is safe to load."""
    clean_dfs = run_concurrently(
        spark,
        *(partial(keyed_clean_rows, spark, data_dir, dataset) for dataset in SUITES),
    )
    return evaluate_quality_gate(check_all(dict(zip(SUITES, clean_dfs))))


def quality_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that fails an allowed-value check, with its frequency and first occurrence."""
    unexpected_values = {
        dataset: find_unexpected_values(df, SUITES[dataset], "source_row")
        for dataset, df in build_clean_tables(spark, data_dir).items()
    }
    return union_labelled(unexpected_values, "dataset")


def quality_failed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write failing rows with all columns to a quarantine table per dataset and return each row's failed checks."""
    out_dir = output_folder(spark, out_dir)
    clean_tables = build_clean_tables_with_ids(spark, data_dir)

    def quarantine_failed_rows(dataset: str) -> DataFrame:
        failed_df = find_failing_rows(
            clean_tables[dataset], SUITES[dataset], "source_row"
        )
        stored_df = Table(spark, out_dir, f"{dataset}_quarantine").replace(
            failed_df.hint("rebalance")
        )
        return stored_df.select("source_row", "failed_checks", "failed_count")

    quarantined_dfs = run_concurrently(
        spark, *(partial(quarantine_failed_rows, dataset) for dataset in SUITES)
    )
    return union_labelled(dict(zip(SUITES, quarantined_dfs)), "dataset")


def clean_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for clean table columns that contain nulls. Generated IDs are never null, so they are skipped."""
    counts_by_dataset = {
        dataset: null_counts(df)
        for dataset, df in build_clean_tables(spark, data_dir).items()
    }
    return union_labelled(counts_by_dataset, "dataset").filter("null_rows > 0")
