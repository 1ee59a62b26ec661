"""Tests for wide tables, whose rows are numbered and joined in Parquet buckets to avoid shuffles."""

from tests.comparing import assert_matches_reference
from tests.test_plans import capture_query_plans
from wardlens.catalog import JOBS
from wardlens.plans.ingest.clean_tables import stage_clean_tables


def get_hash_shuffles(spark, job_name, data_dir):
    """Run a job, verify its result and return its hash shuffle plan nodes, including their columns and keys."""
    results = []
    plans = capture_query_plans(
        spark, lambda: results.append(JOBS[job_name](spark, data_dir))
    )
    assert_matches_reference(results[0], job_name, data_dir)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    return [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "Arguments: hashpartitioning(" in node
    ]


def test_clean_and_fact_tables_use_zstd_compression(spark, odd_data):
    clean_df = stage_clean_tables(spark, odd_data, admissions=["*"])["admissions"]
    for df in (clean_df, JOBS["load_fact_er_visits"](spark, odd_data)):
        assert {path.split(".")[-2] for path in df.inputFiles()} == {"zstd"}
