"""Test physical plans for column pruning, scan and shuffle counts, and JVM-only execution."""

import re
from collections import Counter
from itertools import takewhile

import pytest

from wardlens.catalog import JOBS
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.learners import TreeSettings
from wardlens.plans.ingest.admissions import (
    build_admissions_table,
    read_clean_admissions,
)
from wardlens.plans.ingest.er_visits import read_clean_er_visits
from wardlens.sources.raw import ADMISSIONS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_cleaning_does_not_shuffle_and_row_numbering_shuffles_once(
    spark, sample_data, plan_of
):
    assert "Exchange" not in operators(
        plan_of(read_clean_er_visits(spark, sample_data))
    )
    assert (
        operators(
            plan_of(build_admissions_table(ADMISSIONS.read(spark, sample_data)))
        ).count("Exchange")
        == 1
    )


def test_filters_do_not_duplicate_expensive_cleaning_expressions(
    spark, sample_data, plan_of
):
    filtered_df = read_clean_admissions(spark, sample_data).where(
        all_not_null_sql("name", "discharge_date")
    )
    plan = plan_of(filtered_df.select("discharge_date"))
    assert plan.count("regexp_extract(discharge_date") == 1
    assert "initcap" not in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "monthly_admissions_trend",
            {"date_of_admission", "discharge_date", "billing_amount"},
        ),
        (
            "readmission_labels",
            {
                "source_row",
                "name",
                "date_of_admission",
                "discharge_date",
                "billing_amount",
            },
        ),
        (
            "er_urban_rural_welch_test",
            {"visit_datetime", "region", "total_wait_time_min"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_data, plan_of, name, columns):
    assert get_scanned_columns(plan_of(JOBS[name](spark, sample_data))) == columns


@pytest.mark.parametrize(
    "name, scans, keyed_shuffles",
    [
        ("admissions_ingest_report", 1, 0),
        ("warehouse_constraint_audit", 3, 0),
        ("admissions_quality_suite", 2, 1),
        ("er_quality_suite", 2, 1),
        ("wait_times_quality_suite", 2, 1),
        ("patient_risk_profile", 1, 2),
        ("readmission_class_balance", 1, 1),
        ("readmission_labels", 1, 2),
        ("provincial_wait_forecasts", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(
    spark, sample_data, plan_of, name, scans, keyed_shuffles
):
    plan = plan_of(JOBS[name](spark, sample_data))
    assert (operators(plan).count("Scan"), plan.count("hashpartitioning(")) == (
        scans,
        keyed_shuffles,
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", " ".join(operators(plan))
    )


def capture_query_plans(spark, action):
    """Run ``action`` and return the physical plan of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_id = next((query.executionId() for query in iter_executions()), -1)
    action()
    return [
        query.physicalPlanDescription()
        for query in takewhile(
            lambda query: query.executionId() > last_id, iter_executions()
        )
    ]


def count_raw_scans(spark, action):
    """Run ``action`` and count the scans of each raw table."""
    return Counter(
        re.findall(
            r"^Location: .*/(\w+)_raw\.parquet",
            "\n".join(capture_query_plans(spark, action)),
            re.MULTILINE,
        )
    )


def test_feed_is_scanned_once_for_headers_and_once_for_records(spark, sample_data):
    plans = capture_query_plans(
        spark, lambda: JOBS["read_er_files"](spark, sample_data).collect()
    )
    landing_plans = [plan for plan in plans if "landing_lines.parquet" in plan]
    assert len(landing_plans) == 2 and all(
        "EqualTo(feed,er_visits)" in plan for plan in landing_plans
    )


def test_quality_gate_scans_each_table_once_for_values_and_once_for_keys(
    spark, sample_data
):
    scans = count_raw_scans(
        spark, lambda: JOBS["quality_gate"](spark, sample_data).collect()
    )
    assert scans == {"admissions": 2, "er_visits": 2, "wait_times": 2}


@pytest.mark.parametrize(
    "name, tables",
    [
        ("warehouse_full_refresh", ["admissions", "er_visits", "wait_times"]),
        ("load_fact_admissions", ["admissions", "er_visits"]),
        ("yearly_admission_kpis", ["admissions"]),
        ("billing_by_condition", ["admissions"]),
        ("daily_patient_flow", ["admissions", "er_visits"]),
    ],
)
def test_job_scans_each_raw_table_once(spark, sample_data, name, tables):
    assert count_raw_scans(
        spark, lambda: JOBS[name](spark, sample_data).collect()
    ) == Counter(tables)


def test_er_wait_model_comparison_scans_visits_once(spark, sample_data):
    job = JOBS["er_wait_model_comparison"]
    assert count_raw_scans(
        spark, lambda: job(spark, sample_data, TreeSettings(trees=1)).collect()
    ) == {"er_visits": 1}
