"""Data quality check suites that each clean table must pass before the warehouse is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens import domain
from wardlens.operators.checks import (
    at_least,
    between,
    in_set,
    not_null,
    run_checks,
    unique,
)
from wardlens.plans.ingest.clean_tables import keyed_clean_rows

# Row-level admission checks, which can also run before ``admission_id`` is assigned.
STAY_CHECKS = [
    *not_null(
        "name",
        "age",
        "gender",
        "medical_condition",
        "date_of_admission",
        "discharge_date",
    ),
    *not_null("billing_amount", "admission_type", "test_results"),
    in_set("gender", domain.GENDERS),
    in_set("admission_type", domain.ADMISSION_TYPES),
    in_set("test_results", domain.TEST_RESULTS),
    in_set("medical_condition", domain.CONDITIONS),
    in_set("blood_type", domain.BLOOD_TYPES),
    *between("age", 0, 120),
    at_least("billing_amount", 0),
    *between("length_of_stay_days", 0, 365),
]

SUITES = {
    "admissions": [*not_null("admission_id"), *STAY_CHECKS, unique("admission_id")],
    "er_visits": [
        *not_null(
            "visit_id", "urgency_level", "total_wait_time_min", "visit_date", "region"
        ),
        in_set("urgency_level", domain.URGENCY_LEVELS),
        in_set("season", domain.SEASONS),
        *between("total_wait_time_min", 0, 1440),
        *between("visit_hour", 0, 23),
        *between("visit_month", 1, 12),
        *between("patient_satisfaction", 1, 5),
        at_least("time_to_registration_min", 0),
        at_least("time_to_triage_min", 0),
        at_least("time_to_doctor_min", 0),
        unique("visit_id"),
    ],
    "wait_times": [
        *not_null("wait_time_id", "province", "indicator", "metric", "data_year"),
        *between("data_year", 2008, 2024),
        in_set("metric", domain.METRICS),
        at_least("indicator_result", 0),
        unique("wait_time_id"),
    ],
}


def _run_suite(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return run_checks(keyed_clean_rows(spark, data_dir, dataset), SUITES[dataset])


def admissions_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 21 checks on clean admissions and return the results."""
    return _run_suite(spark, data_dir, "admissions")


def er_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 checks on clean ER visits and return the results."""
    return _run_suite(spark, data_dir, "er_visits")


def wait_times_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 10 checks on clean procedure wait times and return the results."""
    return _run_suite(spark, data_dir, "wait_times")
