"""Reports across admissions and emergency visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.operators.checks import passes_checks
from wardlens.operators.ordering import running_totals
from wardlens.operators.shaping import explode_records, record, union_all
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.ingest.er_visits import read_clean_er_visits
from wardlens.plans.readmission.labels import LABEL, with_readmission_label
from wardlens.plans.warehouse import dimensions
from wardlens.plans.warehouse.facts import (
    accepted_visits,
    fact_row_checks,
    flagged_admissions,
    filter_known_patients,
    with_validity_flags,
)
from wardlens.plans.warehouse.schema import FACT_ER_VISITS
from wardlens.session import run_concurrently
from wardlens.sources.scratch import materialize, stage


def scorecard(
    hospitals: DataFrame, admissions: DataFrame, visits: DataFrame
) -> DataFrame:
    """Build one row per hospital from labelled admissions and ER visits, aggregating each before the join."""
    admission_stats = admissions.groupBy(F.col("hospital").alias("hospital_name")).agg(
        F.count("*").alias("admissions"),
        F.count_distinct("name").alias("patients"),
        F.sum("billing_amount").alias("total_billing"),
        F.sum(LABEL).alias("readmissions"),
        percent(F.sum(LABEL), F.count("*")).alias("pct_readmitted"),
    )
    visit_stats = visits.groupBy("hospital_name").agg(
        F.count("*").alias("er_visits"),
        F.avg("total_wait_time_min").alias("avg_er_wait_min"),
        percent(F.count_if("benchmark_met"), F.count("*")).alias("pct_benchmark_met"),
    )
    return (
        hospitals.select("hospital_name", "source")
        .join(admission_stats, "hospital_name", "left")
        .join(visit_stats, "hospital_name", "left")
        .fillna(
            0, ["admissions", "patients", "total_billing", "readmissions", "er_visits"]
        )
    )


def patient_flow(
    calendar: DataFrame, admissions: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count daily admissions, discharges and ER visits. Occupied beds are cumulative admissions minus discharges."""
    stay_events = explode_records(
        [
            record(full_date=F.col("date_of_admission"), admissions=1, discharges=0),
            record(full_date=F.col("discharge_date"), admissions=0, discharges=1),
        ]
    )
    events = union_all(
        [
            calendar.select("full_date", "is_weekend"),
            admissions.select(stay_events),
            visits.selectExpr("visit_date AS full_date", "1 AS er_visits"),
        ]
    )
    daily_counts = events.groupBy("full_date").agg(
        F.max("is_weekend").alias("is_weekend"),
        *(
            F.expr(f"coalesce(sum({measure}), 0) AS {measure}")
            for measure in ("admissions", "discharges", "er_visits")
        ),
    )
    return running_totals(
        materialize(daily_counts),
        [],
        ["full_date"],
        {"occupied_beds": "admissions - discharges"},
    ).select(
        "full_date",
        "is_weekend",
        "admissions",
        "discharges",
        "occupied_beds",
        "er_visits",
    )


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitals on volume, billing, readmissions (to any hospital) and ER wait times."""
    admissions = read_clean_admissions(spark, data_dir)
    visits = read_clean_er_visits(spark, data_dir)
    required_cols = (
        "source_row",
        "name",
        "hospital",
        "billing_amount",
        "valid",
        "plausible",
        LABEL,
    )
    labelled = materialize(
        with_readmission_label(with_validity_flags(admissions)).select(*required_cols)
    )
    return scorecard(
        dimensions.hospitals(labelled, visits),
        filter_known_patients(labelled),
        accepted_visits(
            visits, ["hospital_name", "total_wait_time_min", "benchmark_met"]
        ),
    )


def daily_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily admissions, discharges, occupied beds and ER visits for capacity planning."""
    is_valid = passes_checks(fact_row_checks(FACT_ER_VISITS)).alias("valid")
    admissions, visit_records = run_concurrently(
        spark,
        lambda: flagged_admissions(
            read_clean_admissions(spark, data_dir),
            ["date_of_admission", "discharge_date"],
        ),
        lambda: stage(
            read_clean_er_visits(spark, data_dir).select(
                "visit_id", "source_row", "visit_date", is_valid
            )
        ),
    )
    visits = (
        visit_records.filter("valid")
        .groupBy("visit_id")
        .agg(F.min_by("visit_date", "source_row").alias("visit_date"))
    )
    return patient_flow(
        dimensions.calendar_days(admissions, visit_records),
        filter_known_patients(admissions),
        visits,
    )
