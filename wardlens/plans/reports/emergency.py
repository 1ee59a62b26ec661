"""Reports on deduplicated emergency visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import exact_mean, exact_percent, percent
from wardlens.operators.shaping import label_rows
from wardlens.plans.ingest.er_visits import read_clean_er_visits
from wardlens.plans.warehouse.facts import accepted_visits

GOOD_WAIT_MINUTES = 60
ACCEPTABLE_WAIT_MINUTES = 120


def performance_by_region(visits: DataFrame) -> DataFrame:
    """Aggregate wait times and benchmark compliance by region and urgency. Ratings use the unrounded mean wait."""
    total = F.count("*")
    on_time_count = F.count_if("benchmark_met")
    mean_wait = exact_mean("total_wait_time_min")
    rating = (
        F.when(mean_wait <= GOOD_WAIT_MINUTES, "Good")
        .when(mean_wait <= ACCEPTABLE_WAIT_MINUTES, "Acceptable")
        .otherwise("Needs Improvement")
    )
    return (
        visits.groupBy("region", "urgency_level")
        .agg(
            total.alias("total_visits"),
            mean_wait.cast("decimal(11,1)").alias("avg_total_wait_min"),
            exact_mean("time_to_doctor_min")
            .cast("decimal(11,1)")
            .alias("avg_time_to_doctor_min"),
            on_time_count.alias("visits_meeting_benchmark"),
            exact_percent(on_time_count, total).alias("pct_benchmark_met"),
            F.min("total_wait_time_min").alias("min_wait_min"),
            F.max("total_wait_time_min").alias("max_wait_min"),
            rating.alias("performance_rating"),
        )
        .orderBy("region", F.desc("avg_total_wait_min"))
    )


def wait_grid(visits: DataFrame) -> DataFrame:
    """Pivot mean total wait time into one row per weekday and one column per time of day."""
    wait_time = F.col("total_wait_time_min")
    avg_wait_exprs = (
        F.avg(F.when(F.col("time_of_day") == time_of_day, wait_time)).alias(
            f"avg_{time_of_day.lower()}_min"
        )
        for time_of_day in domain.TIMES_OF_DAY
    )
    pivoted = (
        visits.filter(
            F.col("time_of_day").isin(*domain.TIMES_OF_DAY)
            & F.col("day_of_week").isin(*domain.WEEKDAYS)
        )
        .groupBy("day_of_week")
        .agg(*avg_wait_exprs, F.count(wait_time).alias("measured_visits"))
    )
    weekdays = label_rows(
        visits.sparkSession, domain.WEEKDAYS, "day_of_week", "day_order"
    )
    return weekdays.join(F.broadcast(pivoted), "day_of_week", "left").fillna(
        0, "measured_visits"
    )


def outcomes_by_wait(visits: DataFrame) -> DataFrame:
    """Aggregate visit outcomes and patient satisfaction by urgency and wait time category."""
    outcomes = {
        "admitted": "Admitted",
        "discharged": "Discharged",
        "left_unseen": "Left Without Being Seen",
    }
    total = F.count("*")
    outcome_counts = {
        name: F.count_if(F.col("patient_outcome") == value)
        for name, value in outcomes.items()
    }
    return visits.groupBy("urgency_level", "wait_time_category").agg(
        total.alias("visits"),
        *(count.alias(name) for name, count in outcome_counts.items()),
        (total - sum(outcome_counts.values())).alias("other_outcomes"),
        percent(outcome_counts["left_unseen"], total).alias("pct_left_unseen"),
        F.count("patient_satisfaction").alias("rated_visits"),
        F.avg("patient_satisfaction").alias("avg_satisfaction"),
    )


def er_performance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ER performance against wait time benchmarks by region and urgency."""
    columns = [
        "region",
        "urgency_level",
        "total_wait_time_min",
        "time_to_doctor_min",
        "benchmark_met",
    ]
    return performance_by_region(
        accepted_visits(read_clean_er_visits(spark, data_dir), columns)
    )


def er_wait_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean ER wait time by weekday and time of day."""
    columns = ["day_of_week", "time_of_day", "total_wait_time_min"]
    return wait_grid(accepted_visits(read_clean_er_visits(spark, data_dir), columns))


def er_outcomes_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ER outcomes (admitted, discharged, left without being seen) and satisfaction by urgency and wait time."""
    columns = [
        "urgency_level",
        "wait_time_category",
        "patient_outcome",
        "patient_satisfaction",
    ]
    return outcomes_by_wait(
        accepted_visits(read_clean_er_visits(spark, data_dir), columns)
    )
