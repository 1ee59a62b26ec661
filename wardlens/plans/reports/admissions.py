"""Reports on admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import exact_mean, exact_percent, exact_ratio
from wardlens.functions.sql_text import all_not_null_sql, quoted
from wardlens.operators.shaping import record, with_global_aggregates
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.warehouse.facts import accepted_admissions, with_validity_flags

HIGH_RISK_POINTS = 5

_RISK_MEASURES = {
    "stays": "1",
    "abnormal": "CAST(test_results = 'Abnormal' AS int)",
    "cents": "CAST(billing_amount * 100 AS bigint)",
    "days": "length_of_stay_days",
}


def _average_billing() -> Column:
    return exact_mean("billing_amount").cast("decimal(12,2)").alias("avg_billing_cad")


def _total_billing() -> Column:
    return F.sum("billing_amount").alias("total_billing_cad")


def _average_stay() -> Column:
    return exact_mean("length_of_stay_days").cast("decimal(10,1)").alias("avg_los_days")


def _count_test_result(result: str) -> Column:
    return F.count_if(F.col("test_results") == result)


def kpis_by_year(admissions: DataFrame) -> DataFrame:
    """Aggregate volume, billing, length of stay and test result distribution by admission year."""
    total = F.count("*")
    result_pcts = (
        exact_percent(_count_test_result(result), total).alias(f"pct_{result.lower()}")
        for result in domain.TEST_RESULTS
    )
    return (
        admissions.groupBy(F.year("date_of_admission").alias("admission_year"))
        .agg(
            total.alias("total_admissions"),
            _average_billing(),
            _average_stay(),
            *result_pcts,
            _total_billing(),
        )
        .orderBy("admission_year")
    )


def ranked_billing(admissions: DataFrame) -> DataFrame:
    """Aggregate billing by condition and admission type, ranking conditions within each type by unrounded mean."""
    rank_window = Window.partitionBy("admission_type").orderBy(
        exact_mean("billing_amount").desc()
    )
    return (
        admissions.groupBy(
            F.col("medical_condition").alias("condition_name"), "admission_type"
        )
        .agg(
            F.count("*").alias("total_admissions"),
            _average_billing(),
            F.min("billing_amount").cast("decimal(12,2)").alias("min_billing_cad"),
            F.max("billing_amount").cast("decimal(12,2)").alias("max_billing_cad"),
            _total_billing(),
            _average_stay(),
            F.rank().over(rank_window).alias("billing_rank_within_type"),
        )
        .orderBy("admission_type", "billing_rank_within_type")
    )


def with_risk_measures(admissions: DataFrame) -> DataFrame:
    """Add the per-admission measures that :func:`risk_by_age_and_type` aggregates."""
    return admissions.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _RISK_MEASURES.items())
    )


def _totals_per_patient(admissions: DataFrame) -> DataFrame:
    """Compute each known patient's age group and totals per admission type in a single aggregation by name."""
    first_row_exprs = (
        F.expr(f"min(IF(plausible AND age_group = {quoted(group)}, source_row, NULL))")
        for group in domain.AGE_GROUPS
    )

    def build_totals(admission_type: str) -> Column:
        predicate = f"valid AND admission_type = {quoted(admission_type)}"
        sum_exprs = {
            name: F.expr(f"sum(IF({predicate}, {name}, NULL))")
            for name in _RISK_MEASURES
        }
        return record(admission_type=admission_type, **sum_exprs)

    patients = (
        with_risk_measures(with_validity_flags(admissions))
        .groupBy("name")
        .agg(
            F.array(*first_row_exprs).alias("firsts"),
            F.array(*map(build_totals, domain.ADMISSION_TYPES)).alias("totals"),
        )
    )
    first_row = F.array_min("firsts")
    age_group = F.get(
        F.lit(list(domain.AGE_GROUPS)),
        F.array_position("firsts", first_row).cast("int") - 1,
    )
    known_patients = patients.filter(first_row.isNotNull())
    return known_patients.select(
        age_group.alias("age_group"), F.inline("totals")
    ).filter(all_not_null_sql("stays"))


def risk_by_age_and_type(totals: DataFrame, min_admissions: int = 100) -> DataFrame:
    """Compute the abnormal test rate per age group and admission type, tiered against the overall rate.

    Groups below ``min_admissions`` count towards the overall rate but are omitted, as their own rate is mostly noise.
    Tiers use the rounded rates to stay consistent with the reported figures.
    """
    group_stats = totals.groupBy("age_group", "admission_type").agg(
        F.sum("stays").alias("total_patients"),
        F.sum("abnormal").alias("abnormal_count"),
        exact_ratio(F.sum("cents"), F.sum("stays") * 100)
        .cast("decimal(12,2)")
        .alias("avg_billing_cad"),
        exact_ratio(F.sum("days"), F.sum("stays"))
        .cast("decimal(10,1)")
        .alias("avg_los_days"),
    )
    overall_rate = exact_percent(F.sum("abnormal_count"), F.sum("total_patients"))
    group_rate = exact_percent(F.col("abnormal_count"), F.col("total_patients"))
    rate_gap = (group_rate - F.col("overall_pct_abnormal")).cast("decimal(5,1)")
    tier = (
        F.when(rate_gap >= HIGH_RISK_POINTS, "High Risk")
        .when(rate_gap >= 0, "Above Average")
        .otherwise("Normal Range")
    )
    # The global aggregate's input is small: at most five age groups times three admission types.
    return (
        with_global_aggregates(group_stats, overall_pct_abnormal=overall_rate)
        .filter(F.col("total_patients") >= min_admissions)
        .select(
            "age_group",
            "admission_type",
            "total_patients",
            "abnormal_count",
            group_rate.alias("pct_abnormal"),
            "overall_pct_abnormal",
            rate_gap.alias("pct_points_vs_average"),
            "avg_billing_cad",
            "avg_los_days",
            tier.alias("risk_tier"),
        )
        .orderBy(F.desc("pct_abnormal"), F.desc("total_patients"))
    )


def yearly_admission_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary, with one row of admission KPIs per year."""
    columns = [
        "date_of_admission",
        "billing_amount",
        "length_of_stay_days",
        "test_results",
    ]
    return kpis_by_year(
        accepted_admissions(read_clean_admissions(spark, data_dir), columns)
    )


def billing_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank conditions by mean billing amount within each admission type."""
    columns = [
        "medical_condition",
        "admission_type",
        "billing_amount",
        "length_of_stay_days",
    ]
    return ranked_billing(
        accepted_admissions(read_clean_admissions(spark, data_dir), columns)
    )


def patient_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient groups' abnormal test rates with the average. Age group is set per patient, not per admission."""
    return risk_by_age_and_type(
        _totals_per_patient(read_clean_admissions(spark, data_dir))
    )


def condition_top_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common medication per condition over all clean admissions, breaking ties by medication name."""
    medication_counts = (
        read_clean_admissions(spark, data_dir)
        .groupBy("medical_condition", "medication")
        .agg(
            F.count("*").alias("admissions"), F.count("medication").alias("prescribed")
        )
        .filter(all_not_null_sql("medical_condition"))
    )
    return medication_counts.groupBy("medical_condition").agg(
        F.min_by("medication", F.struct(-F.col("prescribed"), "medication")).alias(
            "top_medication"
        ),
        F.max("prescribed").alias("medication_admissions"),
        F.sum("admissions").alias("admissions"),
    )
