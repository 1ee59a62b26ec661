"""Reports on hip and knee replacement wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.arithmetic import exact_ratio
from wardlens.operators.dedupe import deduplicate_by_key
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import running_totals
from wardlens.plans.analysis.wait_series import (
    is_joint_replacement,
    is_median,
    is_province,
    national_medians,
)
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.plans.warehouse.facts import accepted_wait_times
from wardlens.sources.scratch import materialize

SIGNIFICANT_CHANGE_DAYS = 30

_METRIC_COLUMNS = dict(
    zip(
        domain.METRICS,
        ("p50_wait_days", "p90_wait_days", "volume", "pct_meeting_benchmark"),
    )
)


def year_on_year_trends(wait_times: DataFrame) -> DataFrame:
    """Compare each province's median waits with its previous reported year. Missing years are not filled."""
    # The fact table has one row per series and year over a limited year range, so window partitions stay small.
    year_window = Window.partitionBy("province", "indicator").orderBy("data_year")
    series_df = wait_times.filter(
        is_median() & is_joint_replacement() & is_province()
    ).select(
        "province",
        F.col("indicator").alias("procedure_name"),
        "data_year",
        F.col("indicator_result").alias("p50_wait_days"),
        F.lag("indicator_result").over(year_window).alias("prior_year_p50_wait_days"),
    )
    prior_wait = F.col("prior_year_p50_wait_days")
    yoy_change = F.col("p50_wait_days") - prior_wait
    trend_flag = (
        F.when(yoy_change.isNull(), "Baseline Year")
        .when(yoy_change > SIGNIFICANT_CHANGE_DAYS, "Significant Increase")
        .when(yoy_change < -SIGNIFICANT_CHANGE_DAYS, "Significant Decrease")
        .otherwise("Stable")
    )
    return series_df.withColumns(
        {
            "yoy_change_days": yoy_change.cast("decimal(10,2)"),
            "yoy_pct_change": exact_ratio(yoy_change * 100, prior_wait).cast(
                "decimal(14,1)"
            ),
            "trend_flag": trend_flag,
        }
    )


def access_scorecard(wait_times: DataFrame) -> DataFrame:
    """Pivot the four metrics per procedure, province and year, adding the gap to the national median and a rank."""
    metric_aggs = (
        F.max(F.when(F.col("metric") == metric, F.col("indicator_result"))).alias(name)
        for metric, name in _METRIC_COLUMNS.items()
    )
    pivoted_df = materialize(
        wait_times.filter(F.col("metric").isin(*domain.METRICS))
        .groupBy(F.col("indicator").alias("procedure_name"), "province", "data_year")
        .agg(*metric_aggs)
    )
    partition_keys = ["procedure_name", "data_year"]
    provincial_df = pivoted_df.filter(is_province())
    join_key = F.struct(*partition_keys, "p50_wait_days").alias("result")
    national_df = pivoted_df.filter(~is_province()).selectExpr(
        *partition_keys, "p50_wait_days AS national_p50_wait_days"
    )
    # Derive ranks from row counts per distinct wait time to avoid skew from large partitions or many ties.
    counts_df = materialize(
        provincial_df.groupBy(*partition_keys, "p50_wait_days").count()
    )
    cumulative_df = running_totals(
        counts_df,
        partition_keys,
        ["p50_wait_days"],
        {"up_to": "IF(p50_wait_days IS NULL, 0, count)"},
    )
    ranks_df = cumulative_df.join(national_df, partition_keys, "left").select(
        join_key,
        "national_p50_wait_days",
        F.expr("p50_wait_days - national_p50_wait_days AS days_over_national"),
        F.expr(
            "CAST(IF(p50_wait_days IS NULL, NULL, up_to - count + 1) AS int) AS wait_rank"
        ),
    )
    scorecard_df = join_lookups(
        provincial_df.select("*", join_key),
        {"result": materialize(ranks_df)},
        spread_by="province",
    )
    return scorecard_df.drop("result")


def provincial_wait_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hip and knee wait trends by province and year, flagging changes of more than 30 days."""
    return year_on_year_trends(
        accepted_wait_times(read_clean_wait_times(spark, data_dir))
    )


def national_wait_vs_target(
    spark: SparkSession,
    data_dir: str,
    target_days: int = domain.JOINT_REPLACEMENT_TARGET_DAYS,
) -> DataFrame:
    """Compare the latest national median waits for hip and knee replacements with the target."""
    medians_df = national_medians(read_clean_wait_times(spark, data_dir))
    latest_df = deduplicate_by_key(
        medians_df, ["procedure_name"], [-F.col("data_year"), "source_row"]
    )
    median_wait = F.col("p50_wait_days")
    return latest_df.select(
        "procedure_name",
        F.col("data_year").alias("latest_year"),
        median_wait,
        F.lit(target_days).alias("target_days"),
        (median_wait - target_days).cast("decimal(11,2)").alias("days_over_target"),
        (median_wait <= target_days).alias("within_target"),
    )


def procedure_access_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces and compare them with the national median for each procedure and year."""
    return access_scorecard(accepted_wait_times(read_clean_wait_times(spark, data_dir)))
