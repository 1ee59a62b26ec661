"""Yearly time series of median procedure wait times: levels, changes, trends and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.errors import MissingInputError
from wardlens.functions.arithmetic import exact_mean, percent
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.inference import (
    yearly_backtest,
    yearly_changepoints,
    yearly_forecast,
    yearly_slopes,
)
from wardlens.operators.ordering import number_rows_by_group
from wardlens.operators.shaping import union_labelled
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.sources.scratch import materialize, output_folder
from wardlens.sources.tables import Table

FIRST_YEAR, LAST_YEAR = 2008, 2024

# Elective surgery was largely suspended in this year, so it is excluded from the pre and post trends.
DISRUPTED_YEAR = 2020

# Fitted values below this magnitude are treated as rounding error.
TOLERANCE_DAYS = 0.0001

FORECAST_TABLE = "national_wait_forecast"


def is_median() -> Column:
    """Return a predicate matching median wait records."""
    return F.col("metric") == domain.MEDIAN_METRIC


def is_joint_replacement() -> Column:
    """Return a predicate matching hip and knee replacement records."""
    return F.col("indicator").isin(*domain.JOINT_REPLACEMENTS)


def is_province() -> Column:
    """Return a predicate matching records for a province rather than the whole country."""
    return F.col("province") != domain.COUNTRY


def _medians(
    wait_times_df: DataFrame, level: Column | str, predicate: Column
) -> DataFrame:
    medians_df = wait_times_df.filter(
        is_median() & (F.col("reporting_level") == level) & predicate
    )
    return medians_df.filter(
        all_not_null_sql("indicator", "indicator_result")
    ).selectExpr(
        "source_row",
        "indicator",
        "province",
        "data_year",
        "indicator_result AS p50_wait_days",
    )


def national_medians(wait_times_df: DataFrame) -> DataFrame:
    """Return the national median waits for hip and knee replacements, including restatements."""
    national_df = _medians(
        wait_times_df, "National", is_joint_replacement() & ~is_province()
    )
    return national_df.drop("province").withColumnRenamed("indicator", "procedure_name")


def provincial_medians(wait_times_df: DataFrame) -> DataFrame:
    """Return the province-level median waits for all procedures, including restatements."""
    return _medians(wait_times_df, "Provincial", is_province())


def all_medians(wait_times_df: DataFrame) -> DataFrame:
    """Return the national and province-level median waits for all procedures, including restatements."""
    expected_level = F.when(is_province(), "Provincial").when(
        ~is_province(), "National"
    )
    return _medians(wait_times_df, expected_level, F.lit(True))


def waits_by_year(
    medians_df: DataFrame, procedure: str, years: Sequence[int]
) -> DataFrame:
    """Pivot to one row per province and one ``wait_<year>`` column per year, taking the exact mean of restatements."""
    yearly_df = (
        medians_df.filter(
            (F.col("indicator") == procedure)
            & F.col("data_year").between(min(years), max(years))
        )
        .groupBy("province", "data_year")
        .agg(exact_mean("p50_wait_days").alias("wait"))
    )
    return yearly_df.groupBy("province").agg(
        *(
            F.expr(f"max(IF(data_year = {year}, wait, NULL)) AS wait_{year}")
            for year in years
        )
    )


def provincial_wait_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's hip and knee wait series for line charts, with points numbered chronologically."""
    series_df = materialize(
        provincial_medians(read_clean_wait_times(spark, data_dir)).filter(
            is_joint_replacement()
        )
    )
    ranked_df = number_rows_by_group(
        series_df,
        ["indicator", "province"],
        ["data_year", "source_row"],
        "point_number",
    )
    return ranked_df.withColumn("point_number", F.col("point_number").cast("int"))


def _hip_waits(spark: SparkSession, data_dir: str, years: Sequence[int]) -> DataFrame:
    return waits_by_year(
        provincial_medians(read_clean_wait_times(spark, data_dir)),
        "Hip Replacement",
        years,
    )


def hip_wait_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median hip replacement waits by province and year; unreported years are null."""
    pivot_df = _hip_waits(spark, data_dir, range(FIRST_YEAR, LAST_YEAR + 1))
    return pivot_df.selectExpr(
        "province",
        *(f"CAST({name} AS double) AS {name}" for name in pivot_df.columns[1:]),
    )


def hip_wait_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's change in hip wait from the first year to the last; negative means shorter waits."""
    endpoints_df = _hip_waits(spark, data_dir, (FIRST_YEAR, LAST_YEAR)).dropna()
    first_wait = F.col(f"wait_{FIRST_YEAR}")
    last_wait = F.col(f"wait_{LAST_YEAR}")
    change = (last_wait - first_wait).cast("double")
    return endpoints_df.select(
        "province",
        first_wait.cast("double"),
        last_wait.cast("double"),
        change.alias("change_days"),
        percent(change, first_wait).alias("pct_change"),
    )


def national_wait_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the national trend slopes, in days per year, before and after the disrupted year."""
    year, slope = F.col("data_year"), F.col("slope")
    series_df = (
        national_medians(read_clean_wait_times(spark, data_dir))
        .filter(year != DISRUPTED_YEAR)
        .withColumn("period", F.when(year < DISRUPTED_YEAR, "pre").otherwise("post"))
    )
    return (
        yearly_slopes(
            series_df, ["procedure_name", "period"], "data_year", "p50_wait_days"
        )
        .withColumn(
            "direction", F.when(slope > 0, "increasing").when(slope <= 0, "decreasing")
        )
        .withColumnRenamed("slope", "slope_days_per_year")
    )


def national_wait_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write three-year national hip and knee wait forecasts, with 95% intervals, for the dashboard.

    The trend allows a changepoint in the disrupted year, so the forecast extrapolates from the years since then.
    """
    series_df = national_medians(read_clean_wait_times(spark, data_dir))
    forecast_df = yearly_forecast(
        series_df, ["procedure_name"], "data_year", "p50_wait_days", bend=DISRUPTED_YEAR
    )
    return Table(spark, out_dir, FORECAST_TABLE).replace(forecast_df)


def read_forecast(
    spark: SparkSession, out_dir: str, procedure: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the stored national forecast as (fitted history, predictions), optionally filtered to one procedure."""
    table = Table(spark, out_dir, FORECAST_TABLE)
    if not table.exists():
        raise MissingInputError(
            f"No forecast is stored at {table.location}; run national_wait_forecast first."
        )
    df = (
        table.read()
        if procedure is None
        else table.read().filter(F.col("procedure_name") == procedure)
    )
    return df.filter("NOT is_forecast"), df.filter("is_forecast")


def forecast_outlook(
    spark: SparkSession,
    out_dir: str,
    target_days: int = domain.JOINT_REPLACEMENT_TARGET_DAYS,
) -> DataFrame:
    """Report the endpoints and years above target for the stored history and forecast, without refitting."""
    history_df, forecast_df = read_forecast(spark, out_dir)
    df = union_labelled(
        {
            "history": history_df.drop("yhat_lower", "yhat_upper"),
            "forecast": forecast_df,
        },
        "segment",
    )
    return df.groupBy("procedure_name", "segment").agg(
        F.count("*").cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("yhat", "year").alias("first_yhat"),
        *(
            F.max_by(name, "year").alias(f"last_{name}")
            for name in ("yhat", "yhat_lower", "yhat_upper")
        ),
        F.lit(target_days).alias("target_days"),
        F.count_if(F.col("yhat") > target_days).cast("int").alias("years_over_target"),
    )


def stored_forecast_outlook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the national forecast, then read it back and compare its history and predictions with the target."""
    out_dir = output_folder(spark, out_dir)
    national_wait_forecast(spark, data_dir, out_dir)
    return forecast_outlook(spark, out_dir)


def wait_trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the changepoint year in each national and provincial wait series and forecast from the trend after it."""
    series_df = all_medians(read_clean_wait_times(spark, data_dir))
    fit_df = yearly_changepoints(
        series_df, ["indicator", "province"], "data_year", "p50_wait_days"
    )
    double_cols = (name for name, dtype in fit_df.dtypes if dtype == "double")
    result_df = fit_df.withColumns(
        {
            col: F.expr(f"IF(abs({col}) < {TOLERANCE_DAYS}D, 0, {col})")
            for col in double_cols
        }
    )
    return result_df.withColumnRenamed("forecast", "forecast_days")


def wait_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each forecasting method on the last two years of every wait series, reporting errors in days."""
    series_df = all_medians(read_clean_wait_times(spark, data_dir))
    return yearly_backtest(
        series_df,
        ["indicator", "province"],
        "data_year",
        "p50_wait_days",
        DISRUPTED_YEAR,
    )


def provincial_wait_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-year linear forecasts, with 95% intervals, for every province and procedure."""
    series_df = provincial_medians(read_clean_wait_times(spark, data_dir))
    return yearly_forecast(
        series_df, ["indicator", "province"], "data_year", "p50_wait_days"
    )
