"""Hypothesis tests, correlations and yearly trends, computed with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio_or_zero
from wardlens.functions.student_t import critical_value, two_sided_p_value
from wardlens.operators.shaping import record, summary_rows, union_labelled
from wardlens.sources.scratch import materialize

# Minimum number of observed years required on each side of a changepoint.
MIN_YEARS_PER_SEGMENT = 2
MIN_FORECAST_YEARS = 3


def welch_test(
    df: DataFrame,
    value_col: str,
    in_first: Column,
    in_second: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's two-sided t-test between the rows matching ``in_first`` and those matching ``in_second``.

    The test statistics are null if a sample has fewer than two values or both have zero variance.
    """
    aggregates = []
    for name, condition in (("first", in_first), ("second", in_second)):
        values = F.when(condition, F.col(value_col))
        aggregates += [
            F.count(values).alias(f"{name}_n"),
            F.avg(values).alias(f"{name}_mean"),
            F.try_divide(F.var_samp(values), F.count(values)).alias(f"{name}_error"),
        ]
    sample_stats_df = df.groupBy(*by).agg(*aggregates)
    t_test_df = sample_stats_df.selectExpr(
        *by,
        "first_n",
        "second_n",
        "first_mean",
        "second_mean",
        "first_mean - second_mean AS mean_difference",
        "try_divide(mean_difference, sqrt(first_error + second_error)) AS t_statistic",
        """try_divide(
               pow(first_error + second_error, 2),
               try_divide(pow(first_error, 2), first_n - 1) + try_divide(pow(second_error, 2), second_n - 1)
           ) AS degrees_of_freedom""",
    )
    return t_test_df.withColumn(
        "p_value", two_sided_p_value(F.col("t_statistic"), F.col("degrees_of_freedom"))
    )


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return each feature's Pearson correlation with the target as ``feature, rows_used, correlation``.

    Expects rows without nulls. The correlation is null if either column is constant.
    """
    target_std = F.stddev_pop(target)

    def correlation(feature: str) -> Column:
        return F.try_divide(
            F.covar_pop(feature, target), F.stddev_pop(feature) * target_std
        )

    results = (
        record(feature=name, rows_used=F.count("*"), correlation=correlation(name))
        for name in features
    )
    return summary_rows(df, results)


def _aggregate_by_year(
    df: DataFrame, by: Sequence[str], year_col: str, value_col: str
) -> DataFrame:
    """Aggregate observations to one row per series and year, with their count, sum and variance."""
    return df.groupBy(*by, F.col(year_col).alias("x")).agg(
        F.count(value_col).alias("n"),
        F.sum(value_col).alias("total"),
        F.var_pop(value_col).alias("variance"),
    )


def yearly_slopes(
    df: DataFrame, by: Sequence[str], year_col: str, value_col: str
) -> DataFrame:
    """Return ``points, first_year, last_year, slope`` per series. The least-squares slope requires two years.

    Decimal values are summed exactly, so a constant series has a slope of exactly 0.
    """
    yearly_df = _aggregate_by_year(df, by, year_col, value_col).selectExpr(
        "*", "CAST(n AS decimal(15,0)) AS w"
    )
    numerator = "sum(w) * sum(x * total) - sum(w * x) * sum(total)"
    denominator = "sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)"
    return yearly_df.groupBy(*by).agg(
        F.sum("n").alias("points"),
        F.min("x").alias("first_year"),
        F.max("x").alias("last_year"),
        F.expr(
            f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double)) AS slope"
        ),
    )


def _summed(by: Sequence[str], term: str) -> Column:
    """Sum ``term`` over each series. A series has one row per year, so the window partitions stay small."""
    return F.sum(F.expr(term)).over(Window.partitionBy(*by))


def _fit_linear_trends(
    yearly_df: DataFrame, by: Sequence[str], min_years: int
) -> DataFrame:
    """Fit a least-squares line per series, adding the centred year ``u`` and each year's mean residual ``miss``."""
    series_sum = partial(_summed, by)
    centred_df = yearly_df.withColumns(
        {
            "years": series_sum("1"),
            "last_x": F.max("x").over(Window.partitionBy(*by)),
            "points": series_sum("n"),
            "u": F.col("x") - series_sum("n * x") / series_sum("n"),
            "mean_y": series_sum("total").cast("double") / series_sum("n"),
            "y": F.expr("CAST(total AS double) / n"),
        }
    )
    year_sum_sq = series_sum("n * u * u")
    fitted_df = centred_df.filter(F.col("years") >= min_years).withColumns(
        {
            "spread": year_sum_sq,
            "slope": series_sum("n * u * (y - mean_y)") / year_sum_sq,
        }
    )
    return fitted_df.withColumn("miss", F.expr("y - mean_y - slope * u"))


def _hinge_term_sql(year_col: str) -> str:
    """Return SQL for the hinge term, orthogonalised so that fitting it leaves the linear coefficients unchanged."""
    return f"(greatest({year_col} - bend, 0) - past_mean - past_slope * ({year_col} - x + u))"


def _fit_piecewise_trends(
    linear_df: DataFrame, by: Sequence[str], bend: Column
) -> DataFrame:
    """Add the slope change ``turn`` at the changepoint year ``bend``, and the resulting ``squared_error``.

    The trend stays linear where ``bend`` is null.
    """
    series_sum = partial(_summed, by)
    hinge = "greatest(x - bend, 0)"
    hinge_sum_sq = series_sum(f"n * pow({_hinge_term_sql('x')}, 2)")
    slope_change = ratio_or_zero(
        series_sum(f"n * {_hinge_term_sql('x')} * miss"), hinge_sum_sq
    )
    return (
        linear_df.withColumn("bend", bend)
        .withColumns(
            {
                "past_mean": series_sum(f"n * {hinge} / points"),
                "past_slope": series_sum(f"n * u * {hinge} / spread"),
            }
        )
        .withColumns({"kink_spread": hinge_sum_sq, "turn": slope_change})
        .withColumn(
            "squared_error",
            series_sum(
                f"n * (variance + pow(miss - turn * {_hinge_term_sql('x')}, 2))"
            ),
        )
    )


def _trend_sql(year_col: str) -> str:
    return f"mean_y + slope * ({year_col} - x + u) + turn * {_hinge_term_sql(year_col)}"


def yearly_forecast(
    df: DataFrame,
    by: Sequence[str],
    year_col: str,
    value_col: str,
    horizon: int = 3,
    confidence: float = 0.95,
    bend: int | None = None,
) -> DataFrame:
    """Return each series' least-squares trend and prediction interval for its observed years and ``horizon`` more.

    The output has ``year, yhat, yhat_lower, yhat_upper, is_forecast``. A series requires three distinct years.
    The trend is linear, or piecewise linear if the changepoint year ``bend`` has two observed years on each side.
    """
    return _forecast(
        _aggregate_by_year(df, by, year_col, value_col),
        by,
        f"last_x + {horizon}",
        confidence,
        bend,
    )


def _forecast(
    yearly_df: DataFrame,
    by: Sequence[str],
    end_year_sql: str,
    confidence: float,
    bend: int | None,
) -> DataFrame:
    changepoint = F.lit(bend).cast("int")
    segment_sizes = (
        F.count_if(in_segment).over(Window.partitionBy(*by))
        for in_segment in (F.col("x") < changepoint, F.col("x") > changepoint)
    )
    linear_df = _fit_linear_trends(yearly_df, by, MIN_FORECAST_YEARS)
    trends_df = _fit_piecewise_trends(
        linear_df,
        by,
        F.when(F.least(*segment_sizes) >= MIN_YEARS_PER_SEGMENT, changepoint),
    )
    dof = F.expr("points - IF(bend IS NULL, 2, 3)")
    fitted_df = trends_df.withColumn(
        "margin", critical_value(dof, confidence) * F.sqrt(F.col("squared_error") / dof)
    )
    extended_df = fitted_df.withColumn(
        "year", F.explode(F.expr(f"sequence(x, IF(x = last_x, {end_year_sql}, x))"))
    )
    hinge_leverage = (
        f"coalesce(try_divide(pow({_hinge_term_sql('year')}, 2), kink_spread), 0)"
    )
    half_width = f"margin * sqrt(1 + 1 / points + pow(year - x + u, 2) / spread + {hinge_leverage})"
    return extended_df.selectExpr(
        *by,
        "year",
        f"{_trend_sql('year')} AS yhat",
        f"yhat - {half_width} AS yhat_lower",
        f"yhat + {half_width} AS yhat_upper",
        "year > last_x AS is_forecast",
    )


def yearly_backtest(
    df: DataFrame,
    by: Sequence[str],
    year_col: str,
    value_col: str,
    bend: int,
    holdout_years: int = 2,
    confidence: float = 0.95,
) -> DataFrame:
    """Backtest each forecast ``method`` against the yearly means of each series' last ``holdout_years`` years.

    The methods are the linear (``straight``) and piecewise (``bent``) trends of :func:`yearly_forecast`, and
    a naive ``last_value`` baseline with no prediction interval. A positive ``bias`` means the forecasts
    were too high. A series requires three training years, and missing years are skipped.
    """
    series_window = Window.partitionBy(*by)
    ranked_df = _aggregate_by_year(df, by, year_col, value_col).withColumns(
        {
            "from_end": F.row_number().over(series_window.orderBy(F.desc("x"))),
            "final_x": F.max("x").over(series_window),
            "actual": F.expr("CAST(total AS double) / n"),
            "observed": _summed(by, "1"),
        }
    )
    yearly_df = materialize(
        ranked_df.filter(F.col("observed") >= holdout_years + MIN_FORECAST_YEARS)
    )
    train_df = yearly_df.filter(f"from_end > {holdout_years}")
    last_train_df = yearly_df.filter(f"from_end = {holdout_years + 1}")
    forecasts = {
        "straight": _forecast(train_df, by, "final_x", confidence, None),
        "bent": _forecast(train_df, by, "final_x", confidence, bend),
        "last_value": last_train_df.selectExpr(
            *by, "explode(sequence(x, final_x)) AS year", "actual AS yhat"
        ),
    }
    holdout_df = yearly_df.filter(f"from_end <= {holdout_years}").selectExpr(
        *by, "x AS year", "actual"
    )
    return (
        union_labelled(forecasts, "method")
        .join(holdout_df, [*by, "year"])
        .groupBy(*by, "method")
        .agg(
            F.min("year").alias("first_tested_year"),
            F.expr("avg(abs(yhat - actual)) AS mae"),
            F.expr("avg(yhat - actual) AS bias"),
            F.expr(
                "avg(int(actual BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9)) AS share_in_interval"
            ),
        )
    )


def yearly_changepoints(
    df: DataFrame,
    by: Sequence[str],
    year_col: str,
    value_col: str,
    horizon: int = 3,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find each series' best changepoint among its observed years, and forecast from that piecewise linear trend.

    Selects the earliest year whose RMSE is within ``tolerance`` of the minimum. A candidate's error reduction
    follows from cumulative sums over the later years, so all candidates are evaluated in one ordered pass.
    """
    series_window = Window.partitionBy(*by)
    suffix_window = series_window.orderBy(F.desc("x")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rank, sum_n, sum_u, sum_uu, sum_residual, sum_u_residual = (
        F.sum(F.expr(term)).over(suffix_window)
        for term in ("1", "n", "n * u", "n * u * u", "n * miss", "n * u * miss")
    )
    knot, num_points = F.col("u"), F.col("points")
    sum_hinge = sum_u - knot * sum_n
    sum_hinge_u = sum_uu - knot * sum_u
    hinge_sum_sq = (
        sum_hinge_u
        - knot * sum_hinge
        - sum_hinge * sum_hinge / num_points
        - sum_hinge_u * sum_hinge_u / F.col("spread")
    )
    is_candidate = rank.between(
        MIN_YEARS_PER_SEGMENT + 1, F.col("years") - MIN_YEARS_PER_SEGMENT
    )
    scored_df = _fit_linear_trends(
        _aggregate_by_year(df, by, year_col, value_col),
        by,
        min_years=2 * MIN_YEARS_PER_SEGMENT + 1,
    ).withColumns(
        {
            "straight_error": _summed(by, "n * (variance + miss * miss)"),
            "gain": F.when(
                is_candidate,
                F.try_divide((sum_u_residual - knot * sum_residual) ** 2, hinge_sum_sq),
            ),
        }
    )
    rmse = F.expr("sqrt(abs(straight_error - gain) / points)")
    flagged_df = scored_df.withColumn(
        "good", rmse <= F.min(rmse).over(series_window) + tolerance
    )
    best_df = _fit_piecewise_trends(
        flagged_df, by, F.min(F.when(F.col("good"), F.col("x"))).over(series_window)
    ).filter("x = bend")
    return best_df.selectExpr(
        *by,
        "points",
        "bend AS bend_year",
        "slope - turn * past_slope AS slope_before",
        "slope_before + turn AS slope_after",
        "sqrt(squared_error / points) AS bent_rmse",
        "sqrt(straight_error / points) AS straight_rmse",
        f"last_x + {horizon} AS forecast_year",
        f"{_trend_sql('forecast_year')} AS forecast",
    )
