"""Test forecasts and sketches against direct calculations, since they have no SQL reference results."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.comparing import get_reference_pdf
from wardlens.plans.analysis import wait_series
from wardlens.plans.analysis.admissions import approx_billing_quartiles
from wardlens.plans.analysis.profiles import approx_column_cardinality
from wardlens.sources.raw import ADMISSIONS


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def t_quantile_975(dof: int) -> float:
    """Compute the 0.975 quantile of Student's t-distribution by numerical integration.

    With t = sqrt(dof) tan(a), the density is proportional to cos(a)^(dof - 1).
    """
    angles = np.linspace(0, math.pi / 2, 200_001)
    cum_mass = np.cumsum(np.cos((angles[1:] + angles[:-1]) / 2) ** (dof - 1))
    return math.sqrt(dof) * math.tan(
        np.interp(0.95, cum_mass / cum_mass[-1], angles[1:])
    )


def terms(years, bend):
    """Build the design matrix for a linear trend, piecewise if a changepoint year ``bend`` is given."""
    years = np.atleast_1d(years)
    return np.column_stack(
        [
            np.ones(len(years)),
            years - 2016,
            *([np.maximum(years - bend, 0)] if bend else []),
        ]
    )


def assert_forecasts(
    result_df, medians_pdf: pd.DataFrame, group_cols: list[str], bend=None
):
    expected = {}
    for key, series in medians_pdf.groupby(group_cols):
        x, y = series.data_year.to_numpy(float), series.indicator_result.to_numpy(float)
        if len(set(x)) < 3:
            continue
        changepoint = (
            bend
            if bend and min(len(set(x[x < bend])), len(set(x[x > bend]))) >= 2
            else None
        )
        pinv = np.linalg.pinv(terms(x, changepoint))
        dof = len(x) - len(pinv)
        margin = t_quantile_975(dof) * math.sqrt(
            ((y - terms(x, changepoint) @ pinv @ y) ** 2).sum() / dof
        )
        for year in {*x, *(x.max() + horizon for horizon in (1, 2, 3))}:
            (weights,) = terms(year, changepoint) @ pinv
            trend = weights @ y
            half_width = margin * math.sqrt(1 + weights @ weights)
            expected[*key, year, year > x.max()] = pytest.approx(
                (trend, trend - half_width, trend + half_width)
            )
    assert {
        (*row[:-4], row.is_forecast): row[-4:-1] for row in result_df.collect()
    } == expected


def get_median_wait_times(data_dir):
    return get_reference_pdf("ingest_wait_times", data_dir).query(
        "metric == '50th Percentile' and indicator_result.notna()"
    )


def test_provincial_forecasts(spark, data_dir):
    medians_pdf = get_median_wait_times(data_dir).query(
        "reporting_level == 'Provincial' and province != 'Canada'"
    )
    assert_forecasts(
        wait_series.provincial_wait_forecasts(spark, data_dir),
        medians_pdf,
        ["indicator", "province"],
    )


def test_national_forecast(spark, data_dir):
    medians_pdf = get_reference_pdf("national_medians", data_dir).rename(
        columns={"p50_wait_days": "indicator_result"}
    )
    assert_forecasts(
        wait_series.national_wait_forecast(spark, data_dir),
        medians_pdf,
        ["procedure_name"],
        bend=2020,
    )


def test_changepoints_match_brute_force_search(spark, data_dir):
    medians_pdf = get_median_wait_times(data_dir).dropna(subset="province")
    medians_pdf = medians_pdf[
        medians_pdf.reporting_level
        == np.where(medians_pdf.province == "Canada", "National", "Provincial")
    ]
    expected = {}
    for key, series in medians_pdf.groupby(["indicator", "province"]):
        x, y = series.data_year.to_numpy(float), series.indicator_result.to_numpy(float)
        if not (candidates := sorted(set(x))[2:-2]):
            continue
        fits = {
            year: np.linalg.lstsq(terms(x, year), y)[0] for year in [None, *candidates]
        }
        rmse = {
            year: math.sqrt(((terms(x, year) @ fit - y) ** 2).mean())
            for year, fit in fits.items()
        }
        changepoint = next(
            year for year in candidates if rmse[year] <= min(rmse.values()) + 0.001
        )
        (_, slope, slope_change), (forecast,) = (
            fits[changepoint],
            terms(x.max() + 3, changepoint) @ fits[changepoint],
        )
        metrics = (
            len(x),
            changepoint,
            slope,
            slope + slope_change,
            rmse[changepoint],
            rmse[None],
            x.max() + 3,
            forecast,
        )
        expected[key] = pytest.approx(metrics, rel=1e-6, abs=1e-4)
    assert {
        row[:2]: row[2:]
        for row in wait_series.wait_trend_changepoints(spark, data_dir).collect()
    } == expected


def test_linear_series_is_extrapolated_and_saved(spark, tmp_path):
    national = {"province": "Canada", "reporting_level": "National"}
    waits = {"2020": "100", "2021": "105", "2024": "120"}
    rows = [
        made_up.make_wait_time(
            int(year), data_year=year, indicator_result=waits[year], **national
        )
        for year in waits
    ]
    wait_series.national_wait_forecast(
        spark, made_up.write_raw_tables(tmp_path, figures=rows), tmp_path / "out"
    )
    history_df, forecast_df = wait_series.read_forecast(
        spark, tmp_path / "out", "Hip Replacement"
    )
    assert sorted(row.year for row in history_df.collect()) == [2020, 2021, 2024]
    forecast_rows = sorted(
        forecast_df.select("year", "yhat_lower", "yhat_upper").collect()
    )
    np.testing.assert_allclose(
        forecast_rows, [(2025, 125, 125), (2026, 130, 130), (2027, 135, 135)]
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    admissions_pdf = pd.read_parquet(ADMISSIONS.location(data_dir))
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == ADMISSIONS.source_columns
    for column, non_null_count, distinct_count in estimates:
        assert non_null_count == admissions_pdf[column].count()
        assert distinct_count == pytest.approx(
            admissions_pdf[column].nunique(), rel=0.03
        )


def test_quartile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    admissions_pdf = get_reference_pdf("ingest_admissions", data_dir).dropna(
        subset=["hospital", "billing_amount"]
    )
    bills = {
        hospital: sorted(amounts)
        for hospital, amounts in admissions_pdf.groupby("hospital").billing_amount
    }
    estimates = approx_billing_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(bills)
    for row in estimates:
        values = bills[row.hospital]
        assert (row.bills, row.min_billing, row.max_billing) == (
            len(values),
            values[0],
            values[-1],
        )
        for q, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                estimate
                in values[
                    math.floor((q - 0.005) * len(values)) : math.ceil(
                        (q + 0.005) * len(values)
                    )
                ]
            )
