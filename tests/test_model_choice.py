"""Test the model selection jobs on synthetic data where the better model is known."""

from datetime import date, timedelta

from pytest import approx

from tests import made_up
from wardlens.plans.analysis.wait_series import wait_forecast_backtest
from wardlens.plans.readmission.history import readmission_history_model


def test_backtest_holds_out_last_two_years(spark, tmp_path):
    series = {
        # The linear fit for 2018 to 2022 is constant at 108.
        "Peak": zip(range(2018, 2025), (100, 110, 120, 110, 100, 90, 80)),
        # The linear fit predicts 70 for 2016 and 100 for 2019, where the two observations average 120.
        "Gaps": [
            (2010, 10),
            (2011, 20),
            (2012, 30),
            (2016, 70),
            (2019, 110),
            (2019, 130),
        ],
        "Short": zip(range(2021, 2025), (1, 2, 3, 4)),
    }
    points = [
        (province, year, days)
        for province, waits in series.items()
        for year, days in waits
    ]
    wait_times = [
        made_up.make_wait_time(
            i, province=province, data_year=str(year), indicator_result=str(days)
        )
        for i, (province, year, days) in enumerate(points)
    ]
    rows = wait_forecast_backtest(
        spark, made_up.write_raw_tables(tmp_path, figures=wait_times)
    ).collect()
    assert {row[1:3]: row[3:] for row in rows} == {
        ("Peak", "bent"): approx((2023, 0, 0, 1), abs=1e-9),
        ("Peak", "straight"): approx((2023, 23, 23, 1)),
        ("Peak", "last_value"): (2023, 15, 15, None),
        ("Gaps", "bent"): approx((2016, 10, -10, 0.5)),
        ("Gaps", "straight"): approx((2016, 10, -10, 0.5)),
        ("Gaps", "last_value"): (2016, 65, -65, None),
    }


def test_history_features_improve_auc_on_otherwise_identical_stays(spark, tmp_path):
    single_stays = [(f"Visitor {i}", 0) for i in range(300)]
    weekly_stays = [(f"Regular {i}", week) for i in range(5) for week in range(30)]
    stay_dates = [
        (name, str(date(2023, 1, 2) + timedelta(weeks=week)))
        for name, week in single_stays + weekly_stays
    ]
    admissions = [
        made_up.make_admission(i, name=name, date_of_admission=day, discharge_date=day)
        for i, (name, day) in enumerate(stay_dates)
    ]
    data_dir = made_up.write_raw_tables(tmp_path, admissions=admissions)
    baseline, with_history = sorted(
        readmission_history_model(spark, data_dir).collect()
    )
    assert baseline[:4] == ("stay_only", 29, 61, 0.5)
    assert with_history[:3] == ("with_history", 29, 61) and with_history.roc_auc > 0.9


def test_empty_input_returns_empty_results(spark, empty_data):
    assert wait_forecast_backtest(spark, empty_data).isEmpty()
    assert readmission_history_model(spark, empty_data).isEmpty()
