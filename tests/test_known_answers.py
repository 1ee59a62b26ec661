"""Known-answer tests that run jobs on small synthetic datasets, with hand-computed results at boundary values."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tests import made_up
from tests.made_up import (
    make_admission,
    make_wait_time,
    make_scoring_request,
    make_visit,
)
from wardlens.catalog import JOBS
from wardlens.errors import MissingInputError
from wardlens.functions.clinical import assign_band
from wardlens.plans.analysis.wait_series import forecast_outlook
from wardlens.plans.readmission import monitoring
from wardlens.plans.readmission.risk import RISK_TIERS
from wardlens.sources import raw

NATIONAL = {"province": "Canada", "reporting_level": "National"}
HIP, KNEE = "Hip Replacement", "Knee Replacement"


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Run a job on valid default rows with the given overrides and return the selected columns as sorted tuples."""

    def run_job(
        job,
        *columns,
        admissions=(),
        visits=(),
        figures=(),
        where="true",
        **other_tables,
    ):
        data_dir = made_up.write_raw_tables(
            tmp_path_factory.mktemp("known"),
            admissions=[
                make_admission(i, **overrides)
                for i, overrides in enumerate(admissions, 1)
            ],
            visits=[
                make_visit(i, **overrides) for i, overrides in enumerate(visits, 1)
            ],
            figures=[
                make_wait_time(i, **overrides) for i, overrides in enumerate(figures, 1)
            ],
            **other_tables,
        )
        rows = (
            JOBS[job](spark, data_dir).filter(where).select(*columns or "*").collect()
        )
        tuples = (
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        )
        return sorted(tuples, key=lambda row: [(value is None, value) for value in row])

    return run_job


def make_stay(admitted, discharged, **overrides):
    return {
        "date_of_admission": admitted and f"2023-{admitted}",
        "discharge_date": discharged and f"2023-{discharged}",
    } | overrides


def make_yearly_waits(days_by_year, **overrides):
    return [
        {"data_year": str(year), "indicator_result": str(days)} | overrides
        for year, days in days_by_year.items()
    ]


def test_admissions_ingest_report_metrics(answer):
    rows = [
        make_stay("03-01", "03-05", billing_amount=100.0),
        make_stay("04-01", None, billing_amount=-0.004),
        make_stay("02-30", "03-05", billing_amount=None),
        make_stay("03-05", "03-01", billing_amount=-50.0),
        make_stay("01-01", "01-02", billing_amount=-7.5),
    ]
    expected = (5, 1, 1, 1, 1, -7.5, 3, date(2023, 3, 1), date(2023, 4, 1), 50.0, 4.0)
    assert answer("admissions_ingest_report", admissions=rows) == [expected]


def test_er_ingest_report_metrics(answer):
    rows = [
        {"time_to_doctor_min": 30, "total_wait_time_min": 40},
        {
            "time_to_doctor_min": 31,
            "total_wait_time_min": -1,
            "visit_datetime": "2024-02-29 23:59:59",
        },
        {"time_to_doctor_min": -1, "time_to_triage_min": -2, "total_wait_time_min": 60},
        {
            "time_to_doctor_min": 2,
            "urgency_level": "Critical",
            "total_wait_time_min": 20,
        },
        {"time_to_registration_min": -1, "visit_datetime": "2023-02-29 10:00:00"},
    ]
    expected = (
        5,
        1,
        4,
        0,
        1,
        1,
        1,
        date(2023, 3, 1),
        date(2024, 2, 29),
        40.0,
        21.0,
        1,
        25.0,
    )
    assert answer("er_ingest_report", visits=rows) == [expected]


def test_wait_times_ingest_report_metrics(answer):
    rows = [
        *make_yearly_waits({2010: 5, "2019FY": 5, 2012: "n/a"}),
        {"province": " EASTMARK"},
        {"indicator": None, **NATIONAL},
    ]
    assert answer("wait_times_ingest_report", figures=rows) == [
        (5, 1, 4, 2010, 2015, 2, 1, 1, 25.0)
    ]


DATA_QUALITY_ROWS = {
    "admissions": [
        {"age": 120, "doctor": "d" * 200},
        {"age": 121, "gender": None, "name": "Never Plausible"},
        {"blood_type": "c+", "hospital": None, "doctor": "d" * 201},
        {"blood_type": " C+", "discharge_date": "2024-03-01"},
    ],
    "visits": [
        {"total_wait_time_min": 1440},
        {"visit_id": "V1", "total_wait_time_min": 1441, "facility_beds": -1},
        {"season": "monsoon", "patient_satisfaction": 0, "region": None},
    ],
    "figures": [
        *make_yearly_waits({2008: 0, 2024: 1, 2025: -1}),
        {"metric": "mean", "province": None},
    ],
}


@pytest.mark.parametrize(
    "job, failures",
    [
        (
            "admissions_quality_suite",
            [
                ("age", "max", 1, False, 121),
                ("blood_type", "in_set", 2, False, None),
                ("gender", "in_set", 1, False, None),
                ("gender", "not_null", 1, False, None),
                ("length_of_stay_days", "max", 1, False, 366),
            ],
        ),
        (
            "er_quality_suite",
            [
                ("patient_satisfaction", "min", 1, False, 0),
                ("region", "not_null", 1, False, None),
                ("season", "in_set", 1, False, None),
                ("total_wait_time_min", "max", 1, False, 1441),
                ("visit_id", "unique", 1, False, None),
            ],
        ),
        (
            "wait_times_quality_suite",
            [
                ("data_year", "max", 1, False, 2025),
                ("indicator_result", "min", 1, False, -1),
                ("metric", "in_set", 1, False, None),
                ("province", "not_null", 1, False, None),
            ],
        ),
        (
            "foreign_key_audit",
            [
                ("fact_admissions", "hospital_id", 4, 1, 1, False),
                ("fact_admissions", "patient_id", 4, 1, 0, False),
                ("fact_er_visits", "region_id", 3, 1, 1, False),
                ("fact_provincial_wait_times", "region_id", 4, 1, 1, False),
            ],
        ),
        (
            "warehouse_constraint_audit",
            [
                ("admissions", "doctor", "max_length", 1, False),
                ("admissions", "hospital", "not_null", 1, False),
                ("er_visits", "facility_beds", "non_negative", 1, False),
            ],
        ),
    ],
)
def test_only_violated_checks_fail(answer, job, failures):
    assert answer(job, where="NOT passed", **DATA_QUALITY_ROWS) == failures


def test_failed_rows_list_all_violated_checks(answer):
    assert answer("quality_failed_rows", **DATA_QUALITY_ROWS) == [
        ("admissions", 2, "age:max,gender:in_set,gender:not_null", 3),
        ("admissions", 3, "blood_type:in_set", 1),
        ("admissions", 4, "blood_type:in_set,length_of_stay_days:max", 2),
        ("er_visits", 2, "total_wait_time_min:max,visit_id:unique", 2),
        ("er_visits", 3, "patient_satisfaction:min,region:not_null,season:in_set", 3),
        ("wait_times", 3, "data_year:max,indicator_result:min", 2),
        ("wait_times", 4, "metric:in_set,province:not_null", 2),
    ]


def test_unexpected_values_are_counted_after_cleaning(answer):
    assert answer("quality_unexpected_values", **DATA_QUALITY_ROWS) == [
        ("admissions", "blood_type", "C+", 2, 3),
        ("er_visits", "season", "Monsoon", 1, 3),
        ("wait_times", "metric", "mean", 1, 4),
    ]


def test_landing_file_check_reports_missing_columns_and_malformed_rows(answer):
    header = "Reporting level,Province,Region,Indicator,Metric,Data year,Unit of measurement,Indicator result"
    files = {
        "good.csv": [
            "A title",
            header,
            'a,"b,c",d,e,f,g,h,i',
            "too,few",
            "",
            'a,"unclosed,c,d,e,f,g,h',
        ],
        "short.csv": [
            "A title",
            header.replace("Region,", "").replace("Metric,", ""),
            "a,b,c,d,e,f",
        ],
    }
    numbered_lines = enumerate(
        (name, text) for name, lines in files.items() for text in lines
    )
    lines = [
        {"line_id": i, "feed": "wait_times", "file_name": name, "line_text": text}
        for i, (name, text) in numbered_lines
    ]
    assert answer("landing_file_check", lines=lines) == [
        ("wait_times", "good.csv", "", True, 4, 1, 3),
        ("wait_times", "short.csv", "metric,region", False, 1, 0, None),
    ]


def test_reports_duplicate_wait_times_at_same_grain(answer):
    rows = [
        {},
        {},
        {"reporting_level": "regional", "indicator_result": "90"},
        {"indicator_result": "--"},
    ]
    duplicates = answer(
        "wait_grain_duplicates", figures=rows + make_yearly_waits({2016: 1})
    )
    assert duplicates == [
        (HIP, "Eastmark", 2015, "50th Percentile", 4, 3, 1, 2, 90, 100)
    ]


def test_er_rating_changes_when_mean_wait_exceeds_60_and_120_minutes(answer):
    waits_by_region = {
        "A": [59, 61],
        "B": [60] * 20 + [61],
        "C": [120],
        "D": [120] * 20 + [121],
    }
    rows = [
        {"region": region, "total_wait_time_min": wait}
        for region, waits in waits_by_region.items()
        for wait in waits
    ]
    assert answer(
        "er_performance_by_region",
        "region",
        "avg_total_wait_min",
        "performance_rating",
        visits=rows,
    ) == [
        ("A", 60, "Good"),
        ("B", 60, "Acceptable"),
        ("C", 120, "Acceptable"),
        ("D", 120, "Needs Improvement"),
    ]


def test_billing_rank_ties_use_unrounded_means(answer):
    bills = {
        "Asthma": [10.0, 30.0],
        "Cancer": [20.0],
        "Diabetes": [20.0, 20.0, 20.01],
        "Obesity": [5.0],
    }
    rows = [
        {"medical_condition": name, "billing_amount": amount}
        for name, amounts in bills.items()
        for amount in amounts
    ]
    columns = "condition_name", "avg_billing_cad", "billing_rank_within_type"
    ranks = answer("billing_by_condition", *columns, admissions=rows)
    assert ranks == [
        ("Asthma", 20, 2),
        ("Cancer", 20, 2),
        ("Diabetes", 20, 1),
        ("Obesity", 5, 4),
    ]


def test_yoy_change_is_significant_only_above_30_days(answer):
    rows = make_yearly_waits({2010: 100, 2011: 130, 2012: 100, 2014: 130.01, 2015: 100})
    columns = "data_year", "yoy_change_days", "yoy_pct_change", "trend_flag"
    assert answer("provincial_wait_trends", *columns, figures=rows) == [
        (2010, None, None, "Baseline Year"),
        (2011, 30, 30, "Stable"),
        (2012, -30, -23.1, "Stable"),
        (2014, 30.01, 30, "Significant Increase"),
        (2015, -30.01, -23.1, "Significant Decrease"),
    ]


def test_risk_profile_requires_100_stays_and_flags_five_points_above_average(answer):
    counts_by_age = {
        10: (100, 25),
        20: (100, 24),
        40: (100, 20),
        60: (101, 20),
        80: (99, 11),
    }
    rows = [
        {
            "name": f"Aged {age}",
            "age": age,
            "test_results": "Abnormal" if i < abnormal_count else "Normal",
        }
        for age, (stay_count, abnormal_count) in counts_by_age.items()
        for i in range(stay_count)
    ]
    columns = "age_group", "overall_pct_abnormal", "pct_points_vs_average", "risk_tier"
    assert answer("patient_risk_profile", *columns, admissions=rows) == [
        ("0-17", 20, 5, "High Risk"),
        ("18-34", 20, 4, "Above Average"),
        ("35-54", 20, 0, "Above Average"),
        ("55-74", 20, -0.2, "Normal Range"),
    ]


OPERATIONS_ROWS = {
    "admissions": [
        make_stay("03-01", "03-04"),
        make_stay("03-04", "03-04", hospital="South Clinic", age=None),
        make_stay("03-01", "03-06", name="Bo Reed", billing_amount=500.0),
        make_stay("03-02", "03-06", name="Never Plausible", age=None),
    ],
    "visits": [
        {},
        {"visit_id": "V1", "total_wait_time_min": 999},
        {"time_to_doctor_min": 31, "total_wait_time_min": 45},
    ],
}


def test_readmissions_are_attributed_to_discharging_hospital(answer):
    assert answer("hospital_scorecard", **OPERATIONS_ROWS) == [
        ("North Clinic", "both", 2, 2, 1500, 1, 50, 2, 40, 50),
        ("South Clinic", "admissions", 1, 1, 1000, 0, 0, 0, None, None),
    ]


def test_bed_occupancy_excludes_discharge_date(answer):
    assert answer("daily_patient_flow", **OPERATIONS_ROWS) == [
        (date(2023, 3, 1), False, 2, 0, 2, 2),
        (date(2023, 3, 2), False, 0, 0, 2, 0),
        (date(2023, 3, 4), True, 1, 2, 1, 0),
        (date(2023, 3, 6), False, 0, 1, 0, 0),
    ]


def test_box_plot_outliers_are_strictly_outside_iqr_fences(answer):
    values = 3, 9, 10, 11, 12, 13, 14, 15, 20
    rows = [
        make_stay("03-01", f"03-{1 + value:02}", billing_amount=float(value))
        for value in values
    ]
    expected_stats = (9, 10, 12, 14, 9, 20, 1)
    assert answer("billing_box_by_admission_type", admissions=rows) == [
        ("Urgent", *expected_stats)
    ]
    assert answer("stay_length_box_by_condition", admissions=rows) == [
        ("Asthma", *expected_stats)
    ]


def test_kernel_density_estimate_of_two_wait_times(answer):
    rows = [
        {"total_wait_time_min": 10},
        {"total_wait_time_min": 20},
        {"urgency_level": "Low"},
    ]
    curve = answer("er_wait_density_by_urgency", visits=rows)
    bandwidth = math.sqrt(50) * 2**-0.2
    endpoint_density = (math.exp(-2) + math.exp(-((2 + 10 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    assert len(curve) == 100
    assert curve[0] == approx(
        ("Medium", 0, bandwidth, 10 - 2 * bandwidth, endpoint_density)
    )
    assert curve[-1] == approx(
        ("Medium", 99, bandwidth, 20 + 2 * bandwidth, endpoint_density)
    )


def test_restated_hip_waits_are_averaged(answer):
    rows = (
        make_yearly_waits({2008: 70, 2024: 60})
        + make_yearly_waits({2008: 90})
        + make_yearly_waits({2008: 0, 2024: 5}, province="Northfold")
    )
    rows += make_yearly_waits({2010: 7}, province="Westmere") + make_yearly_waits(
        {2008: 1, 2024: 1}, **NATIONAL
    )
    rows += make_yearly_waits({2024: 9}, indicator=KNEE)
    assert answer("hip_wait_change", figures=rows) == [
        ("Eastmark", 80, 60, -20, -25),
        ("Northfold", 0, 5, 5, None),
    ]
    pivoted = answer(
        "hip_wait_pivot", "province", "wait_2008", "wait_2010", figures=rows
    )
    assert pivoted == [
        ("Eastmark", 80, None),
        ("Northfold", 0, None),
        ("Westmere", None, 7),
    ]


def test_slopes_exclude_2020_and_zero_slope_is_not_increasing(answer):
    rows = make_yearly_waits(
        {2017: 100, 2019: 106, 2020: 500, 2021: 90, 2022: 90}, **NATIONAL
    )
    assert answer(
        "national_wait_slopes",
        figures=rows + make_yearly_waits({2021: 5}, indicator=KNEE, **NATIONAL),
    ) == [
        (HIP, "post", 2, 2021, 2022, 0, "decreasing"),
        (HIP, "pre", 2, 2017, 2019, 3, "increasing"),
        (KNEE, "post", 1, 2021, 2021, None, None),
    ]


RISE_THEN_FALL = {
    2016: 170,
    2017: 180,
    2019: 200,
    2020: 210,
    2021: 204,
    2022: 198,
    2023: 192,
}


def test_forecast_extrapolates_trend_since_2020(answer):
    forecast, history = answer(
        "stored_forecast_outlook", figures=make_yearly_waits(RISE_THEN_FALL, **NATIONAL)
    )
    assert history == approx(
        (HIP, "history", 7, 2016, 2023, 170, 192, None, None, 182, 5)
    )
    assert forecast == approx(
        (HIP, "forecast", 3, 2024, 2026, 186, 174, 174, 174, 182, 1)
    )


def test_missing_forecast_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="run national_wait_forecast first"):
        forecast_outlook(spark, str(tmp_path))


def test_detects_changepoint_and_uses_first_candidate_for_linear_series(answer):
    rows = make_yearly_waits(RISE_THEN_FALL, **NATIONAL) + make_yearly_waits(
        {year: year - 2000 for year in range(2010, 2017)}
    )
    rows += make_yearly_waits(dict.fromkeys(range(2010, 2014), 1), province="Too Short")
    piecewise, linear = answer("wait_trend_changepoints", figures=rows)
    assert piecewise[:7] + piecewise[8:] == approx(
        (HIP, "Canada", 7, 2020, 10, -6, 0, 2026, 174)
    )
    assert linear == approx((HIP, "Eastmark", 7, 2012, 1, 1, 0, 0, 2019, 19))


def test_readmission_window_is_0_to_30_days_inclusive(answer):
    rows = [
        make_stay("01-01", "01-05"),
        make_stay("01-05", "01-10", name=" ADA quill"),
        make_stay("02-09", "02-10"),
    ]
    rows += [
        make_stay("03-13", "03-20"),
        make_stay("03-19", "03-21"),
        make_stay(None, None),
        *[make_stay("01-01", "01-01", name=None)] * 2,
    ]
    labels = answer(
        "readmission_labels",
        "admission_id",
        "days_to_readmission",
        "readmitted_30d",
        admissions=rows,
    )
    assert labels == [
        (1, 0, 1),
        (2, 30, 1),
        (3, 31, 0),
        (4, -1, 0),
        *((i, None, 0) for i in (5, 6, 7, 8)),
    ]


def test_history_features_only_use_stays_discharged_by_admission_date(answer):
    rows = [
        make_stay("01-01", "01-05"),
        make_stay("01-05", "01-05", medical_condition="Cancer"),
        make_stay("01-05", "06-01"),
    ]
    rows += [make_stay("01-08", None), make_stay("01-09", "01-09", name=None)]
    assert answer("patient_history_features", admissions=rows) == [
        (1, 0, 0, 0, None, 0),
        (2, 1, 4, 1, 0, 0),
        (3, 1, 4, 1, 0, 0),
        (4, 2, 4, 2, 3, 2),
        (5, None, None, None, None, None),
    ]


def test_risk_tiers_begin_at_15_and_30_percent(spark):
    values_sql = "(0.1499D, 0), (0.15D, 0), (0.2999D, 1), (0.3D, 1)"
    scored_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} t(probability, readmitted_30d)"
    )
    tiers = [
        tier
        for (tier,) in scored_df.select(
            assign_band("probability", RISK_TIERS)
        ).collect()
    ]
    assert tiers == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk"]
    assert list(
        map(
            tuple,
            monitoring.calibration(scored_df.offset(1)).orderBy("tier_order").collect(),
        )
    ) == [
        ("Low Risk", 1, 0, 0, 0, None, None, None),
        approx(("Medium Risk", 2, 2, 1, 200 / 3, 0.22495, 0.5, -0.27505)),
        approx(("High Risk", 3, 1, 1, 100 / 3, 0.3, 1, -0.7)),
    ]


def test_fairness_gaps_use_exclusive_decision_threshold(spark):
    values_sql = "('F', 0.51D, 1), ('F', 0.5D, 1), ('F', 0.9D, 0), ('M', 0.1D, 0), ('M', 0.2D, 0), ('M', 0.3D, 0)"
    scored_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} t(gender, probability, readmitted_30d)"
    ).selectExpr(
        "*",
        "struct(gender, 'any' AS age_group, 'any' AS insurance_provider) AS attributes",
    )
    assert sorted(map(tuple, monitoring.fairness(scored_df).collect()))[:3] == [
        ("age_group", "any", 6, 2, 1, 1, 3, 1, 1 / 3, 0.5, 0.5, 0.25, 0, 0),
        ("gender", "F", 3, 2, 1, 1, 0, 1, 2 / 3, 0.5, 0.5, 1, 0, 0.75),
        ("gender", "M", 3, 0, 0, 0, 3, 0, 0, None, None, 0, None, -0.25),
    ]


@pytest.mark.parametrize(
    "job",
    [
        "readmission_calibration",
        "readmission_fairness_audit",
        "er_wait_visit_explanations",
    ],
)
def test_reports_are_empty_without_a_model(answer, job):
    assert answer(job, admissions=[{}], visits=[{}]) == []


def test_drift_includes_missing_and_unseen_buckets(answer):
    requests = [
        make_scoring_request(1),
        make_scoring_request(1),
        make_scoring_request(2, gender="female"),
        make_scoring_request(3, requested_at=datetime(2025, 2, 1), age=41),
    ]
    training_rows = [{}, {"gender": "Male"}]
    report = answer(
        "scoring_drift_report",
        admissions=training_rows,
        requests=requests,
        where="feature IN ('age', 'gender')",
    )
    missing_bucket_psi = 0.4999 * math.log(5000)
    assert report == [
        ("2025-01", "age", 2, 0, 0),
        approx(("2025-01", "gender", 2, 1, 2 * missing_bucket_psi)),
        approx(("2025-02", "age", 1, 0, 2 * 0.9999 * math.log(10_000))),
        approx(("2025-02", "gender", 1, 0, missing_bucket_psi + 0.5 * math.log(2))),
    ]


def test_outcome_counts_sum_to_visit_count(answer):
    rows = [
        {"patient_outcome": " ADMITTED", "patient_satisfaction": 1},
        {"patient_outcome": "left without being seen"},
    ]
    rows += [
        {"patient_outcome": None, "patient_satisfaction": None},
        {},
        {"visit_id": "V1"},
    ]
    assert answer("er_outcomes_by_wait", visits=rows) == [
        ("Medium", "Moderate (31-120 min)", 4, 1, 1, 1, 1, 25, 3, 3)
    ]


def test_provinces_with_equal_waits_share_a_rank(answer):
    medians = {"A": "80", "B": "80", "C": "120", "D": "n/a", "Canada": "100"}
    rows = [
        {"province": name, "indicator_result": days} for name, days in medians.items()
    ]
    rows += [
        {"province": "A", "metric": "Volume", "indicator_result": "7"},
        {"province": "A", "data_year": "2016"},
    ]
    columns = (
        "province",
        "data_year",
        "volume",
        "national_p50_wait_days",
        "days_over_national",
        "wait_rank",
    )
    assert answer("procedure_access_scorecard", *columns, figures=rows) == [
        ("A", 2015, 7, 100, -20, 1),
        ("A", 2016, None, None, None, 1),
        ("B", 2015, None, 100, -20, 1),
        ("C", 2015, None, 100, 20, 3),
        ("D", 2015, None, 100, None, None),
    ]


def test_preview_shows_first_and_last_raw_rows(answer):
    rows = [
        {"name": " raw ", "billing_amount": math.nan},
        {},
        {"billing_amount": 1.005},
        {"name": ""},
    ]
    preview = {
        row[:5]: row[5:]
        for row in answer("raw_table_preview", admissions=rows, visits=[{}] * 6)
    }
    assert len(preview) == 6 * len(raw.ADMISSIONS.source_columns) + 10 * len(
        raw.ER_VISITS.source_columns
    )
    assert preview["admissions_raw", "first", 1, 1, "name"] == (" raw ", None)
    assert preview["admissions_raw", "first", 1, 1, "billing_amount"] == (None, None)
    assert preview["admissions_raw", "last", 1, 4, "name"] == ("", None)
    assert preview["admissions_raw", "last", 2, 3, "billing_amount"] == (None, 1.005)
    assert preview["er_visits_raw", "last", 5, 2, "facility_beds"] == (None, 100)
