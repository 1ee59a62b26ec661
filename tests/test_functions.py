"""Test column expressions against plain Python equivalents. All malformed inputs are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import EM_SPACE, NBSP
from wardlens.functions import arithmetic, clinical, csv_lines, parsing, student_t, text
from wardlens.functions.sql_text import quoted

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression over a column ``x`` containing ``values`` and collect the results."""
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("x")
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


@property_test_settings
@given(
    st.lists(
        st.text(f"abzABZéÉøÑжЖ '-&.,4\t{NBSP}{EM_SPACE}", max_size=12),
        min_size=60,
        max_size=60,
    )
)
def test_normalize_text_matches_strip_and_title(spark, texts):
    assert evaluate_expression(spark, text.normalize_text("x"), texts) == [
        value.strip().title() or None for value in texts
    ]


def test_normalize_text_treats_uncased_letters_as_part_of_a_word(spark):
    assert_expression_results(
        spark,
        text.normalize_text("x"),
        {"パエラABC def": "パエラabc Def", "~": "~", None: None},
    )


def test_normalize_text_restores_acronyms(spark):
    assert_expression_results(
        spark,
        text.normalize_text("x", ["CT Scan"]),
        {" ct SCAN": "CT Scan", "ct scans": "Ct Scans"},
    )
    assert_expression_results(
        spark,
        text.normalize_text("x", keep_upper="AB"),
        {"ab+ ": "AB+", "type ab": "Type AB", "LAB": "Lab"},
    )


def test_whitespace_matches_python_except_control_separators():
    expected = {chr(code) for code in range(0x10000) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(text.WHITE_SPACE) == expected


def test_canonical_label_preserves_unknown_labels(spark):
    label = text.canonical_label("x", ["Number of cases", "Percent"], {"%": "Percent"})
    assert_expression_results(
        spark,
        label,
        {
            " NUMBER OF CASES": "Number of cases",
            "% ": "Percent",
            " weeKs": "weeKs",
            " ": None,
        },
    )


def test_snake_case(spark):
    assert_expression_results(
        spark,
        text.snake_case("x"),
        {" Date of Admission* ": "date_of_admission", "Age #": "age_"},
    )


def test_quoted_string_round_trips_through_sql(spark):
    unescaped = "it's a \\ back'slash\\n"
    assert spark.sql(f"SELECT {quoted(unescaped)}").first()[0] == unescaped


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2023-2-28",
        "2023-02",
        "2023-02-28T10",
        "+2023-02-28",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parsing.parse_date("x"),
        {f"\t2024-02-29{NBSP}": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_local_time_is_timezone_naive_and_strict(spark):
    dst_gap_case = {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)}
    invalid = [
        "2023-03-01 24:00:00",
        "2023-03-01 10:00:60",
        "2023-03-01 10:00",
        "2023-03-01 10:00:00Z",
    ]
    assert_expression_results(
        spark, parsing.parse_local_time("x"), dst_gap_case | dict.fromkeys(invalid)
    )


def test_parse_figure_returns_decimal_or_null(spark):
    valid = {
        "1.2e2": "120",
        "-0.125": "-0.13",
        "+.5": "0.5",
        "5.": "5",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "n/a",
        ".",
        "1,204",
        "NaN",
        "Infinity",
        "1e8",
        "1e999999999",
        "1d",
        "0x10",
    ]
    expected = {
        raw_value: Decimal(value) for raw_value, value in valid.items()
    } | dict.fromkeys(invalid)
    assert_expression_results(spark, parsing.parse_figure("x"), expected)


def test_to_money_rounds_decimal_repr_half_to_even(spark):
    rng = random.Random(0)
    dollars = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(8)
        for _ in range(20)
    ]
    ties = [
        float(f"{integer_part}.{rng.randrange(100):02}5") for integer_part in dollars
    ]
    amounts = [
        amount
        for tie in ties
        for amount in (tie, math.nextafter(tie, 1e9), math.nextafter(tie, -1e9))
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for amount in amounts
    ]
    assert (
        evaluate_expression(spark, arithmetic.to_money(F.col("x")), amounts, "double")
        == expected
    )


def test_to_money_returns_null_for_non_finite_or_out_of_range_values(spark):
    amounts = [math.nan, math.inf, -math.inf, 1e300, 99_999_999.995, None]
    assert evaluate_expression(
        spark, arithmetic.to_money(F.col("x")), amounts, "double"
    ) == [None] * len(amounts)


def test_exact_percent_rounds_half_up(spark):
    percent = arithmetic.exact_percent(F.col("x"), F.lit(2000))
    assert_expression_results(
        spark,
        percent,
        {1: Decimal("0.1"), 23: Decimal("1.2"), 2000: Decimal("100.0")},
        "bigint",
    )


def test_age_wait_and_readmission_boundaries(spark):
    ages = {
        None: "Unknown",
        -1: "Unknown",
        17: "0-17",
        18: "18-34",
        54: "35-54",
        74: "55-74",
        75: "75+",
    }
    assert_expression_results(spark, clinical.age_group("x"), ages, "int")
    waits = {
        None: "Unknown",
        30: "Fast (<=30 min)",
        31: "Moderate (31-120 min)",
        241: "Critical (>240 min)",
    }
    assert_expression_results(spark, clinical.wait_category("x"), waits, "int")
    assert_expression_results(
        spark,
        clinical.is_readmission(F.col("x")),
        {None: False, -1: False, 0: True, 30: True, 31: False},
        "int",
    )


@property_test_settings
@given(
    st.lists(
        st.lists(st.text('a é,"', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(csv_lines.split_record(F.col("x")), csv_lines.field_value)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate_expression(spark, fields, buffer.getvalue().splitlines()) == expected
    )


def test_split_record_nulls_malformed_lines_and_parses_long_lines(spark):
    long_line = ",".join(['"a""b"'] * 20_000) + ',"' + 'x""' * 50_000 + '"'
    field_counts = {
        '"open,1': None,
        'a"b,1': None,
        '"a"b,1': None,
        ' "a",1': None,
        long_line: 20_001,
    }
    assert_expression_results(
        spark, F.array_size(csv_lines.split_record(F.col("x"))), field_counts
    )


@pytest.mark.parametrize(
    "degrees, closed_form",
    [
        (1.0, lambda t: 2 / math.pi * math.atan2(1, abs(t))),
        (2.0, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e16, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, degrees, closed_form):
    t_values = [0.0, 1e-6, 0.0776, -1.0, 2.5, 20.0]
    actual = evaluate_expression(
        spark,
        student_t.two_sided_p_value(F.col("x"), F.lit(degrees)),
        t_values,
        "double",
    )
    assert actual == pytest.approx([closed_form(t) for t in t_values], rel=1e-10, abs=0)


@pytest.mark.parametrize("confidence", [0.8, 0.95, 0.99])
def test_critical_values_invert_the_p_value(spark, confidence):
    dof_values = [1, 2, 3, 13, 300, 301, 10**5, 10**12]
    round_trip = student_t.two_sided_p_value(
        student_t.critical_value(F.col("x"), confidence), F.col("x")
    )
    assert evaluate_expression(
        spark, round_trip, dof_values, "bigint"
    ) == pytest.approx([1 - confidence] * len(dof_values), rel=1e-9)


def test_critical_values_match_published_t_tables(spark):
    actual = evaluate_expression(
        spark, student_t.critical_value(F.col("x"), 0.95), [1, 10, 1000, 0], "bigint"
    )
    assert actual == pytest.approx([12.706, 2.228, 1.962, None], abs=5e-4)
