"""Strict parsing of dates and numbers from strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _extract_full_match(text: Column | str, pattern: str, padding: str = "") -> Column:
    """Strip the padding and return the text if it fully matches the pattern, otherwise null.

    A failed ``try_cast`` throws a costly exception inside Spark, so invalid values are nulled before the cast.
    """
    return F.nullif(
        F.regexp_extract(text, rf"^{padding}({pattern}){padding}\z", 1), F.lit("")
    )


def _extract_trimmed_match(text: Column | str, pattern: str) -> Column:
    return _extract_full_match(text, pattern, r"\p{IsWhite_Space}*+")


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding whitespace."""
    return _extract_trimmed_match(text, _DATE_PATTERN).try_cast("date")


def parse_local_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp without a time zone, ignoring surrounding whitespace."""
    return _extract_trimmed_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_year(text: Column | str) -> Column:
    """Parse a four-digit calendar year. Returns null for fiscal years and quarters, such as ``2019FY``."""
    return _extract_trimmed_match(text, r"\d\d\d\d").try_cast("int")


def parse_figure(column: str) -> Column:
    """Parse a published value as ``decimal(10,2)``, rounding ties away from zero. Suppression markers become null."""
    number = _extract_trimmed_match(column, _DECIMAL_PATTERN)
    # Rescaling a decimal with an extreme exponent is very slow, so replace near-zero values with 0 first.
    is_near_zero = F.abs(number.try_cast("double")) < 0.001
    is_plain = F.rlike(column, F.lit(r"^\d++\.?\d*+\z"))
    return (
        F.when(is_plain, F.col(column))
        .when(is_near_zero, F.lit("0"))
        .otherwise(number)
        .try_cast("decimal(10,2)")
    )


def parse_int_field(text: Column | str) -> Column:
    """Parse a CSV field as an int: an optional minus sign and one to nine digits, with no whitespace."""
    return _extract_full_match(text, r"-?\d{1,9}").try_cast("int")


def parse_double_field(text: Column | str) -> Column:
    """Parse a CSV field as a double: an optional minus sign, digits and an optional fraction, with no whitespace."""
    return _extract_full_match(text, r"-?\d++(?:\.\d++)?").try_cast("double")
