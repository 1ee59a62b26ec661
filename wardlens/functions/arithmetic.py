"""Column expressions for monetary amounts, ratios and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(amount: Column) -> Column:
    """Round a double's decimal representation to ``decimal(10,2)`` using half-even rounding.

    Returns null for non-finite or out-of-range values. Comparing the amount with the double closest
    to the adjacent half cent matches ``bround`` without converting every value to a string.
    """
    half_cent = F.floor(amount * 100) + 0.5
    cents = F.rint(half_cent + F.signum(amount - half_cent / 100) / 4).cast("long")
    return F.when(F.abs(amount) < 1e9, cents * F.lit(Decimal("0.01"))).try_cast(
        "decimal(10,2)"
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide using decimal arithmetic, so that a later cast rounds exact ties half-up.

    Expects inputs with at most two decimal places. Returns null if the denominator is 0.
    """
    return F.try_divide(
        numerator.cast("decimal(20,2)"), denominator.cast("decimal(20,2)")
    )


def exact_mean(column: Column | str) -> Column:
    """Return an aggregate expression for the decimal mean of the non-null values."""
    return exact_ratio(F.sum(column), F.count(column))


def exact_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to one decimal place, with ties away from zero."""
    return exact_ratio(numerator * 100, denominator).cast("decimal(5,1)")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if it is undefined, following the convention for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(column: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = column.cast("double")
    return F.when(F.abs(value) < float("inf"), value)
