"""Declarative data-quality checks for counting failures, listing them and validating individual rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sql_text import is_in_sql, quoted
from wardlens.operators.lookup import join_lookups
from wardlens.operators.shaping import explode_records, record, summary_rows, union_all
from wardlens.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A data-quality expectation for a single column.

    ``broken`` is a SQL predicate that is true for failing rows and never evaluates to null. ``extreme``
    names the aggregate function used to report the most extreme out-of-range value.
    """

    column: str
    kind: str
    broken: str
    extreme: str | None = None

    @property
    def name(self) -> str:
        """The check's display name in reports."""
        return f"{self.column}:{self.kind}"


def not_null(*columns: str) -> list[Check]:
    """Require each column to be non-null."""
    return [Check(column, "not_null", f"`{column}` IS NULL") for column in columns]


def in_set(column: str, allowed_values: Sequence[str]) -> Check:
    """Require every value to be in ``allowed_values``. Nulls fail."""
    return Check(column, "in_set", f"({is_in_sql(column, allowed_values)}) IS NOT TRUE")


def at_least(column: str, min_value: float) -> Check:
    """Require every value to be at least ``min_value``. Nulls pass."""
    return Check(column, "min", f"(`{column}` < {min_value}) IS TRUE", extreme="min")


def at_most(column: str, max_value: float) -> Check:
    """Require every value to be at most ``max_value``. Nulls pass."""
    return Check(column, "max", f"(`{column}` > {max_value}) IS TRUE", extreme="max")


def between(column: str, min_value: float, max_value: float) -> list[Check]:
    """Require every value to be within an inclusive range, using one check per bound."""
    return [at_least(column, min_value), at_most(column, max_value)]


def non_negative(*columns: str) -> list[Check]:
    """Require each column to be non-negative. Nulls pass."""
    return [
        Check(column, "non_negative", f"(`{column}` < 0) IS TRUE") for column in columns
    ]


def max_length(**limits: int) -> list[Check]:
    """Require each named column to have at most the given number of characters. Nulls pass."""
    return [
        Check(column, "max_length", f"(length(`{column}`) > {limit}) IS TRUE")
        for column, limit in limits.items()
    ]


def unique(column: str) -> Check:
    """Require unique values, treating nulls as equal. Every occurrence after the first fails."""
    return Check(column, "unique", _duplicate_flag_name(column))


def _duplicate_flag_name(column: str) -> str:
    return f"_repeated_{column}"


def passes_checks(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true for rows passing every check. Uniqueness checks are not supported."""
    return F.expr(" AND ".join(f"NOT ({check.broken})" for check in checks))


def failed_check_names(checks: Sequence[Check]) -> Column:
    """Return the sorted, comma-separated names of the checks a row fails, or an empty string if none."""
    sorted_checks = sorted(checks, key=lambda check: check.name)
    return F.concat_ws(
        ",",
        *(
            F.expr(f"IF({check.broken}, {quoted(check.name)}, NULL)")
            for check in sorted_checks
        ),
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check: ``column_name, check_kind, bad_rows, passed, extreme_found``.

    Checks on a column with a uniqueness check share one group-by count of that column.
    All other checks share a single scan without a shuffle.
    """
    unique_columns = [check.column for check in checks if check.kind == "unique"]
    result_dfs = [
        _count_failures(
            df.groupBy(column).agg(F.count("*").alias("_rows")),
            [check for check in checks if check.column == column],
        )
        for column in unique_columns
    ]
    remaining_checks = [check for check in checks if check.column not in unique_columns]
    if remaining_checks:
        result_dfs.insert(
            0, _count_failures(df.withColumn("_rows", F.lit(1)), remaining_checks)
        )
    return union_all(result_dfs).selectExpr(
        "column_name",
        "check_kind",
        "bad_rows",
        "bad_rows = 0 AS passed",
        "IF(bad_rows > 0, extreme, NULL) AS extreme_found",
    )


def _count_failures(weighted_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures per check, weighting each input row by ``_rows``."""

    def build_result(check: Check) -> Column:
        failures_sql = (
            "_rows - 1" if check.kind == "unique" else f"IF({check.broken}, _rows, 0)"
        )
        extreme_sql = f"{check.extreme}(`{check.column}`)" if check.extreme else "NULL"
        return record(
            column_name=check.column,
            check_kind=check.kind,
            bad_rows=F.expr(f"coalesce(sum({failures_sql}), 0)"),
            extreme=F.expr(f"try_cast({extreme_sql} AS decimal(12,2))"),
        )

    return summary_rows(weighted_df, map(build_result, checks))


def find_unexpected_values(
    df: DataFrame, checks: Sequence[Check], order_col: str
) -> DataFrame:
    """Return each non-null value outside its allowed set, with its row count and minimum ``order_col``."""
    in_set_checks = [check for check in checks if check.kind == "in_set"]
    violations = explode_records(
        record(
            column_name=check.column,
            unexpected_value=F.expr(f"IF({check.broken}, `{check.column}`, NULL)"),
        )
        for check in in_set_checks
    )
    return (
        df.filter(~passes_checks(in_set_checks))
        .select(order_col, violations)
        .filter("unexpected_value IS NOT NULL")
        .groupBy("column_name", "unexpected_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(order_col).alias(f"first_{order_col}"),
        )
    )


def find_failing_rows(
    df: DataFrame, checks: Sequence[Check], order_col: str
) -> DataFrame:
    """Return the rows that fail any check, with all input columns plus ``failed_checks`` and ``failed_count``.

    Among duplicates, the row with the lowest ``order_col`` passes the uniqueness check.
    """
    flagged_df = df
    for column in (check.column for check in checks if check.kind == "unique"):
        flagged_df = _flag_duplicates(flagged_df, column, order_col)
    return (
        flagged_df.filter(~passes_checks(checks))
        .select(*df.columns, failed_check_names(checks).alias("failed_checks"))
        .withColumn("failed_count", F.size(F.split("failed_checks", ",")))
    )


def _flag_duplicates(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Flag every occurrence of a value after the first, joining only the duplicated values on a null-safe key."""
    join_key = F.expr(f"coalesce('=' || CAST(`{column}` AS string), 'null')")
    counts_df = df.groupBy(column).agg(
        F.min(order_col).alias("_first"), F.count("*").alias("_rows")
    )
    duplicates_df = materialize(
        counts_df.filter("_rows > 1").select(join_key.alias("_value"), "_first")
    )
    joined_df = join_lookups(
        df.withColumn("_value", join_key),
        {"_value": duplicates_df},
        spread_by=order_col,
    )
    return joined_df.withColumn(
        _duplicate_flag_name(column), F.expr(f"(`{order_col}` > _first) IS TRUE")
    ).drop("_value", "_first")
