"""Helpers for comparing a job's output with its reference SQL query."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

from wardlens.sql_twins import build_sql_query


def run_reference_query(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the named reference query in DuckDB and return its columns and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(build_sql_query(name))
        return list(result.columns), result.fetchall()


def get_reference_pdf(name: str, data_dir: str) -> pd.DataFrame:
    """Return the named reference query's result as a pandas DataFrame, for computing expected values."""
    columns, rows = run_reference_query(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def _values_equal(actual, expected) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == (Decimal(expected) if isinstance(actual, Decimal) else expected)


def assert_matches_reference(result_df, name: str, data_dir: str) -> None:
    """Assert that columns and rows match the reference query, ignoring row order. Only doubles get a tolerance."""
    columns, expected = run_reference_query(name, data_dir)
    assert result_df.columns == columns
    sort_key_indices = [
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype != "double"
    ]

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices],
        )

    actual = sort_rows(result_df.collect())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
