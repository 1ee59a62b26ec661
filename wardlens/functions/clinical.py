"""Clinical bands and benchmarks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.sql_text import map_literal, quoted


def assign_band(
    column: str, lower_bounds: Mapping[str, float], default: str | None = None
) -> Column:
    """Bucket values by inclusive lower bound. Nulls and values below every bound get the ``default`` label."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    cases = " ".join(
        f"WHEN `{column}` >= {lower_bounds[label]} THEN {quoted(label)}"
        for label in labels_desc
    )
    return F.expr(
        f"CASE {cases} ELSE {'NULL' if default is None else quoted(default)} END"
    )


def age_group(age_col: str) -> Column:
    """Return the reporting age band, or ``Unknown`` for a null or negative age."""
    return assign_band(age_col, domain.AGE_GROUPS, "Unknown")


def wait_category(minutes_col: str) -> Column:
    """Return the band for a total emergency wait time, or ``Unknown`` if it is null or negative."""
    return assign_band(minutes_col, domain.WAIT_CATEGORIES, "Unknown")


def meets_triage_benchmark(
    urgency_col: str,
    minutes_to_doctor_col: str,
    thresholds: Mapping[str, int] = domain.TRIAGE_BENCHMARK_MINUTES,
) -> Column:
    """Return whether the patient saw a doctor within the benchmark; false if urgency or wait time is unknown."""
    return F.expr(
        f"(`{minutes_to_doctor_col}` <= {map_literal(thresholds)}[`{urgency_col}`]) IS TRUE"
    )


def is_readmission(days_since_discharge: Column) -> Column:
    """Return whether an admission falls within the readmission window. Overlapping stays do not count."""
    return F.coalesce(
        days_since_discharge.between(0, domain.READMISSION_DAYS), F.lit(False)
    )
