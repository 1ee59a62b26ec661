"""Build the three fact tables: enforce constraints, resolve dimension keys and quarantine rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.errors import ForeignKeyError
from wardlens.functions.sql_text import map_literal
from wardlens.operators.checks import Check, failed_check_names, not_null, passes_checks
from wardlens.operators.dedupe import deduplicate_by_key
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import number_rows
from wardlens.plans.ingest.clean_tables import CleanTables, stage_clean_tables
from wardlens.plans.warehouse import dimensions, schema
from wardlens.plans.warehouse.schema import (
    FACT_ADMISSIONS,
    FACT_ER_VISITS,
    FACT_WAIT_TIMES,
    StarTable,
)
from wardlens.session import run_concurrently
from wardlens.sources.scratch import (
    choose_num_buckets,
    materialize,
    output_folder,
    stage,
)
from wardlens.sources.tables import Table

log = logging.getLogger(__name__)

WAIT_GRAIN = ("indicator", "province", "data_year", "metric")

# Patients with no valid demographic record are absent from the dimension: a data quality issue, not a load failure.
_KNOWN_PATIENT = Check(
    "name", "known_patient", "name IS NOT NULL AND patient_id IS NULL"
)

Dimensions = Mapping[str, DataFrame]


def fact_row_checks(fact: StarTable) -> list[Check]:
    """Return the fact table's constraints plus a not-null check for each dimension lookup column."""
    return [*fact.constraints, *not_null(*(fk.source for fk in fact.foreign_keys))]


def reporting_level_priority() -> Column:
    """Return the priority of a row's reporting level. Lower values take precedence; unknown levels tie for last."""
    ranks = {level: rank for rank, level in enumerate(domain.REPORTING_LEVELS)}
    return F.expr(f"coalesce({map_literal(ranks)}[reporting_level], {len(ranks)})")


def with_validity_flags(admissions: DataFrame) -> DataFrame:
    """Add the flags ``valid`` (passes the fact row checks) and ``plausible`` (has valid demographics)."""
    flags = {
        "valid": passes_checks(fact_row_checks(FACT_ADMISSIONS)),
        "plausible": dimensions.has_valid_demographics(),
    }
    return admissions.withColumns(flags)


def filter_known_patients(flagged_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`with_validity_flags` whose patient is in the patient dimension.

    Rows with valid demographics always have a dimension row. Only the few remaining rows need a lookup,
    and only against names that have both valid and invalid demographic records.
    """
    name_flags_df = flagged_df.groupBy("name").agg(
        F.expr("max(plausible) > min(plausible) AS vouched_for")
    )
    mixed_validity_df = materialize(name_flags_df.filter("vouched_for"))
    invalid_demographics_df = join_lookups(
        flagged_df.filter("NOT plausible AND valid"),
        {"name": mixed_validity_df},
        spread_by="source_row",
    )
    return flagged_df.filter("plausible AND valid").unionByName(
        invalid_demographics_df.filter("vouched_for").drop("vouched_for")
    )


def flagged_admissions(admissions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stage ``columns`` and those required by :func:`filter_known_patients` in one pass over the admissions."""
    return stage(
        with_validity_flags(admissions).select(
            "source_row", "name", "valid", "plausible", *columns
        )
    )


def accepted_admissions(admissions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the admissions that qualify for the fact table, for reports that need no surrogate keys."""
    return filter_known_patients(flagged_admissions(admissions, columns)).select(
        *columns
    )


def accepted_visits(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the visits that qualify for the fact table: the first valid record per visit."""
    valid_df = visits.filter(passes_checks(fact_row_checks(FACT_ER_VISITS))).select(
        "visit_id", "source_row", *columns
    )
    return deduplicate_by_key(valid_df, ["visit_id"], ["source_row"]).select(*columns)


def accepted_wait_times(wait_times: DataFrame) -> DataFrame:
    """Return the highest-priority valid row per procedure, province, year and metric, as in the fact table."""
    return _deduplicate_by_priority(
        wait_times.filter(passes_checks(fact_row_checks(FACT_WAIT_TIMES))), WAIT_GRAIN
    )


def _deduplicate_by_priority(figures: DataFrame, grain: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(
        figures.withColumn("preference", reporting_level_priority()),
        grain,
        ["preference", "source_row"],
    )


@dataclass(frozen=True)
class _ResolvedFactRows:
    """Clean rows for a fact table, split into valid rows with resolved dimension keys and rejected rows."""

    fact: StarTable
    valid: DataFrame
    valid_count: int
    rejected: DataFrame
    buckets: int

    def store(self, rows: DataFrame, folder: str | None) -> DataFrame:
        """Overwrite the fact table with ``rows``, and overwrite its rejected-rows table in the same folder."""
        spark = rows.sparkSession
        folder = output_folder(spark, folder)
        stored_df, rejected_df = run_concurrently(
            spark,
            lambda: self.fact.stored(spark, folder).replace(self.fact.conform(rows)),
            lambda: Table(spark, folder, f"{self.fact.name}_rejected").replace(
                self.rejected.hint("rebalance")
            ),
        )
        log.info(
            "%s: %d rows are valid, %d are rejected",
            self.fact.name,
            self.valid_count,
            rejected_df.count(),
        )
        return stored_df


def _resolve_dimension_keys(
    fact: StarTable,
    clean: DataFrame,
    dimension_dfs: Dimensions,
    also: Sequence[Check] = (),
) -> _ResolvedFactRows:
    """Resolve all foreign keys, raising :class:`ForeignKeyError` if an otherwise valid row has no dimension match.

    The referential integrity check reads only key and constraint columns. ``clean`` should be a stored table.
    """
    # ER visits have a source-system hospital_id, which the warehouse surrogate key replaces.
    source_df = clean.drop(*(fk.column for fk in fact.foreign_keys))
    lookups = {
        fk.source: fk.pairs(dimension_dfs[fk.dimension.name])
        for fk in fact.foreign_keys
    }
    # Rejected rows only need the lookups used for validation.
    validation_lookups = {check.column: lookups.pop(check.column) for check in also}
    failed_checks = failed_check_names([*fact_row_checks(fact), *also])
    num_buckets = choose_num_buckets(clean)
    checked_df = join_lookups(
        source_df, validation_lookups, "source_row", num_buckets
    ).withColumn("failed_checks", failed_checks)
    required_columns = (
        column
        for column in checked_df.columns
        if column in {"source_row", *lookups, *fact.columns}
    )
    valid_df = join_lookups(
        checked_df.filter(passes_checks([*fact_row_checks(fact), *also])).select(
            *required_columns
        ),
        lookups,
        "source_row",
        num_buckets,
    )
    null_count_exprs = (
        f"count_if({fk.column} IS NULL) AS {fk.column}" for fk in fact.foreign_keys
    )
    counts = valid_df.selectExpr("count(*) AS valid", *null_count_exprs).first()
    unmatched_keys = [
        f"{fk.column} ({counts[fk.column]} rows)"
        for fk in fact.foreign_keys
        if counts[fk.column]
    ]
    if unmatched_keys:
        raise ForeignKeyError(
            f"{fact.name} has keys without a dimension row: {', '.join(unmatched_keys)}."
        )
    rejected_df = checked_df.filter(failed_checks != "").select(
        *source_df.columns, "failed_checks"
    )
    return _ResolvedFactRows(fact, valid_df, counts["valid"], rejected_df, num_buckets)


def write_admissions_fact(
    admissions: DataFrame, dimension_dfs: Dimensions, folder: str | None
) -> DataFrame:
    """Write the admissions fact table, generating ``admission_id`` if absent, and return the stored rows."""
    if "admission_id" not in admissions.columns:
        admissions = number_rows(
            admissions,
            ["source_row"],
            "admission_id",
            buckets=choose_num_buckets(admissions),
        )
    resolved = _resolve_dimension_keys(
        FACT_ADMISSIONS, admissions, dimension_dfs, also=[_KNOWN_PATIENT]
    )
    return resolved.store(resolved.valid, folder)


def write_visits_fact(
    visits: DataFrame, dimension_dfs: Dimensions, folder: str | None
) -> DataFrame:
    """Write the ER visits fact table, keeping the first valid record per visit, and return the stored rows."""
    resolved = _resolve_dimension_keys(FACT_ER_VISITS, visits, dimension_dfs)
    valid_df = resolved.valid.select("source_row", *FACT_ER_VISITS.columns)
    # Only rows with a duplicate visit_id need to be shuffled for deduplication.
    duplicate_ids_df = stage(valid_df.groupBy("visit_id").count().filter("count > 1"))
    with_counts_df = join_lookups(
        valid_df, {"visit_id": duplicate_ids_df}, "source_row", resolved.buckets
    )
    deduplicated_df = deduplicate_by_key(
        with_counts_df.filter("count IS NOT NULL"), ["visit_id"], ["source_row"]
    )
    return resolved.store(
        with_counts_df.filter("count IS NULL").unionByName(deduplicated_df), folder
    )


def store_wait_times_fact(
    wait_times: DataFrame, dimension_dfs: Dimensions, folder: str | None
) -> DataFrame:
    """Write the wait times fact table, keeping the highest-priority row per natural key, and return the stored rows."""
    resolved = _resolve_dimension_keys(
        FACT_WAIT_TIMES, wait_times.drop("wait_time_id"), dimension_dfs
    )
    figures = resolved.valid.select("source_row", *list(FACT_WAIT_TIMES.columns)[1:])
    deduplicated_df = stage(
        _deduplicate_by_priority(figures, FACT_WAIT_TIMES.natural_key)
    )
    stored_df = resolved.store(
        number_rows(deduplicated_df, ["preference", "source_row"], "wait_time_id"),
        folder,
    )
    log.info(
        "%s: %d rows lost to a better one",
        FACT_WAIT_TIMES.name,
        resolved.valid_count - stored_df.count(),
    )
    return stored_df


def _stage_dimension(table: StarTable, members: DataFrame) -> DataFrame:
    return stage(dimensions.with_surrogate_keys(table, members))


def _build_referenced_dimensions(
    spark: SparkSession, fact: StarTable, clean: CleanTables
) -> Dimensions:
    """Build the dimensions a fact table references, with the same surrogate keys as their standalone loads."""
    dimension_tables = {fk.dimension.name: fk.dimension for fk in fact.foreign_keys}
    tasks = (
        partial(
            _stage_dimension, table, dimensions.build_dimension_members(table, clean)
        )
        for table in dimension_tables.values()
    )
    return dict(zip(dimension_tables, run_concurrently(spark, *tasks)))


def load_fact_admissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the admissions fact table, with foreign keys for patient, hospital, condition and both dates."""
    dimension_columns = [
        "source_row",
        "hospital_name",
        "region",
        "facility_beds",
        "visit_date",
    ]
    clean = stage_clean_tables(
        spark, data_dir, admissions=["*"], er_visits=dimension_columns
    )
    return write_admissions_fact(
        clean["admissions"],
        _build_referenced_dimensions(spark, FACT_ADMISSIONS, clean),
        out_dir,
    )


def load_fact_er_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ER visits fact table, one row per visit, with foreign keys for hospital, region and date."""
    dimension_columns = ["hospital", "date_of_admission", "discharge_date"]
    clean = stage_clean_tables(
        spark,
        data_dir,
        admissions=dimension_columns,
        er_visits=["*"],
        wait_times=["province"],
    )
    return write_visits_fact(
        clean["er_visits"],
        _build_referenced_dimensions(spark, FACT_ER_VISITS, clean),
        out_dir,
    )


def load_fact_wait_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the wait times fact table, preferring provincial records to regional and national ones."""
    wait_times = stage_clean_tables(spark, data_dir, wait_times=["*"])["wait_times"]
    # Provinces are assigned region keys first, so their keys do not depend on the ER visit regions.
    procedures_df, provinces_df = run_concurrently(
        spark,
        lambda: _stage_dimension(
            schema.DIM_PROCEDURE, dimensions.procedures(wait_times)
        ),
        lambda: _stage_dimension(schema.DIM_REGION, dimensions.provinces(wait_times)),
    )
    return store_wait_times_fact(
        wait_times,
        {"dim_procedure": procedures_df, "dim_region": provinces_df},
        out_dir,
    )
