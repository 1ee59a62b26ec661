"""Atomic full refresh of the star schema, and read access to its tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.lookup import join_lookups
from wardlens.operators.shaping import union_labelled
from wardlens.plans.ingest.clean_tables import CleanTables, stage_clean_tables
from wardlens.plans.warehouse import dimensions, facts, schema
from wardlens.plans.warehouse.schema import StarTable
from wardlens.session import run_concurrently
from wardlens.sources import folders
from wardlens.sources.scratch import materialize, output_folder
from wardlens.sources.tables import VersionedFolder

log = logging.getLogger(__name__)

WAREHOUSE_FOLDER = "warehouse"


class Warehouse:
    """Reader for the nine tables written by the latest completed refresh in a folder."""

    def __init__(
        self, spark: SparkSession, out_dir: str, years: Sequence[int] | None = None
    ):
        """If ``years`` is given, fact table reads are pruned to those year partitions."""
        self.spark = spark
        self.years = years
        self.folder = VersionedFolder(
            spark, folders.join(out_dir, WAREHOUSE_FOLDER)
        ).latest()

    def read(self, table: StarTable) -> DataFrame:
        """Read a warehouse table."""
        return table.stored(self.spark, self.folder).read(
            self.years if table.year else None
        )

    def described(self, fact: StarTable, *source_columns: str) -> DataFrame:
        """Read a fact table and join in the requested dimension natural keys under their clean-table column names."""
        foreign_keys = [fk for fk in fact.foreign_keys if fk.source in source_columns]
        lookups = {fk.column: fk.pairs(self.read(fk.dimension)) for fk in foreign_keys}
        return join_lookups(self.read(fact), lookups, spread_by=fact.primary_key)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name, dimensions before facts."""
        return {table.name: self.read(table) for table in schema.TABLES}

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        count_dfs = {
            name: df.selectExpr("count(*) AS row_count")
            for name, df in self.tables().items()
        }
        return union_labelled(count_dfs, "table_name")

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def refresh(spark: SparkSession, clean_tables: CleanTables, out_dir: str) -> DataFrame:
    """Load dimensions, then facts, into a new warehouse version and return its row counts.

    The new version becomes visible to readers only after all nine tables are written, so an interrupted
    refresh cannot leave duplicates or mix old facts with new dimension keys.
    """
    with VersionedFolder(
        spark, folders.join(out_dir, WAREHOUSE_FOLDER)
    ).new() as version_dir:

        def load_dimension(table: StarTable) -> tuple[str, DataFrame]:
            return table.name, dimensions.write_dimension(
                table,
                dimensions.build_dimension_members(table, clean_tables),
                version_dir,
            )

        dimension_dfs = dict(
            run_concurrently(
                spark, *(partial(load_dimension, table) for table in schema.DIMENSIONS)
            )
        )
        run_concurrently(
            spark,
            lambda: facts.write_admissions_fact(
                clean_tables["admissions"], dimension_dfs, version_dir
            ),
            lambda: facts.write_visits_fact(
                clean_tables["er_visits"], dimension_dfs, version_dir
            ),
            lambda: facts.store_wait_times_fact(
                clean_tables["wait_times"], dimension_dfs, version_dir
            ),
        )
    counts_df = materialize(Warehouse(spark, out_dir).row_counts())
    for empty_table in (row for row in counts_df.collect() if row.row_count == 0):
        log.warning("%s had no rows to load", empty_table.table_name)
    return counts_df


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the raw tables, bypassing the quality gate, and return the row counts."""
    clean_tables = stage_clean_tables(
        spark, data_dir, admissions=["*"], er_visits=["*"], wait_times=["*"]
    )
    return refresh(spark, clean_tables, output_folder(spark, out_dir))
