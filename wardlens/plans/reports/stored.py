"""Reports computed with star joins over the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.lookup import join_lookups
from wardlens.operators.shaping import explode_records, record, union_labelled
from wardlens.plans.reports import admissions, emergency, operations, wait_times
from wardlens.plans.warehouse.refresh import Warehouse, warehouse_full_refresh
from wardlens.plans.warehouse.schema import (
    DIM_DATE,
    DIM_PATIENT,
    FACT_ADMISSIONS,
    FACT_ER_VISITS,
    FACT_WAIT_TIMES,
)
from wardlens.session import run_concurrently
from wardlens.sources import folders
from wardlens.sources.scratch import choose_num_buckets, output_folder
from wardlens.sources.tables import Table

REPORTS_FOLDER = "reports"

# The five business reports, mapped to their key columns.
BUSINESS_REPORTS = {
    "yearly_admission_kpis": ("admission_year",),
    "er_performance_by_region": ("region", "urgency_level"),
    "billing_by_condition": ("condition_name", "admission_type"),
    "provincial_wait_trends": ("province", "procedure_name", "data_year"),
    "patient_risk_profile": ("age_group", "admission_type"),
}


def _patient_risk_profile(warehouse: Warehouse) -> DataFrame:
    lookups = {
        "patient_id": warehouse.read(DIM_PATIENT).select("patient_id", "age_group")
    }
    measures = (
        "admission_type",
        "test_results",
        "billing_amount",
        "length_of_stay_days",
    )
    fact_df = warehouse.read(FACT_ADMISSIONS).select(
        "admission_id", "patient_id", *measures
    )
    enriched_df = join_lookups(
        fact_df, lookups, "admission_id", choose_num_buckets(fact_df)
    )
    return admissions.risk_by_age_and_type(admissions.with_risk_measures(enriched_df))


def _daily_patient_flow(warehouse: Warehouse) -> DataFrame:
    admissions_df = warehouse.described(
        FACT_ADMISSIONS, "date_of_admission", "discharge_date"
    )
    return operations.patient_flow(
        warehouse.read(DIM_DATE),
        admissions_df,
        warehouse.described(FACT_ER_VISITS, "visit_date"),
    )


STORED_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "yearly_admission_kpis": lambda warehouse: admissions.kpis_by_year(
        warehouse.described(FACT_ADMISSIONS, "date_of_admission")
    ),
    "billing_by_condition": lambda warehouse: admissions.ranked_billing(
        warehouse.described(FACT_ADMISSIONS, "medical_condition")
    ),
    "patient_risk_profile": _patient_risk_profile,
    "er_performance_by_region": lambda warehouse: emergency.performance_by_region(
        warehouse.described(FACT_ER_VISITS, "region")
    ),
    "er_wait_heatmap": lambda warehouse: emergency.wait_grid(
        warehouse.read(FACT_ER_VISITS)
    ),
    "provincial_wait_trends": lambda warehouse: wait_times.year_on_year_trends(
        warehouse.described(FACT_WAIT_TIMES, "indicator", "province")
    ),
    "er_outcomes_by_wait": lambda warehouse: emergency.outcomes_by_wait(
        warehouse.read(FACT_ER_VISITS)
    ),
    "procedure_access_scorecard": lambda warehouse: wait_times.access_scorecard(
        warehouse.described(FACT_WAIT_TIMES, "indicator", "province")
    ),
    "daily_patient_flow": _daily_patient_flow,
    "row_counts": Warehouse.row_counts,
}


def publish_reports(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Compute the business reports from the warehouse in ``out_dir`` and overwrite the report tables there."""
    warehouse = Warehouse(spark, out_dir)

    def publish_report(name: str) -> DataFrame:
        return Table(spark, folders.join(out_dir, REPORTS_FOLDER), name).replace(
            STORED_REPORTS[name](warehouse)
        )

    return dict(
        zip(
            BUSINESS_REPORTS,
            run_concurrently(
                spark, *(partial(publish_report, name) for name in BUSINESS_REPORTS)
            ),
        )
    )


def _unpivot_report(report_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    def build_value_struct(name: str, dtype: str) -> Column:
        number, text = (
            (F.lit(None), F.col(name))
            if dtype == "string"
            else (F.col(name), F.lit(None))
        )
        return record(
            column_name=name,
            number_value=number.cast("decimal(22,2)"),
            text_value=text.cast("string"),
        )

    value_structs = (
        build_value_struct(name, dtype)
        for name, dtype in report_df.dtypes
        if name not in key_columns
    )
    return report_df.select(
        F.concat_ws("|", *key_columns).alias("row_key"), explode_records(value_structs)
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the business reports into one long-format table with a row per report, row key and column."""
    return union_labelled(
        {
            name: _unpivot_report(df, BUSINESS_REPORTS[name])
            for name, df in reports.items()
        },
        "report",
    )


def stored_warehouse_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse, then compute and write the five business reports using only its tables."""
    out_dir = output_folder(spark, out_dir)
    warehouse_full_refresh(spark, data_dir, out_dir)
    return unpivot_reports(publish_reports(spark, out_dir))
