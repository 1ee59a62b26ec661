"""Star schema table definitions: column types, keys and constraints.

Parquet enforces none of these, so the loads apply them and the audits verify them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlens import domain
from wardlens.operators.checks import (
    Check,
    at_least,
    between,
    in_set,
    non_negative,
    not_null,
)
from wardlens.sources.tables import Partitioning, Table


@dataclass(frozen=True)
class StarTable:
    """Schema and constraints of a fact or dimension table. The first column is the primary key.

    Fact tables are partitioned by ``year``, a SQL expression over their columns.
    """

    name: str
    columns: dict[str, str]
    natural_key: tuple[str, ...]
    constraints: Sequence[Check]
    foreign_keys: Sequence[ForeignKey] = ()
    year: str | None = None

    @property
    def primary_key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def stored(self, spark: SparkSession, base_dir: str | None) -> Table:
        """Return the backing Parquet table under ``base_dir``."""
        return Table(
            spark,
            base_dir,
            self.name,
            self.schema,
            Partitioning("year", self.year) if self.year else None,
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True)
class ForeignKey:
    """A fact table's foreign key ``column``, resolved by a dimension lookup on the clean table's ``source`` column.

    ``among`` is a SQL predicate that filters the dimension when the lookup key alone is not unique.
    """

    column: str
    source: str
    dimension: StarTable
    among: str = "true"

    def names(self, dimension_df: DataFrame) -> DataFrame:
        """Return the dimension's lookup key values, aliased as ``source``."""
        return dimension_df.filter(self.among).selectExpr(
            f"{self.dimension.natural_key[0]} AS {self.source}"
        )

    def pairs(self, dimension_df: DataFrame) -> DataFrame:
        """Return a one-to-one lookup table from ``source`` to ``column``."""
        return dimension_df.filter(self.among).selectExpr(
            f"{self.dimension.natural_key[0]} AS {self.source}",
            f"{self.dimension.primary_key} AS {self.column}",
        )


DIM_DATE = StarTable(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month_num": "int",
        "month_name": "string",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_weekday": "boolean",
    },
    natural_key=("full_date",),
    constraints=not_null("full_date"),
)

# Checks a record must pass to be used as the source of a patient's demographics.
DEMOGRAPHIC_CONSTRAINTS = [
    *not_null("age"),
    *between("age", 0, 120),
    in_set("gender", domain.GENDERS),
    in_set("blood_type", domain.BLOOD_TYPES),
]

DIM_PATIENT = StarTable(
    "dim_patient",
    {
        "patient_id": "bigint",
        "patient_name": "string",
        "age": "int",
        "age_group": "string",
        "gender": "string",
        "blood_type": "string",
    },
    natural_key=("patient_name",),
    constraints=[*not_null("patient_name", "age_group"), *DEMOGRAPHIC_CONSTRAINTS],
)

DIM_HOSPITAL = StarTable(
    "dim_hospital",
    {
        "hospital_id": "bigint",
        "hospital_name": "string",
        "region": "string",
        "facility_beds": "int",
        "source": "string",
    },
    natural_key=("hospital_name",),
    constraints=[
        *not_null("hospital_name"),
        *non_negative("facility_beds"),
        in_set("source", ("admissions", "er", "both")),
    ],
)

DIM_CONDITION = StarTable(
    "dim_condition",
    {
        "condition_id": "bigint",
        "condition_name": "string",
        "typical_medication": "string",
    },
    natural_key=("condition_name",),
    constraints=not_null("condition_name"),
)

DIM_REGION = StarTable(
    "dim_region",
    {
        "region_id": "bigint",
        "region_name": "string",
        "province": "string",
        "country": "string",
    },
    natural_key=("region_name", "province", "country"),
    constraints=not_null("region_name", "country"),
)

DIM_PROCEDURE = StarTable(
    "dim_procedure",
    {
        "procedure_id": "bigint",
        "procedure_name": "string",
        "benchmark_days": "int",
        "procedure_category": "string",
    },
    natural_key=("procedure_name",),
    constraints=[*not_null("procedure_name"), at_least("benchmark_days", 1)],
)

FACT_ADMISSIONS = StarTable(
    "fact_admissions",
    {
        "admission_id": "bigint",
        "patient_id": "bigint",
        "hospital_id": "bigint",
        "condition_id": "bigint",
        "admission_date_id": "int",
        "discharge_date_id": "int",
        "doctor": "string",
        "insurance_provider": "string",
        "admission_type": "string",
        "room_number": "int",
        "billing_amount": "decimal(10,2)",
        "length_of_stay_days": "int",
        "medication": "string",
        "test_results": "string",
    },
    natural_key=(),
    constraints=[
        in_set("admission_type", domain.ADMISSION_TYPES),
        in_set("test_results", domain.TEST_RESULTS),
        *not_null("billing_amount"),
        *non_negative("billing_amount", "length_of_stay_days"),
    ],
    foreign_keys=[
        ForeignKey("patient_id", "name", DIM_PATIENT),
        ForeignKey("hospital_id", "hospital", DIM_HOSPITAL),
        ForeignKey("condition_id", "medical_condition", DIM_CONDITION),
        ForeignKey("admission_date_id", "date_of_admission", DIM_DATE),
        ForeignKey("discharge_date_id", "discharge_date", DIM_DATE),
    ],
    year="admission_date_id DIV 10000",
)

FACT_ER_VISITS = StarTable(
    "fact_er_visits",
    {
        "visit_id": "string",
        "patient_id": "string",
        "hospital_id": "bigint",
        "region_id": "bigint",
        "visit_date_id": "int",
        "visit_hour": "int",
        "visit_year": "int",
        "visit_month": "int",
        "day_of_week": "string",
        "season": "string",
        "time_of_day": "string",
        "urgency_level": "string",
        "nurse_patient_ratio": "int",
        "specialist_count": "int",
        "facility_beds": "int",
        "time_to_registration_min": "int",
        "time_to_triage_min": "int",
        "time_to_doctor_min": "int",
        "total_wait_time_min": "int",
        "wait_time_category": "string",
        "benchmark_met": "boolean",
        "patient_outcome": "string",
        "patient_satisfaction": "int",
    },
    natural_key=(),
    constraints=[
        *not_null("visit_id", "patient_id", "day_of_week", "season", "time_of_day"),
        in_set("urgency_level", domain.URGENCY_LEVELS),
        *between("patient_satisfaction", 1, 5),
        *non_negative(
            "nurse_patient_ratio",
            "specialist_count",
            "facility_beds",
            "total_wait_time_min",
        ),
    ],
    foreign_keys=[
        ForeignKey("hospital_id", "hospital_name", DIM_HOSPITAL),
        ForeignKey("region_id", "region", DIM_REGION, among="province IS NULL"),
        ForeignKey("visit_date_id", "visit_date", DIM_DATE),
    ],
    year="visit_year",
)

FACT_WAIT_TIMES = StarTable(
    "fact_provincial_wait_times",
    {
        "wait_time_id": "bigint",
        "procedure_id": "bigint",
        "region_id": "bigint",
        "reporting_level": "string",
        "data_year": "int",
        "metric": "string",
        "unit_of_measurement": "string",
        "indicator_result": "decimal(10,2)",
    },
    natural_key=("procedure_id", "region_id", "data_year", "metric"),
    constraints=[
        *not_null("reporting_level", "metric"),
        *between("data_year", 2008, 2030),
        *non_negative("indicator_result"),
    ],
    foreign_keys=[
        ForeignKey("procedure_id", "indicator", DIM_PROCEDURE),
        ForeignKey("region_id", "province", DIM_REGION, among="province IS NOT NULL"),
    ],
    year="data_year",
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PATIENT,
    DIM_HOSPITAL,
    DIM_CONDITION,
    DIM_REGION,
    DIM_PROCEDURE,
)

# Fact tables keyed by the name of their cleaned source dataset.
FACTS = {
    "admissions": FACT_ADMISSIONS,
    "er_visits": FACT_ER_VISITS,
    "wait_times": FACT_WAIT_TIMES,
}

TABLES = (*DIMENSIONS, *FACTS.values())
