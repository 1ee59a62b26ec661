"""Raw input tables and their explicit schemas. Column types are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import MissingColumnsError, MissingInputError
from wardlens.sources import folders


@dataclass(frozen=True)
class RawTable:
    """A Parquet file or directory ``<name>.parquet`` with the Spark type of each required column."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def source_columns(self) -> list[str]:
        """The columns provided by the source system, excluding ingestion metadata."""
        return [
            column
            for column in self.columns
            if column not in ("source_row", "received_at")
        ]

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return folders.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, raising if it is missing, unreadable or lacks required columns."""
        path = self.location(data_dir)
        if not folders.exists(spark, path):
            raise MissingInputError(f"Input {self.name} was not found at {path}.")
        try:
            actual_columns = {
                column.lower() for column in spark.read.parquet(path).columns
            }
        except AnalysisException as exc:
            raise MissingInputError(
                f"Input {path} holds no readable Parquet files."
            ) from exc
        missing_columns = [
            column for column in self.columns if column not in actual_columns
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"Input {path} lacks required columns: {', '.join(missing_columns)}."
            )
        return spark.read.schema(self.schema).parquet(path)


ADMISSIONS = RawTable(
    "admissions_raw",
    {
        "source_row": "bigint",
        "name": "string",
        "age": "int",
        "gender": "string",
        "blood_type": "string",
        "medical_condition": "string",
        "date_of_admission": "string",
        "doctor": "string",
        "hospital": "string",
        "insurance_provider": "string",
        "billing_amount": "double",
        "room_number": "int",
        "admission_type": "string",
        "discharge_date": "string",
        "medication": "string",
        "test_results": "string",
        "received_at": "timestamp_ntz",
    },
)

ER_VISITS = RawTable(
    "er_visits_raw",
    {
        "source_row": "bigint",
        "visit_id": "string",
        "patient_id": "string",
        "hospital_id": "string",
        "hospital_name": "string",
        "region": "string",
        "visit_datetime": "string",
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
        "patient_outcome": "string",
        "patient_satisfaction": "int",
        "received_at": "timestamp_ntz",
    },
)

WAIT_TIMES = RawTable(
    "wait_times_raw",
    {
        "source_row": "bigint",
        "reporting_level": "string",
        "province": "string",
        "region": "string",
        "indicator": "string",
        "metric": "string",
        "data_year": "string",
        "unit_of_measurement": "string",
        "indicator_result": "string",
        "extra_1": "string",
        "extra_2": "string",
        "received_at": "timestamp_ntz",
    },
)

SCORING_REQUESTS = RawTable(
    "scoring_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "age": "int",
        "gender": "string",
        "blood_type": "string",
        "medical_condition": "string",
        "admission_type": "string",
        "insurance_provider": "string",
        "length_of_stay_days": "int",
        "billing_amount": "double",
        "test_results": "string",
        "medication": "string",
    },
)

LANDING_LINES = RawTable(
    "landing_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_text": "string",
    },
)
