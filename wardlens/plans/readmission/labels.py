"""30-day readmission labels and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.functions.clinical import is_readmission
from wardlens.operators.metrics import class_counts
from wardlens.operators.ordering import with_next_row
from wardlens.plans.ingest.admissions import (
    build_admissions_table,
    read_clean_admissions,
)
from wardlens.sources.raw import ADMISSIONS

LABEL = "readmitted_30d"


def with_readmission_label(
    admissions: DataFrame, patient_col: str = "name"
) -> DataFrame:
    """Add the patient's next admission date, the days from discharge to that date, and the readmission label.

    Stays are ordered by admission date (nulls last), then by source row. The cleaned name is the
    dataset's only patient identifier; pass a different ``patient_col`` if a better one is available.
    """
    flagged = admissions.withColumn("_undated", F.isnull("date_of_admission"))
    with_next = with_next_row(
        flagged,
        [patient_col],
        ["_undated", "date_of_admission", "source_row"],
        "_next",
        "source_row",
    )
    next_date = F.when(F.isnotnull(patient_col), F.col("_next.date_of_admission"))
    gap_days = F.datediff(next_date, "discharge_date")
    return with_next.withColumns(
        {
            "next_admission_date": next_date,
            "days_to_readmission": gap_days,
            LABEL: is_readmission(gap_days).cast("int"),
        }
    ).drop("_undated", "_next")


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every clean admission by whether the patient was readmitted within 30 days of discharge."""
    labelled = with_readmission_label(
        build_admissions_table(ADMISSIONS.read(spark, data_dir))
    )
    stay_cols = ("admission_id", "name", "date_of_admission", "discharge_date")
    return labelled.select(
        *stay_cols, "next_admission_date", "days_to_readmission", LABEL
    )


def readmission_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate and the positive class weight that balances the classes."""
    counts = with_readmission_label(read_clean_admissions(spark, data_dir)).agg(
        *class_counts(LABEL)
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    return counts.select(
        (positives + negatives).alias("total_admissions"),
        positives.alias("readmitted"),
        negatives.alias("not_readmitted"),
        percent(positives, positives + negatives).alias("pct_readmitted"),
        F.try_divide(negatives, positives).alias("positive_weight"),
    )
