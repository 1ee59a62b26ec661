"""Build the six dimensions: deduplicate members, then assign gapless surrogate keys in name order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import domain
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.checks import passes_checks
from wardlens.operators.dedupe import deduplicate_by_key
from wardlens.operators.ordering import number_rows
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.ingest.clean_tables import CleanTables
from wardlens.plans.ingest.er_visits import read_clean_er_visits
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.plans.warehouse import schema
from wardlens.plans.warehouse.schema import StarTable
from wardlens.sources.scratch import choose_num_buckets, stage
from wardlens.sources.tables import Table

PATIENT_ATTRIBUTES = ("age", "age_group", "gender", "blood_type")


def calendar_days(admissions: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct admission, discharge and ER visit dates with their calendar attributes."""
    stay_dates_df = admissions.select(
        F.explode(F.array("date_of_admission", "discharge_date")).alias("full_date")
    )
    return (
        stay_dates_df.union(visits.select("visit_date"))
        .dropna()
        .distinct()
        .selectExpr(
            "year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_id",
            "full_date",
            "year(full_date) AS year",
            "quarter(full_date) AS quarter",
            "month(full_date) AS month_num",
            "date_format(full_date, 'MMMM') AS month_name",
            "day(full_date) AS day_of_month",
            "weekday(full_date) AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "weekday(full_date) >= 5 AS is_weekend",
            "weekday(full_date) < 5 AS is_weekday",
        )
    )


def has_valid_demographics() -> Column:
    """Return a predicate matching clean admissions with a valid age, gender and blood type."""
    return passes_checks(schema.DEMOGRAPHIC_CONSTRAINTS)


def patients(
    admissions: DataFrame, attributes: tuple[str, ...] = PATIENT_ATTRIBUTES
) -> DataFrame:
    """Return the first record with valid demographics for each name, the only available patient identifier."""
    valid_df = admissions.filter(all_not_null_sql("name")).filter(
        has_valid_demographics()
    )
    attributes_df = valid_df.selectExpr(
        "name AS patient_name", "source_row", *attributes
    )
    return deduplicate_by_key(attributes_df, ["patient_name"], ["source_row"]).drop(
        "source_row"
    )


def hospitals(admissions: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per hospital name with its source dataset. Only ER visits provide region and bed count."""
    admission_hospitals_df = (
        admissions.filter(all_not_null_sql("hospital"))
        .selectExpr("hospital AS hospital_name")
        .distinct()
    )
    attributes_df = visits.select(
        "hospital_name", "source_row", "region", "facility_beds"
    )
    er_hospitals_df = deduplicate_by_key(
        attributes_df.filter(all_not_null_sql("hospital_name")),
        ["hospital_name"],
        ["source_row"],
    )
    return (
        admission_hospitals_df.withColumn("admits", F.lit(True))
        .join(er_hospitals_df, "hospital_name", "full")
        .selectExpr(
            "hospital_name",
            "region",
            "IF(facility_beds >= 0, facility_beds, NULL) AS facility_beds",
            "CASE WHEN source_row IS NULL THEN 'admissions' WHEN admits THEN 'both' ELSE 'er' END AS source",
        )
    )


def conditions(admissions: DataFrame) -> DataFrame:
    """Return one row per medical condition, with the medication from its first admission."""
    condition_medications_df = (
        admissions.selectExpr(
            "medical_condition AS condition_name",
            "medication AS typical_medication",
            "source_row",
        )
        .filter(all_not_null_sql("condition_name"))
        .groupBy("condition_name", "typical_medication")
        .agg(F.min("source_row").alias("source_row"))
    )
    return deduplicate_by_key(
        condition_medications_df, ["condition_name"], ["source_row"]
    ).drop("source_row")


def provinces(wait_times: DataFrame) -> DataFrame:
    """Return the distinct provinces in the wait-time data as region dimension members."""
    provinces_df = (
        wait_times.select("province").filter(all_not_null_sql("province")).distinct()
    )
    return provinces_df.select(
        F.col("province").alias("region_name"),
        "province",
        F.lit(domain.COUNTRY).alias("country"),
    )


def regions(visits: DataFrame, wait_times: DataFrame) -> DataFrame:
    """Union the provinces with the ER visit regions, which have a null province."""
    er_regions_df = (
        visits.filter(all_not_null_sql("region"))
        .selectExpr("region AS region_name")
        .distinct()
    )
    return provinces(wait_times).unionByName(
        er_regions_df.withColumn("country", F.lit(domain.COUNTRY)),
        allowMissingColumns=True,
    )


def procedures(wait_times: DataFrame) -> DataFrame:
    """Return one row per procedure. Benchmark and category are left null for manual entry."""
    indicators_df = (
        wait_times.select("indicator").filter(all_not_null_sql("indicator")).distinct()
    )
    return indicators_df.selectExpr(
        "indicator AS procedure_name",
        "CAST(NULL AS int) AS benchmark_days",
        "CAST(NULL AS string) AS procedure_category",
    )


def build_dimension_members(table: StarTable, clean_tables: CleanTables) -> DataFrame:
    """Build a dimension's rows from its clean source tables, without surrogate keys."""
    build_members, *datasets = {
        "dim_date": (calendar_days, "admissions", "er_visits"),
        "dim_patient": (patients, "admissions"),
        "dim_hospital": (hospitals, "admissions", "er_visits"),
        "dim_condition": (conditions, "admissions"),
        "dim_region": (regions, "er_visits", "wait_times"),
        "dim_procedure": (procedures, "wait_times"),
    }[table.name]
    return build_members(*(clean_tables[dataset] for dataset in datasets))


def with_surrogate_keys(table: StarTable, df: DataFrame) -> DataFrame:
    """Assign surrogate keys and conform to the table schema. Dates keep their key; provinces precede other regions."""
    df = stage(df)
    if table.primary_key in df.columns:
        return table.conform(df)
    order_by = [table.natural_key[0]]
    if table is schema.DIM_REGION:
        df = df.withColumn("no_province", F.isnull("province"))
        order_by = ["no_province", *order_by]
    return table.conform(
        number_rows(df, order_by, table.primary_key, buckets=choose_num_buckets(df))
    )


def write_dimension(table: StarTable, df: DataFrame, folder: str | None) -> DataFrame:
    """Assign surrogate keys, overwrite the dimension table and return the stored rows."""
    return Table(df.sparkSession, folder, table.name).replace(
        with_surrogate_keys(table, df)
    )


def load_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with only the dates present in the data, not a continuous calendar."""
    dates_df = calendar_days(
        read_clean_admissions(spark, data_dir), read_clean_er_visits(spark, data_dir)
    )
    return write_dimension(schema.DIM_DATE, dates_df, out_dir)


def load_dim_patient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the patient dimension from the first record with valid demographics for each name."""
    return write_dimension(
        schema.DIM_PATIENT, patients(read_clean_admissions(spark, data_dir)), out_dir
    )


def load_dim_hospital(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the conformed hospital dimension shared by admissions and ER visits."""
    hospitals_df = hospitals(
        read_clean_admissions(spark, data_dir), read_clean_er_visits(spark, data_dir)
    )
    return write_dimension(schema.DIM_HOSPITAL, hospitals_df, out_dir)


def load_dim_condition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the condition dimension, with the first medication recorded for each condition."""
    return write_dimension(
        schema.DIM_CONDITION,
        conditions(read_clean_admissions(spark, data_dir)),
        out_dir,
    )


def load_dim_region(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the region dimension, assigning keys to provinces first and then to ER visit regions."""
    regions_df = regions(
        read_clean_er_visits(spark, data_dir), read_clean_wait_times(spark, data_dir)
    )
    return write_dimension(schema.DIM_REGION, regions_df, out_dir)


def load_dim_procedure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the procedure dimension."""
    return write_dimension(
        schema.DIM_PROCEDURE,
        procedures(read_clean_wait_times(spark, data_dir)),
        out_dir,
    )
