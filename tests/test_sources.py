"""Tests for reading raw tables and files and for writing tables."""

import csv
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import made_up
from wardlens.errors import JobError, MissingColumnsError, MissingInputError
from wardlens.plans.ingest import deliveries
from wardlens.sources import exports, scratch
from wardlens.sources.feeds import WAIT_SHEET_FEED
from wardlens.sources.raw import ADMISSIONS
from wardlens.sources.tables import Table, UpsertTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_input_error_names_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="admissions_raw"):
        ADMISSIONS.read(spark, str(tmp_path))


def test_empty_input_directory_raises_missing_input_error(spark, tmp_path):
    Path(ADMISSIONS.location(tmp_path)).mkdir()
    with pytest.raises(MissingInputError, match="no readable Parquet files"):
        ADMISSIONS.read(spark, str(tmp_path))


def test_missing_columns_error_lists_columns(spark, odd_data, tmp_path):
    ADMISSIONS.read(spark, odd_data).drop("age", "doctor").write.parquet(
        ADMISSIONS.location(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="age, doctor"):
        ADMISSIONS.read(spark, str(tmp_path))


def test_replace_supports_reading_from_same_table(spark, tmp_path):
    table = Table(spark, tmp_path, "numbers")
    assert not table.exists()
    table.replace(spark.range(3))
    table.append(spark.range(3, 4))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert ids(Table(spark, tmp_path, "numbers").read()) == [10, 11, 12, 13]


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost on purpose"):
        table.replace(
            spark.range(0, 1, 1, 1).selectExpr(
                "IF(id < 0, id, raise_error('lost on purpose')) AS id"
            )
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(1))) == [0]


def test_upserts_are_idempotent_and_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MIN_CHANGES_TO_FOLD", 2)
    totals = UpsertTable(
        Table(spark, tmp_path, "totals"),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals.upsert(spark.range(0, 2, 1, 1).selectExpr("id", "1L AS n"), batch_id)
    assert sorted(map(tuple, totals.read().collect())) == [(0, 4), (1, 4)]
    assert [Path(folder).name for folder in totals.table.current_folders()] == [
        "00000004-batch2-whole",
        "00000005-batch3-added",
    ]


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert scratch.output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_spark)


def test_csv_export_import_round_trip(spark, tmp_path):
    edge_case_names = ['The "Elm", Ward', " padded ", "иван", None]
    admissions = [
        made_up.make_admission(i, hospital=name, billing_amount=i + 0.25)
        for i, name in enumerate(edge_case_names)
    ]
    original_df = ADMISSIONS.read(
        spark, made_up.write_raw_tables(tmp_path / "raw", admissions=admissions)
    )
    exports.export_files(
        original_df.select(*ADMISSIONS.source_columns), str(tmp_path / "csv")
    )
    imported_df = deliveries.import_files(
        spark, "admissions", str(tmp_path / "csv"), str(tmp_path / "again")
    )
    sorted_dfs = (
        df.orderBy("source_row").select(*ADMISSIONS.source_columns)
        for df in (original_df, imported_df)
    )
    assert next(sorted_dfs).collect() == next(sorted_dfs).collect()


def test_import_preserves_row_order_across_file_splits(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for name, results in (("a.csv", range(300)), ("b.csv", range(300, 320))):
        with open(tmp_path / "csv" / name, "w", newline="") as file:
            rows = (
                ["Provincial", "Eastmark", "", "CABG", "Volume", "2020", "Days", result]
                for result in results
            )
            csv.writer(file).writerows(
                [["Table 1"], WAIT_SHEET_FEED.headers.values(), *rows]
            )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    try:
        imported_df = deliveries.import_files(
            spark, "wait_times", str(tmp_path / "csv"), str(tmp_path)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        int(row.indicator_result) for row in imported_df.orderBy("source_row").collect()
    ] == list(range(320))

    appended_df = deliveries.import_files(
        spark, "wait_times", str(tmp_path / "csv" / "b.csv"), str(tmp_path)
    )
    results = [
        int(row.indicator_result) for row in appended_df.orderBy("source_row").collect()
    ]
    assert results == [*range(320), *range(300, 320)]


def test_reports_rejected_files_and_malformed_lines(spark, odd_data, caplog):
    caplog.set_level("INFO", "wardlens")
    deliveries.read_admissions_files(spark, odd_data)
    assert "18 malformed lines" in caplog.text
    report_path = Path(caplog.text.split("3 files refused, listed at ")[1].split()[0])
    rejected_files = dict(
        Table(spark, report_path.parent, report_path.name).read().collect()
    )
    assert len(rejected_files) == 3 and rejected_files["short.csv"] == "age,name"


def test_database_export_preserves_order_and_skips_empty_tables(spark):
    tables = {
        "dimension": spark.range(1),
        "nothing": spark.range(0),
        "fact": spark.range(2),
    }
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        exports.append_to_database(tables, "jdbc:made-up")
    writes = [(call.args[1], call.kwargs["mode"]) for call in mock_jdbc.call_args_list]
    assert writes == [("dimension", "append"), ("fact", "append")]
