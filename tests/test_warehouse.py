"""Tests for loading the star schema: keys, rejected rows, reruns, restarts and merges."""

from datetime import datetime

import pytest

from tests import made_up
from tests.comparing import assert_matches_reference
from tests.made_up import make_admission, make_wait_time, make_visit
from wardlens.errors import ForeignKeyError, MissingInputError, QualityGateError
from wardlens.plans.ingest.admissions import ingest_admissions, read_clean_admissions
from wardlens.plans.ingest.er_visits import read_clean_er_visits
from wardlens.plans.ingest.wait_times import read_clean_wait_times
from wardlens.plans.quality.audits import (
    check_warehouse_integrity,
    warehouse_integrity_audit,
)
from wardlens.plans.reports.stored import (
    STORED_REPORTS,
    publish_reports,
    unpivot_reports,
)
from wardlens.plans.warehouse import facts, gated_run, merges, schema
from wardlens.plans.warehouse.refresh import Warehouse, warehouse_full_refresh
from wardlens.sources.tables import Table


def stop(*_):
    raise RuntimeError("stopped on purpose")


@pytest.fixture(scope="module")
def loaded(spark, odd_data, tmp_path_factory):
    """Load a warehouse from the edge-case tables and return its directory and integrity audit results."""
    out_dir = str(tmp_path_factory.mktemp("warehouse"))
    return out_dir, warehouse_integrity_audit(spark, odd_data, out_dir).collect()


@pytest.fixture(scope="module")
def warehouse(spark, loaded):
    return Warehouse(spark, loaded[0])


def test_stored_tables_satisfy_all_keys_and_constraints(loaded):
    _, audit = loaded
    assert sum(rule.rule_kind == "foreign_key" for rule in audit) == 10
    assert [rule for rule in audit if not rule.passed] == []


def test_audit_detects_constraint_violations(warehouse, monkeypatch):
    original_read = warehouse.read
    procedures_df = original_read(schema.DIM_PROCEDURE).filter(
        "procedure_name != 'Hip Replacement'"
    )
    corrupt_df = procedures_df.union(procedures_df.filter("procedure_id = 1"))
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: (
            corrupt_df if table is schema.DIM_PROCEDURE else original_read(table)
        ),
    )
    failed_rules = {
        (rule.column_name, rule.rule_kind)
        for rule in check_warehouse_integrity(warehouse).collect()
        if not rule.passed
    }
    assert failed_rules == {
        ("procedure_id", "primary_key"),
        ("procedure_name", "unique"),
        ("procedure_id", "foreign_key"),
    }


@pytest.mark.parametrize("table", schema.TABLES, ids=lambda table: table.name)
def test_full_refresh_matches_individual_loads(warehouse, odd_data, table):
    reference_name = (
        "load_fact_wait_times"
        if table is schema.FACT_WAIT_TIMES
        else f"load_{table.name}"
    )
    assert_matches_reference(warehouse.read(table), reference_name, odd_data)


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_stored_warehouse_reports_match_reference(warehouse, odd_data, name):
    reference_name = "warehouse_full_refresh" if name == "row_counts" else name
    assert_matches_reference(STORED_REPORTS[name](warehouse), reference_name, odd_data)


def test_single_year_report_prunes_other_partitions(spark, warehouse, loaded):
    warehouse_2023 = Warehouse(spark, loaded[0], years=[2023])
    assert {
        file.split("/")[-2]
        for file in warehouse_2023.read(schema.FACT_ADMISSIONS).inputFiles()
    } == {"year=2023"}
    build_kpis = STORED_REPORTS["yearly_admission_kpis"]
    assert (
        build_kpis(warehouse_2023).collect()
        == build_kpis(warehouse).filter("admission_year = 2023").collect()
    )


def test_reports_can_be_republished_without_reloading(
    spark, warehouse, loaded, odd_data
):
    publish_reports(spark, loaded[0])
    assert_matches_reference(
        unpivot_reports(publish_reports(spark, loaded[0])),
        "stored_warehouse_reports",
        odd_data,
    )
    assert Warehouse(spark, loaded[0]).folder == warehouse.folder


def test_every_admission_is_loaded_or_rejected_with_reason(spark, warehouse, odd_data):
    rejected_rows = (
        Table(spark, warehouse.folder, "fact_admissions_rejected").read().collect()
    )
    loaded_ids = [
        row.admission_id for row in warehouse.read(schema.FACT_ADMISSIONS).collect()
    ]
    clean_count = read_clean_admissions(spark, odd_data).count()
    assert sorted(loaded_ids + [row.admission_id for row in rejected_rows]) == list(
        range(1, clean_count + 1)
    )
    assert [
        row.failed_checks for row in rejected_rows if row.name == "Never Plausible"
    ] == ["name:known_patient"]


def test_stale_dimension_fails_fact_load_before_write(
    spark, warehouse, odd_data, tmp_path
):
    stale_tables = warehouse.tables()
    stale_tables |= {
        name: stale_tables[name].limit(0) for name in ("dim_hospital", "dim_date")
    }
    with pytest.raises(ForeignKeyError, match="hospital_id .* visit_date_id"):
        facts.write_visits_fact(
            read_clean_er_visits(spark, odd_data), stale_tables, str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_reingest_overwrites_clean_table(spark, tmp_path, caplog):
    caplog.set_level("INFO", "wardlens")
    first_data_dir = made_up.write_raw_tables(
        tmp_path / "first", admissions=[make_admission(1), make_admission(2)]
    )
    admissions = [
        make_admission(9, name="last ONE"),
        make_admission(4, billing_amount=-1.0),
        make_admission(2, blood_type="ab+"),
    ]
    ingest_admissions(spark, first_data_dir, tmp_path / "out")
    clean_df = ingest_admissions(
        spark,
        made_up.write_raw_tables(tmp_path / "second", admissions=admissions),
        tmp_path / "out",
    )
    clean_rows = sorted(
        map(tuple, clean_df.select("admission_id", "name", "blood_type").collect())
    )
    assert clean_rows == [(1, "Ada Quill", "AB+"), (2, "Last One", "O+")]
    assert "3 read, 2 kept, 1 dropped" in caplog.text


@pytest.fixture
def flawless_data(tmp_path):
    return made_up.write_raw_tables(
        tmp_path / "raw",
        admissions=[make_admission(1)],
        visits=[make_visit(1)],
        figures=[make_wait_time(1)],
    )


def test_failed_load_publishes_nothing_and_resumes_on_restart(
    spark, flawless_data, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(facts, "store_wait_times_fact", stop)
        gated_run.run_gated_pipeline(spark, flawless_data, out_dir)
    with pytest.raises(MissingInputError):
        Warehouse(spark, out_dir)

    monkeypatch.setattr(gated_run, "check_all", stop)
    for stage in gated_run.INGEST_STAGES:
        monkeypatch.setitem(gated_run.INGEST_STAGES, stage, stop)
    run_log = (
        gated_run.gated_run_with_restart(spark, flawless_data, out_dir)
        .orderBy("attempt", "stage")
        .collect()
    )
    assert [entry.status for entry in run_log] == ["done"] * 4 + ["reused"] * 4 + [
        "done"
    ] + ["reused"] * 5
    assert run_log[-1].row_count == 11
    assert Warehouse(spark, out_dir).read(schema.DIM_HOSPITAL).first().source == "both"


def test_failed_quality_gate_prevents_warehouse_write(spark, odd_data, tmp_path):
    with pytest.raises(QualityGateError):
        gated_run.run_gated_pipeline(spark, odd_data, str(tmp_path))
    assert not (tmp_path / "warehouse").exists()


def test_full_refresh_replaces_all_previous_rows(
    spark, warehouse, loaded, empty_data, caplog
):
    assert {
        table.row_count
        for table in warehouse_full_refresh(spark, empty_data, loaded[0]).collect()
    } == {0}
    assert caplog.text.count("had no rows to load") == 9
    assert (
        warehouse.read(schema.DIM_PATIENT).count() > 0
    ), "a reader of the previous edition is not disturbed"


def test_merge_dim_patient_is_idempotent(spark, odd_data, tmp_path):
    merges.merge_dim_patient(spark, odd_data, str(tmp_path))
    assert_matches_reference(
        merges.merge_dim_patient(spark, odd_data, str(tmp_path)),
        "merge_dim_patient",
        odd_data,
    )


def test_release_merge_is_idempotent_and_independent_of_cutoff(
    spark, odd_data, tmp_path
):
    for cutoff in (datetime(2022, 1, 1), datetime(2000, 1, 1)):
        merged_df = merges.merge_wait_time_releases(
            spark, odd_data, str(tmp_path), cutoff
        )
        assert_matches_reference(merged_df, "merge_wait_time_releases", odd_data)


def test_small_release_upsert_writes_only_its_own_rows(spark, tmp_path):
    wait_times = [make_wait_time(i, province=f"Province {i}") for i in range(200)]
    restated_row = make_wait_time(
        999,
        province="Province 7",
        indicator_result="1",
        received_at=datetime(2030, 1, 1),
    )
    table = merges.open_wait_times_table(spark, str(tmp_path / "out"))
    for name, release in (("first", wait_times), ("second", [restated_row])):
        data_dir = made_up.write_raw_tables(tmp_path / name, figures=release)
        merges.upsert_release(table, read_clean_wait_times(spark, data_dir))
    assert [
        spark.read.parquet(folder).count() for folder in table.table.current_folders()
    ] == [200, 1]
    assert (
        sorted(row.indicator_result for row in table.read().collect())
        == [1] + [100] * 199
    )
