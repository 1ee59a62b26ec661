"""End-to-end CLI tests, from raw tables to exported reports."""

import pandas as pd
import pytest

from tests import made_up
from wardlens.catalog import JOBS
from wardlens.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(JOBS) and min(map(len, lines)) > 3


def test_quality_gate_sets_exit_code(odd_data, empty_data, caplog):
    assert main(["run", "quality_gate", "--data", empty_data]) == 0
    assert main(["run", "quality_gate", "--data", odd_data]) == 1
    assert "admissions: age:max fails on" in caplog.text


def test_failed_runs_log_the_cause(tmp_path, odd_data, caplog):
    assert main(["run", "er_ingest_report", "--data", str(tmp_path)]) == 1
    assert "er_visits_raw was not found" in caplog.text
    assert main(["run", "ingest_er_visits", "--data", odd_data]) == 1
    assert "--out" in caplog.text


def test_preview_omits_empty_columns(odd_data, capsys):
    assert main(["preview", "wait_times", "--data", odd_data, "--rows", "2"]) == 0
    output = capsys.readouterr().out
    assert "indicator_result" in output and "extra_2" not in output


def test_load_then_report_and_query(tmp_path, capsys):
    admissions = [
        made_up.make_admission(1),
        made_up.make_admission(2, billing_amount=2000.0, age=200),
    ]
    data_dir = made_up.write_raw_tables(tmp_path / "raw", admissions=admissions)
    out_dir = str(tmp_path / "out")
    assert (
        main(["nightly", "--data", data_dir, "--out", out_dir, "--override-gate"]) == 0
    )
    assert "overridden" in capsys.readouterr().out
    assert (
        main(
            [
                "report",
                "yearly_admission_kpis",
                "--out",
                out_dir,
                "--export",
                str(tmp_path / "kpis"),
            ]
        )
        == 0
    )
    exported_pdf = pd.concat(map(pd.read_csv, (tmp_path / "kpis").glob("*.csv")))
    assert exported_pdf[["admission_year", "avg_billing_cad"]].to_numpy().tolist() == [
        [2023, 1500]
    ]
    query = (
        "SELECT patient_name FROM fact_admissions JOIN dim_patient USING (patient_id)"
    )
    assert main(["sql", query, "--out", out_dir]) == 0
    assert capsys.readouterr().out.count("Ada Quill") == 2
