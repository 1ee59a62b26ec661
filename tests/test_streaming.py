"""Tests for stream recovery after a failure and for corrections from late-arriving rows."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import assert_matches_reference, run_reference_query
from tests.made_up import make_admission, make_scoring_request
from wardlens.sources import raw
from wardlens.sources.tables import Table
from wardlens.streaming.admissions import (
    STREAMED_TABLE,
    stay_history,
    stream_admissions_ingest,
    stream_readmission_alerts,
)
from wardlens.streaming.er_visits import stream_er_daily_waits, stream_er_visit_upsert
from wardlens.streaming.scoring import stream_risk_scoring


def append_raw_file(table, rows, data_dir):
    """Write the rows to a new Parquet file in the raw table's directory."""
    table_dir = Path(table.location(data_dir))
    made_up.write_parquet_file(
        table, rows, table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    )


@contextmanager
def stopping_after_the_first_write():
    """Fail a stream after its rows are written but before the micro-batch is committed."""
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Table, "append", append_then_fail)
        yield


@pytest.mark.parametrize(
    "job, table, make_rows",
    [
        (stream_admissions_ingest, raw.ADMISSIONS, made_up.odd_admissions),
        (stream_readmission_alerts, raw.ADMISSIONS, made_up.odd_admissions),
        (stream_er_visit_upsert, raw.ER_VISITS, made_up.odd_visits),
        (stream_er_daily_waits, raw.ER_VISITS, made_up.odd_visits),
    ],
)
def test_stream_writes_exactly_once_after_failure_before_commit(
    spark, tmp_path, job, table, make_rows
):
    data_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    rows = make_rows()
    append_raw_file(table, rows[:500], data_dir)
    with stopping_after_the_first_write():
        job(spark, data_dir, out_dir)
    append_raw_file(table, rows[500:], data_dir)
    job(spark, data_dir, out_dir)
    assert_matches_reference(job(spark, data_dir, out_dir), job.__name__, data_dir)


def test_scoring_requests_are_deduplicated_across_restart(spark, tmp_path):
    data_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    append_raw_file(raw.ADMISSIONS, [], data_dir)
    append_raw_file(
        raw.SCORING_REQUESTS,
        [make_scoring_request(1), make_scoring_request(1), make_scoring_request(2)],
        data_dir,
    )
    with stopping_after_the_first_write():
        stream_risk_scoring(spark, data_dir, out_dir)
    append_raw_file(
        raw.SCORING_REQUESTS,
        [make_scoring_request(2), make_scoring_request(3)],
        data_dir,
    )
    assert sorted(
        row.request_id
        for row in stream_risk_scoring(spark, data_dir, out_dir).collect()
    ) == [1, 2, 3]


def test_valid_admissions_are_written_once_across_micro_batches(
    spark, odd_data, tmp_path
):
    stream_admissions_ingest(spark, odd_data, str(tmp_path))
    table = Table(spark, tmp_path, STREAMED_TABLE)
    columns, expected = run_reference_query("ingest_admissions", odd_data)
    assert len(table.current_folders()) == 3
    assert sorted(map(tuple, table.read().select(*columns[1:]).collect())) == sorted(
        row[1:] for row in expected
    )


def test_late_arriving_stays_update_and_retract_alert(spark, tmp_path):
    data_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")

    def ingest_and_get_alerts(*stays):
        rows = [
            make_admission(
                source_row,
                date_of_admission=f"2023-03-{start_day}",
                discharge_date=f"2023-03-{end_day}",
            )
            for source_row, start_day, end_day in stays
        ]
        append_raw_file(raw.ADMISSIONS, rows, data_dir)
        alerts = stream_readmission_alerts(spark, data_dir, out_dir).collect()
        return sorted(
            (alert.source_row, alert.next_source_row, alert.days_to_readmission)
            for alert in alerts
        )

    assert ingest_and_get_alerts((1, 10, 14), (2, 28, 29)) == [(1, 2, 14)]
    assert ingest_and_get_alerts((3, 20, 21)) == [(1, 3, 6), (3, 2, 7)]
    assert ingest_and_get_alerts((4, 12, 25)) == [(3, 2, 7)]


def test_readmission_after_long_stay_alerts_unless_it_has_nested_stay(spark, tmp_path):
    data_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    long_stay = {"date_of_admission": "2021-01-01", "discharge_date": "2023-01-30"}
    nested_stay = make_admission(
        3, name="Two", date_of_admission="2021-06-01", discharge_date="2021-06-02"
    )
    initial_stays = [
        make_admission(1, name="One", **long_stay),
        make_admission(2, name="Two", **long_stay),
        nested_stay,
    ]
    append_raw_file(raw.ADMISSIONS, initial_stays, data_dir)
    stream_readmission_alerts(spark, data_dir, out_dir)
    append_raw_file(
        raw.ADMISSIONS,
        [make_admission(4, name="One"), make_admission(5, name="Two")],
        data_dir,
    )
    alerts = stream_readmission_alerts(spark, data_dir, out_dir).collect()
    assert [(alert.source_row, alert.days_to_readmission) for alert in alerts] == [
        (1, 30)
    ]


def test_small_batch_with_very_late_stay_reads_only_nearby_month_partitions(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")

    def make_stay(source_row, month, start_day, end_day):
        dates = {
            "date_of_admission": f"{month}-{start_day}",
            "discharge_date": f"{month}-{end_day}",
        }
        return make_admission(source_row, name=f"Of {month}", **dates)

    months = [
        f"{year}-{month:02}" for year in range(2019, 2025) for month in range(1, 13)
    ]
    append_raw_file(
        raw.ADMISSIONS,
        [make_stay(i, month, 10, 12) for i, month in enumerate(months)],
        data_dir,
    )
    stream_readmission_alerts(spark, data_dir, out_dir)

    scanned_partitions = set()
    original_read = Table.read

    def spy_read(*args):
        df = original_read(*args)
        scanned_partitions.update(
            file.split("/")[-2] for file in df.inputFiles() if "stay_history" in file
        )
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    append_raw_file(
        raw.ADMISSIONS,
        [make_stay(100, "2019-06", 20, 21), make_stay(101, "2024-12", 15, 16)],
        data_dir,
    )
    alerts = stream_readmission_alerts(spark, data_dir, out_dir).collect()
    assert sorted((alert.source_row, alert.next_source_row) for alert in alerts) == [
        (5, 100),
        (71, 101),
    ]
    assert len(scanned_partitions) == 9
    assert [
        spark.read.parquet(folder).count()
        for folder in stay_history(spark, out_dir).current_folders()
    ] == [72, 2]
