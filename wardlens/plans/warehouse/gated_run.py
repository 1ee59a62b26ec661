"""Nightly pipeline: ingestion, quality gate and warehouse refresh, restartable at any point."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import QualityGateError
from wardlens.plans.ingest.admissions import ingest_admissions
from wardlens.plans.ingest.clean_tables import read_clean_tables
from wardlens.plans.ingest.er_visits import ingest_er_visits
from wardlens.plans.ingest.wait_times import ingest_wait_times
from wardlens.plans.quality.gate import check_all
from wardlens.plans.warehouse.refresh import refresh
from wardlens.session import run_concurrently
from wardlens.sources import folders
from wardlens.sources.scratch import output_folder

log = logging.getLogger(__name__)

RUN_LOG_FOLDER = "run_log"
GATE = "quality_gate"
REFRESH = "warehouse_full_refresh"
INGEST_STAGES = {
    "ingest_admissions": ingest_admissions,
    "ingest_er_visits": ingest_er_visits,
    "ingest_wait_times": ingest_wait_times,
}


def read_run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the run log in ``out_dir``, which holds the status of each stage in each attempt."""
    schema = "attempt int, stage string, status string, row_count bigint"
    return spark.read.schema(schema).json(folders.join(out_dir, RUN_LOG_FOLDER))


class _RunAttempt:
    """A single pipeline attempt. Each stage is logged on completion so that progress survives a crash."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.folder = folders.join(out_dir, RUN_LOG_FOLDER)
        previous_attempts = [
            int(filename.split("-")[0])
            for filename in folders.list_dir(spark, self.folder)
            if filename[0].isdigit()
        ]
        self.number = max(previous_attempts, default=0) + 1
        self.finished: dict[str, int] = {}
        if previous_attempts:
            executed_stages_df = read_run_log(spark, out_dir).filter(
                "status != 'skipped'"
            )
            self.finished = dict(
                executed_stages_df.select("stage", "row_count").collect()
            )

    def record(self, stage: str, status: str, row_count: int) -> None:
        entry = {
            "attempt": self.number,
            "stage": stage,
            "status": status,
            "row_count": row_count,
        }
        folders.create_file(
            self.spark,
            folders.join(self.folder, f"{self.number}-{stage}.json"),
            json.dumps(entry),
        )
        log.info("Attempt %d, %s: %s (%d)", self.number, stage, status, row_count)

    def run_once(self, stage: str, stage_fn: Callable[[], int]) -> None:
        """Run ``stage_fn``, which returns a row count, unless a previous attempt completed the stage."""
        if stage in self.finished:
            self.record(stage, "reused", self.finished[stage])
        else:
            self.record(stage, "done", stage_fn())


def run_gated_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str, override_gate: bool = False
) -> DataFrame:
    """Run all stages, reusing those completed by a previous attempt in ``out_dir``, and return the run log.

    A failed quality gate raises :class:`QualityGateError` before anything is written to the warehouse,
    unless ``override_gate`` is set. Use a new ``out_dir`` for new input data.
    """
    attempt = _RunAttempt(spark, out_dir)

    def run_ingest_stage(stage: str) -> None:
        attempt.run_once(
            stage, lambda: INGEST_STAGES[stage](spark, data_dir, out_dir).count()
        )

    run_concurrently(
        spark, *(partial(run_ingest_stage, stage) for stage in INGEST_STAGES)
    )
    clean_tables = read_clean_tables(spark, out_dir)

    failure_count = attempt.finished.get(GATE)
    if failure_count is None:
        failure_count = check_all(clean_tables).filter("NOT passed").count()
    if failure_count == 0:
        attempt.record(GATE, "reused" if GATE in attempt.finished else "done", 0)
    elif override_gate:
        attempt.record(GATE, "overridden", failure_count)
    else:
        attempt.record(GATE, "failed", failure_count)
        attempt.record(REFRESH, "skipped", 0)
        raise QualityGateError(
            f"{failure_count} quality checks failed; the warehouse was not loaded."
        )

    attempt.run_once(
        REFRESH,
        lambda: sum(
            row.row_count for row in refresh(spark, clean_tables, out_dir).collect()
        ),
    )
    return read_run_log(spark, out_dir)


def gated_run_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run with the quality gate enforced, restart with it overridden and return the log of both attempts."""
    out_dir = output_folder(spark, out_dir)
    try:
        run_gated_pipeline(spark, data_dir, out_dir)
    except QualityGateError as exc:
        log.warning("%s Restarting with the override.", exc)
    return run_gated_pipeline(spark, data_dir, out_dir, override_gate=True)
