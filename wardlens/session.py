"""SparkSession setup for CLI runs and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wardlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` value applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions. Slice and salt counts scale with it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that executors do not idle between stages.

    Results are returned in input order. Each step inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
