"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests import made_up
from wardlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("wardlens-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return made_up.write_raw_tables(
        tmp_path_factory.mktemp("odd"),
        admissions=made_up.odd_admissions(),
        visits=made_up.odd_visits(),
        figures=made_up.make_edge_case_wait_times(),
        requests=made_up.make_edge_case_requests(),
        lines=made_up.make_edge_case_csv_lines(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_raw_tables(tmp_path_factory.mktemp("empty"))
