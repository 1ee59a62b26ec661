"""Export results to files and JDBC databases."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

FILE_FORMATS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}

ROWS_PER_INSERT = 1_000
MAX_CONNECTIONS = 16


def export_files(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write ``df`` as Parquet or as RFC 4180 CSV with a header. Fails if ``path`` already exists."""
    df.write.format(file_format).options(**FILE_FORMATS[file_format]).save(path)


def append_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append to database tables over JDBC in the given order, so list dimensions before facts.

    Inserts are batched and connections are capped to limit database load. Empty tables are skipped.
    """
    options = {
        "batchsize": str(ROWS_PER_INSERT),
        "numPartitions": str(MAX_CONNECTIONS),
        **(properties or {}),
    }
    for name, df in tables.items():
        if df.isEmpty():
            log.warning("%s is empty and was not sent to the database", name)
        else:
            df.write.jdbc(url, name, mode="append", properties=options)
