"""Command-line interface. Exits with status 1 when a job or the quality gate fails, so schedulers can react."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlens.catalog import JOBS_BY_AREA, JOBS
from wardlens.errors import JobError, QualityGateError
from wardlens.operators.profiling import drop_empty_columns, preview
from wardlens.plans.ingest.deliveries import import_files
from wardlens.plans.quality.audits import check_warehouse_integrity
from wardlens.plans.reports.stored import (
    STORED_REPORTS,
    publish_reports,
    unpivot_reports,
)
from wardlens.plans.warehouse.gated_run import run_gated_pipeline
from wardlens.plans.warehouse.refresh import Warehouse
from wardlens.session import build_session
from wardlens.sources.exports import FILE_FORMATS, append_to_database, export_files
from wardlens.sources.feeds import FEEDS

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run one job on the raw tables."""
    job = JOBS[given.job]
    if "out_dir" not in inspect.signature(job).parameters:
        return job(spark, given.data)
    if not given.out:
        raise JobError(f"{given.job} stores tables; say where with --out.")
    return job(spark, given.data, given.out)


def _import(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Add delivered CSV files to a raw table."""
    return import_files(spark, given.feed, given.files, given.data)


def _preview(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Show the first or last rows of a raw table, without its empty columns."""
    df = drop_empty_columns(FEEDS[given.feed].table.read(spark, given.data))
    return preview(df, "source_row", given.rows, from_end=given.last)


def _nightly(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run ingest, quality gate and warehouse refresh, resuming an earlier attempt in the same folder."""
    return run_gated_pipeline(
        spark, given.data, given.out, given.override_gate
    ).orderBy("attempt", "stage")


def _report(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a report on the stored warehouse."""
    return STORED_REPORTS[given.report](Warehouse(spark, given.out, given.year))


def _reports(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Produce the five business reports from the stored warehouse, and store them beside it."""
    return unpivot_reports(publish_reports(spark, given.out))


def _sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run your own Spark SQL on the stored warehouse."""
    Warehouse(spark, given.out).create_views()
    return spark.sql(given.statement)


def _verify(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Check every key and constraint of the stored warehouse."""
    return check_warehouse_integrity(Warehouse(spark, given.out)).orderBy(
        "passed", "table_name"
    )


def _publish(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Append the stored warehouse to empty tables of the same names in a database."""
    warehouse = Warehouse(spark, given.out)
    append_to_database(warehouse.tables(), given.jdbc_url)
    return warehouse.row_counts()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Hospital operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, data: bool = False, out: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, job=None)
        if data:
            subparser.add_argument(
                "--data", required=True, help="folder of the raw tables"
            )
        if out:
            subparser.add_argument(
                "--out",
                required=command is not _run,
                help="folder of the stored tables",
            )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to show"
        )
        subparser.add_argument(
            "--export",
            help="new folder to write the whole result to, instead of showing it",
        )
        subparser.add_argument(
            "--format", choices=FILE_FORMATS, default="csv", help="format of the export"
        )
        return subparser

    add_command("run", _run, data=True, out=True).add_argument(
        "job", choices=JOBS, metavar="job"
    )
    import_parser = add_command("import", _import, data=True)
    import_parser.add_argument("feed", choices=FEEDS)
    import_parser.add_argument("files", help="a CSV file or a folder of them")
    preview_parser = add_command("preview", _preview, data=True)
    preview_parser.add_argument("feed", choices=FEEDS)
    preview_parser.add_argument(
        "--last", action="store_true", help="show the last rows"
    )
    nightly_parser = add_command("nightly", _nightly, data=True, out=True)
    nightly_parser.add_argument(
        "--override-gate", action="store_true", help="load even though checks fail"
    )
    report_parser = add_command("report", _report, out=True)
    report_parser.add_argument("report", choices=STORED_REPORTS)
    report_parser.add_argument(
        "--year",
        type=int,
        action="append",
        help="read only this year's facts; may be repeated",
    )
    add_command("reports", _reports, out=True)
    add_command("sql", _sql, out=True).add_argument("statement")
    add_command("verify", _verify, out=True)
    add_command("publish", _publish, out=True).add_argument("jdbc_url")
    return parser


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:33}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
        if args.export:
            export_files(result, args.export, args.format)
        else:
            result.show(args.rows, truncate=False)
        if args.job == "quality_gate" and not result.first().safe_to_load:
            raise QualityGateError(
                "The quality gate failed; the warehouse must not be loaded."
            )
    except (JobError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0
