"""The command line: ``python -m wardmill <command>``. The exit code is 1 if a check failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardmill.ingest.landing import LandingZone
from wardmill.ingest.tables import SOURCES, SUBSTANCE_USE_REGISTRY, get_source_tables
from wardmill.plans.warehouse import Warehouse
from wardmill.quality.data_tests import (
    ChecksFailed,
    Verdict,
    freshness_report,
    save_report,
)
from wardmill.session import build_session
from wardmill.sources.database import Database
from wardmill.sources.delimited import TsvOverlayUpstream
from wardmill.sources.extract import Upstream
from wardmill.sources.parquet import ParquetFolder
from wardmill.streaming.bridge import BridgeCurrentStatus
from wardmill.streaming.emergency import EmergencyDailyCounts, EmergencyOrderMatch
from wardmill.streaming.feeds import read_feed
from wardmill.streaming.landing import EncounterLanding
from wardmill.streaming.withdrawal import WithdrawalAlerts, WithdrawalSessions

JOB_PACKAGES = (
    "ingest",
    "sources",
    "staging",
    "marts",
    "plans",
    "history",
    "quality",
    "linkage",
    "reports",
    "cohorts",
    "estimates",
    "learning",
    "releases",
)

STREAMING_JOBS = {
    "encounter_landing": EncounterLanding,
    "emergency_daily_counts": EmergencyDailyCounts,
    "emergency_order_match": EmergencyOrderMatch,
    "bridge_current_status": BridgeCurrentStatus,
    "withdrawal_sessions": WithdrawalSessions,
    "withdrawal_alerts": WithdrawalAlerts,
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"wardmill.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_batch_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "run":
        job_params = inspect.signature(discover_batch_jobs()[options.job]).parameters
        for name in _get_job_options(options).keys() - job_params.keys():
            parser.error(f"{options.job} does not take --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardmill").setLevel(logging.INFO)
    return 0 if options.handler(build_session(), options) else 1


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    try:
        result = discover_batch_jobs()[options.job](
            spark, options.data_dir, **_get_job_options(options)
        )
    except ChecksFailed as exc:
        print(exc)
        return False
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    result.show(options.show, truncate=40)
    return True


def _get_job_options(options: argparse.Namespace) -> dict:
    job_options = {
        name: getattr(options, name) for name in ("output_dir", "run_date", "strict")
    }
    return {name: value for name, value in job_options.items() if value}


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    LandingZone(
        spark, f"{options.root}/raw", years_per_write=options.years_per_write
    ).ingest(
        _build_upstream(options),
        options.source,
        options.table,
        run_date=options.run_date,
        current_year_only=not options.backfill,
        resume=not options.restart,
    )
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    warehouse = Warehouse(spark, options.root, options.database)
    landing_args = (not options.backfill, options.years_per_write)
    return _report_check_result(
        warehouse.build(_build_upstream(options), options.run_date, *landing_args)
    )


def _models(spark: SparkSession, options: argparse.Namespace) -> bool:
    Warehouse(spark, options.root, options.database).build_models(options.run_date)
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    return _report_check_result(Warehouse(spark, options.root).test())


def _report_check_result(result: Verdict) -> bool:
    result.report.show(truncate=False)
    return result.passed


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    landing_zone = LandingZone(spark, f"{options.root}/raw")
    table_names = [table.name for table in get_source_tables(SUBSTANCE_USE_REGISTRY)]
    tables = {
        name: landing_zone.read(SUBSTANCE_USE_REGISTRY, name) for name in table_names
    }
    report = freshness_report(tables, options.run_date, options.max_age_days)
    return _report_check_result(
        save_report(report, f"{options.root}/reports/freshness")
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    job_type = STREAMING_JOBS[options.job]
    job = job_type(spark, options.output_dir, options.interval)
    if job_type is EncounterLanding:
        job = replace(job, today=lambda: options.run_date or date.today())
    streams = [
        read_feed(spark, f"{options.inbox}/{table}", table) for table in job.feeds
    ]
    job.start(*streams).awaitTermination()
    return True


def _build_upstream(options: argparse.Namespace) -> Upstream:
    if options.data_dir:
        upstream = ParquetFolder(options.data_dir)
    else:
        upstream = Database.from_environment(
            table_names=dict(options.database_table),
            slices_per_year=options.slices_per_year,
        )
    return TsvOverlayUpstream(upstream, dict(options.text_file))


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    warehouse.add_argument("root", help="the warehouse folder")
    landing = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    landing.add_argument(
        "--data-dir", help="read Parquet tables instead of WARDMILL_JDBC_URL"
    )
    landing.add_argument("--backfill", action="store_true", help="land every year")
    landing.add_argument(
        "--slices-per-year",
        type=int,
        default=Database.slices_per_year,
        help="database queries",
    )
    landing.add_argument(
        "--years-per-write", type=int, help="how often a backfill notes progress"
    )
    for flag, metavar, help_text in (
        ("--text-file", "TABLE=PATH", "read a table from a tab-separated file"),
        ("--database-table", "TABLE=NAME", "the database's name for a table"),
    ):
        landing.add_argument(
            flag,
            metavar=metavar,
            help=help_text,
            type=_assignment,
            action="append",
            default=[],
        )

    parser = argparse.ArgumentParser(prog="wardmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    run = subparsers.add_parser("run", help="run a batch job over a folder of tables")
    run.add_argument("job", choices=discover_batch_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where a job that stores tables keeps them")
    run.add_argument("--run-date", type=date.fromisoformat)
    run.add_argument(
        "--strict", action="store_true", help="fail if a check does not pass"
    )
    run.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    run.add_argument("--show", metavar="ROWS", type=int, default=20)
    run.set_defaults(handler=_run)

    ingest = subparsers.add_parser(
        "ingest", parents=[landing], help="land a source or one table"
    )
    ingest.add_argument("--source", choices=SOURCES, required=True)
    ingest.add_argument("--table")
    ingest.add_argument(
        "--restart", action="store_true", help="redo a backfill that stopped"
    )
    ingest.set_defaults(handler=_ingest)

    build = subparsers.add_parser(
        "build", parents=[landing], help="land, model and test everything"
    )
    build.set_defaults(handler=_build)
    models = subparsers.add_parser(
        "models", parents=[warehouse], help="model what is already landed"
    )
    models.set_defaults(handler=_models)
    for subparser in (build, models):
        subparser.add_argument(
            "--database", default="registry", help="the catalog database to use"
        )
    test = subparsers.add_parser("test", help="run the data tests on the stored tables")
    test.add_argument("root", help="the warehouse folder")
    test.set_defaults(handler=_test)

    freshness = subparsers.add_parser(
        "freshness", parents=[warehouse], help="check the raw tables"
    )
    freshness.add_argument("--max-age-days", type=int, default=30)
    freshness.set_defaults(handler=_freshness)

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument(
        "--run-date", type=date.fromisoformat, help="default: each batch's own day"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "inbox", help="a folder with one subfolder of deliveries per table"
    )
    stream.add_argument("output_dir")
    stream.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes', say"
    )
    stream.set_defaults(handler=_stream)
    return parser
