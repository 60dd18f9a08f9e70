"""Command-line interface for running pipelines, running single jobs and inspecting target tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lakepipe import queries
from lakepipe.errors import LakepipeError, SettingsError, require_choice
from lakepipe.functions.times import utc
from lakepipe.plans.config import RunDocument
from lakepipe.plans.load import Target
from lakepipe.plans.monitoring import record_run
from lakepipe.plans.report import SUCCESS
from lakepipe.plans.run import PHASES, Run
from lakepipe.session import build_session, remove_work_folders
from lakepipe.sinks.table import Table

log = logging.getLogger(__name__)

EXIT_SUCCESS = 0
EXIT_FAILED = 1
EXIT_BAD_SETTINGS = 2
EXIT_DEGRADED = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Creates and stops its own session if ``spark`` is not given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(options.log_level)
    if options.command == "jobs":
        return _list_jobs()
    # At INFO level, Spark logs a line per file, which would make the job reports hard to find.
    spark_log_level = "INFO" if options.log_level == "DEBUG" else "WARN"
    session = spark or build_session(
        options.master, {"spark.log.level": spark_log_level}
    )
    try:
        return options.action(session, options)
    except (LakepipeError, AnalysisException) as error:
        log.error("%s", error)
        return EXIT_BAD_SETTINGS if isinstance(error, SettingsError) else EXIT_FAILED
    finally:
        if spark is None:
            remove_work_folders(session)
            session.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakepipe", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL; by default spark-submit decides"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser(
        "run", help="extract, transform and load as a document says"
    )
    run.add_argument("document")
    run.add_argument(
        "--phase",
        action="append",
        choices=PHASES,
        help="run only this phase; may be repeated",
    )
    run.add_argument(
        "--now",
        type=utc,
        help="the moment at which look-back windows end, for backfills",
    )
    run.add_argument(
        "--explain",
        action="store_true",
        help="check the document and list the jobs, running none",
    )
    run.add_argument(
        "--relist",
        action="store_true",
        help="first list the extract folder, after changes by hand",
    )
    run.set_defaults(action=_run)

    job = subparsers.add_parser("job", help="run one ready-made job on landed tables")
    job.add_argument("name", choices=queries.__all__, metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        dest="keywords",
    )
    job.add_argument(
        "--save",
        metavar="PATH",
        help="store the result as a table instead of showing its first rows",
    )
    job.set_defaults(action=_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs and their settings")

    tables = subparsers.add_parser(
        "tables", help="list the tables of a target with their rows and marks"
    )
    tables.add_argument("target")
    tables.add_argument(
        "--unreferenced",
        action="store_true",
        help="list the folders that no table needs any more",
    )
    tables.set_defaults(action=_tables)
    return parser


def _parse_key_value(text: str) -> tuple[str, Any]:
    key, _, value = text.partition("=")
    return key, yaml.safe_load(value)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    config = RunDocument(spark, options.document, options.now)
    settings = config.settings()
    if options.explain:
        print(*settings.steps(), sep="\n")
        return EXIT_SUCCESS
    run = Run(spark, settings, config.source())
    if options.relist:
        run.inventory.refresh()
    try:
        run.run(options.phase or PHASES)
    finally:
        record_run(run)
    return (
        EXIT_SUCCESS
        if all(report.status == SUCCESS for report in run.reports)
        else EXIT_DEGRADED
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = getattr(queries, options.name)
    defaults, kwargs = job.__kwdefaults__ or {}, {}
    for key, value in options.keywords:
        require_choice(f"a setting of {options.name}", key, defaults)
        wrap_in_list = isinstance(defaults[key], tuple) and not isinstance(value, list)
        kwargs[key] = [value] if wrap_in_list else value
    result_df = job(spark, options.data_dir, **kwargs)
    if options.save:
        Table(spark, options.save).replace(result_df)
    else:
        result_df.show(truncate=False)
    return EXIT_SUCCESS


def _list_jobs() -> int:
    for name in queries.__all__:
        job = getattr(queries, name)
        print(
            f"{name}({', '.join(job.__kwdefaults__ or ())})\n    {inspect.getdoc(job).splitlines()[0]}"
        )
    return EXIT_SUCCESS


def _tables(spark: SparkSession, options: argparse.Namespace) -> int:
    target = Target(spark, options.target)
    if not target.root.exists():
        raise SettingsError(f"there is no target at {target.root.uri}")
    if options.unreferenced:
        tables = map(target.table, target.table_names())
        lines = [
            (table.root / folder).uri
            for table in tables
            for folder in table.unreferenced()
        ]
    else:
        lines = target.summaries()
    for line in lines:
        print(line)
    return EXIT_SUCCESS
