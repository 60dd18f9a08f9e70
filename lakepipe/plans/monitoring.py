"""Monitoring tables for pipeline runs: job summaries, metrics, and failed or skipped files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import map_in_parallel, create_local_frame, union_all
from lakepipe.mappings import EventMapping, ListMapping, SnapshotMapping
from lakepipe.plans.events import get_mapping_table
from lakepipe.plans.extract import FAILURE_STATUSES
from lakepipe.plans.manifest import Manifest
from lakepipe.plans.report import DEGRADED, FAILED, SUCCESS, record_reports
from lakepipe.plans.run import JobOutcome, Run
from lakepipe.plans.snapshots import source_files
from lakepipe.sinks.table import Table

JOB_COLUMNS = (
    "run int, phase string, job string, status string, files_present bigint, files_copied bigint,"
    " files_failed bigint, row_count bigint, set_aside bigint, seconds double, error string"
)
_SKIPPED_COUNTERS = ("bad_lines", "files_skipped", "pages_skipped")
_INCOMPLETE_COUNTERS = ("failed", "conflicts", "rows_left_behind")


def record_run(run: Run) -> int:
    """Append a completed or aborted run to the monitoring tables in its storage and return the run number.

    In ``storage.jobs``, a job is 'degraded' only if it left incomplete work that needs attention: failed file
    copies, or a table it could not union or purge. Unreadable input is only counted, in ``set_aside``.
    """
    spark, storage = run.spark, run.storage
    jobs_table = Table(spark, storage.jobs)
    problem_files_table = Table(spark, storage.problem_files)
    run_number = (jobs_table.high_water("run") or 0) + 1
    rows = map_in_parallel(
        spark, lambda job: (run_number, *_job_row(run, job)), run.jobs
    )
    jobs_table.commit_append(
        jobs_table.stage(
            create_local_frame(spark, rows, JOB_COLUMNS).coalesce(1), track="run"
        )
    )
    problem_dfs = [
        files_df.select("path", "detail").withColumns(
            {"run": F.lit(run_number), "job": F.lit(f"{job.phase} {job.name}")}
        )
        for job in run.jobs
        for files_df in _problem_files(run, job)
    ]
    if problem_dfs:
        problem_files_table.commit_append(
            problem_files_table.stage(union_all(problem_dfs))
        )
    record_reports(Table(spark, storage.reports), run.reports)
    return run_number


def _job_row(run: Run, job: JobOutcome) -> tuple:
    is_failed = any(job_report.status == FAILED for job_report in job.reports)
    status = (
        FAILED
        if is_failed
        else DEGRADED if _sum_counters(job, *_INCOMPLETE_COUNTERS) else SUCCESS
    )
    error = (
        "; ".join(
            problem for job_report in job.reports for problem in job_report.problems
        )
        or None
    )
    counts = (
        *_file_counts(run, job),
        _row_count(run, job),
        _sum_counters(job, *_SKIPPED_COUNTERS),
    )
    return job.phase, job.name, status, *counts, job.seconds, error


def _sum_counters(job: JobOutcome, *names: str) -> int:
    return sum(
        job_report.counts.get(name, 0) for job_report in job.reports for name in names
    )


def _file_counts(run: Run, job: JobOutcome) -> tuple:
    """Count the distinct paths that an extract job found already present, copied, and failed to copy."""
    if job.phase != "extract" or job.name not in run.extracted:
        return None, None, None
    conditions = (
        F.col("status").isin(*statuses)
        for statuses in (["present"], ["copied"], FAILURE_STATUSES)
    )
    return (
        run.extracted[job.name]
        .agg(*(F.count_distinct(F.when(cond, F.col("path"))) for cond in conditions))
        .first()
    )


def _row_count(run: Run, job: JobOutcome) -> int | None:
    """Return the current total row count of the job's output tables."""
    if job.phase == "load":
        return sum(result.row_count for result in run.loaded.get(job.name, ()))
    if job.phase != "transform":
        return None
    mapping, output_path = _mapping_and_output(run, job)
    if not isinstance(mapping, EventMapping):
        return sum(
            entry.row_count
            for entry in Manifest(run.spark, output_path).entries().values()
        )
    table = get_mapping_table(run.spark, mapping, output_path)
    return table.row_count() if table.exists() else 0


def _problem_files(run: Run, job: JobOutcome) -> Iterator[DataFrame]:
    """Yield DataFrames with the ``path`` of each failed or skipped file and the reason in ``detail``."""
    if not _sum_counters(job, "failed", "files_skipped", "pages_skipped"):
        return
    if job.phase == "extract":
        yield run.extracted[job.name].filter(
            F.col("status").isin(*FAILURE_STATUSES)
        ).withColumnRenamed("status", "detail")
    elif job.phase == "load":
        yield from (
            run.targets[job.name].table(result.table).rejected().distinct()
            for result in run.loaded[job.name]
        )
    else:
        mapping, output_path = _mapping_and_output(run, job)
        if isinstance(mapping, SnapshotMapping):
            file_status_df = (
                source_files(run.spark, output_path)
                .read()
                .withColumnRenamed("verdict", "detail")
            )
            yield file_status_df.filter(F.col("detail") != "ok")
        elif isinstance(mapping, ListMapping):
            yield from (
                Manifest(run.spark, output_path).table(entity.table).rejected()
                for entity in mapping.lists
            )


def _mapping_and_output(run: Run, job: JobOutcome) -> tuple:
    mapping = next(
        mapping for mapping in run.settings.mappings if mapping.name == job.name
    )
    return mapping, run.storage.output_of(mapping)
