"""Status and metrics reporting for finished jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from lakepipe.errors import JobFailedError
from lakepipe.frames import create_local_frame
from lakepipe.sinks.table import Table

log = logging.getLogger(__name__)

SUCCESS = "success"
DEGRADED = "degraded"
FAILED = "failed"
_LOG_LEVELS = {SUCCESS: logging.INFO, DEGRADED: logging.WARNING, FAILED: logging.ERROR}


@dataclass(frozen=True)
class JobReport:
    """A job's status and metrics. Its output is incomplete but usable if 'degraded', and unusable if 'failed'."""

    job: str
    status: str
    counts: dict[str, int]
    problems: tuple[str, ...] = ()


def report(
    job: str, status: str = SUCCESS, problems: Iterable[str] = (), **counts: int
) -> JobReport:
    """Log a job's outcome and return it as a :class:`JobReport`."""
    job_report = JobReport(job, status, counts, tuple(problems))
    details = [
        ", ".join(f"{name}={count}" for name, count in counts.items()),
        *job_report.problems,
    ]
    log.log(
        _LOG_LEVELS[status],
        "%s: %s (%s)",
        job,
        status,
        "; ".join(filter(None, details)),
    )
    return job_report


def raise_on_failure(reports: Iterable[JobReport]) -> None:
    if failed := [
        f"{r.job} ({'; '.join(r.problems)})" for r in reports if r.status == FAILED
    ]:
        raise JobFailedError(f"these jobs failed: {', '.join(failed)}")


def record_reports(history: Table, reports: Iterable[JobReport]) -> None:
    """Append one monitoring row per job and metric. A job without metrics still gets a row for its status."""
    ended_at = datetime.now(UTC)
    rows = [
        (ended_at, r.job, r.status, *metric)
        for r in reports
        for metric in r.counts.items() or [(None, None)]
    ]
    if rows:
        schema = (
            "ended_at timestamp, job string, status string, metric string, value bigint"
        )
        history.commit_append(
            history.stage(create_local_frame(history.spark, rows, schema).coalesce(1))
        )
