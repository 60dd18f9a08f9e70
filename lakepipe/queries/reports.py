"""Reports on activity, jobs, access and content, computed directly from the landing zone tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.analytics import access, activity, content, jobs, models, sketches
from lakepipe.frames import map_in_parallel, materialize
from lakepipe.functions.times import TimestampLike, timestamp_literal
from lakepipe.queries.common import AS_OF, ROW_ENTITIES, output_folder
from lakepipe.sinks.table import Table
from lakepipe.sources.landing import Landing
from lakepipe.sources.records import filter_by_type

TRAINING_CUTOFF = "2026-10-02"


def activity_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged event with site and user attributes from the tenant's reference lists."""
    landing = Landing(spark, data_dir)
    return activity.enrich_events(landing.lines, landing.pages)


def activity_role_as_of(
    spark: SparkSession, data_dir: str, *, event_type: str = "Download"
) -> DataFrame:
    """Join each event (downloads by default) to the user's role as of the event time, for access reviews."""
    landing = Landing(spark, data_dir)
    return activity.join_roles_as_of(
        filter_by_type(landing.lines, event_type), landing.snapshot_rows("users")
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, failures and distinct users by day, site and event type, with subtotals."""
    return activity.activity_rollup(Landing(spark, data_dir).lines)


def user_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: float = 30
) -> DataFrame:
    """Sessionize events by user and site to measure engagement."""
    return activity.user_sessions(
        Landing(spark, data_dir).lines, timedelta(minutes=gap_minutes)
    )


def failed_login_bursts(
    spark: SparkSession, data_dir: str, *, threshold: int = 5, minutes: float = 10
) -> DataFrame:
    """Find accounts with many failed logins in a short time window, for security monitoring."""
    return activity.failed_login_bursts(
        Landing(spark, data_dir).lines, threshold, timedelta(minutes=minutes)
    )


def view_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, failures and exact latency percentiles per workbook."""
    return activity.view_performance(Landing(spark, data_dir).lines)


def active_users_approx(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Store a distinct-user sketch per site and day, then use the sketches to estimate daily and weekly active users."""
    daily_sketches = sketches.build_daily_user_sketches(Landing(spark, data_dir).lines)
    table = Table(spark, output_folder(spark, out, "daily_users"))
    table.replace(daily_sketches)
    return sketches.estimate_active_users(table.read(), days=7).withColumnRenamed(
        "trailing_users", "weekly_users"
    )


def request_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per day and endpoint."""
    return sketches.estimate_request_latency(Landing(spark, data_dir).lines)


def job_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job with its lifecycle timestamps, latest state, queue time and runtime."""
    return jobs.job_lifecycle(Landing(spark, data_dir).lines)


def job_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbook, data source or flow that each job processed."""
    return jobs.job_items(Landing(spark, data_dir).lines)


def job_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, location, project and project owner of each job's item."""
    return jobs.get_job_owners(Landing(spark, data_dir).lines)


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled tasks with consecutive failures, including the streak start and last success times."""
    return jobs.compute_failure_streaks(Landing(spark, data_dir).lines)


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by latest state and compute the failure rate per site, day and job type."""
    return jobs.compute_job_health(Landing(spark, data_dir).lines)


def job_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak job concurrency per site and across the tenant, for capacity planning."""
    return jobs.compute_peak_concurrency(Landing(spark, data_dir).lines)


def job_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: TimestampLike = TRAINING_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train a failure probability model on jobs before ``split``, save it, and score the remaining jobs."""
    lines = Landing(spark, data_dir).lines
    path = output_folder(spark, out, "failure-model")
    return models.train_and_test(models.FAILURE, lines, split, path).scored.select(
        "job_luid", "failed", "risk"
    )


def job_runtime_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: TimestampLike = TRAINING_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train a runtime prediction model on jobs before ``split``, save it, and score the remaining jobs."""
    lines = Landing(spark, data_dir).lines
    path = output_folder(spark, out, "runtime-model")
    scored = models.train_and_test(models.RUNTIME, lines, split, path).scored
    return scored.select("job_luid", "actual_seconds", "predicted_seconds")


def queued_job_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    since: TimestampLike = TRAINING_CUTOFF,
    train: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Write the failure risk and predicted runtime of jobs queued from ``since`` onward, using the saved models.

    If ``train`` is true, both models are first trained on events before ``since`` and saved under ``out``.
    """
    events = models.get_model_events(Landing(spark, data_dir).lines)
    folder = output_folder(spark, out, "job-scores")
    events = materialize(events, "job-events")
    model_specs = (models.FAILURE, models.RUNTIME)
    if train:
        training_events = events.filter(F.col("eventTime") < timestamp_literal(since))
        map_in_parallel(
            spark, lambda spec: models.train(spec, training_events, folder), model_specs
        )
    queued_jobs = models.get_queued_jobs(events, since)
    for spec in model_specs:
        queued_jobs = models.predict(spec, queued_jobs, folder)
    scores = Table(spark, f"{folder}/scores")
    scores.replace(
        queued_jobs.select(
            "job_luid",
            "queued_at",
            "risk",
            F.col("predicted_seconds").alias("expected_seconds"),
        )
    )
    return scores.read()


def membership_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose membership or role differs between the tenant's user list and the site's snapshot."""
    landing = Landing(spark, data_dir)
    return access.find_membership_mismatches(
        landing.pages, landing.snapshot_rows("users")
    )


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's effective permissions on workbooks and projects after resolving group rules."""
    landing = Landing(spark, data_dir)
    return access.effective_permissions(
        landing.snapshot_rows("permissions"), landing.snapshot_rows("group_users")
    )


def inactive_members(
    spark: SparkSession, data_dir: str, *, now: TimestampLike = AS_OF, days: float = 14
) -> DataFrame:
    """Find licensed site members with no activity in the last ``days`` days, whose seats can be reclaimed."""
    landing = Landing(spark, data_dir)
    return access.inactive_members(landing.pages, landing.lines, now, days)


def site_capacity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's seat usage with its creator, explorer and viewer capacity."""
    return access.compute_seat_usage(Landing(spark, data_dir).pages)


def stale_workbooks(
    spark: SparkSession, data_dir: str, *, now: TimestampLike = AS_OF, days: float = 7
) -> DataFrame:
    """Find workbooks not opened in the last ``days`` days, with their size and a contact for each."""
    landing = Landing(spark, data_dir)
    workbooks = landing.snapshot_rows("workbooks")
    users = landing.snapshot_rows("users")
    return content.stale_workbooks(workbooks, users, landing.lines, now, days)


def project_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's depth, root project and full path, flagging cycles and missing parents."""
    return content.project_tree(Landing(spark, data_dir).snapshot_rows("projects"))


def project_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workbook count and total bytes per project, including nested projects."""
    landing = Landing(spark, data_dir)
    return content.compute_project_storage(
        landing.snapshot_rows("projects"), landing.snapshot_rows("workbooks")
    )


def snapshot_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in snapshot tables per site. An inner join would drop these rows."""
    landing = Landing(spark, data_dir)
    return content.check_referential_integrity(
        {entity: landing.snapshot_rows(entity) for entity in ROW_ENTITIES}
    )
