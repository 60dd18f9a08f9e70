"""Reports on background and bridge jobs, which log one event per state transition.

Events are grouped into jobs by case-insensitive ``jobLuid``. All per-job aggregates are min or max, so they
are unaffected by duplicate or out-of-order events and allow partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import materialize, materialize_with_metrics
from lakepipe.functions.text import contains_any, non_empty, null_to_empty
from lakepipe.mappings.builtin import JOB_TYPES
from lakepipe.operators.running import running_total
from lakepipe.sources.records import event_type, filter_by_type, read_records

BACKGROUND_JOB = "background_job"
# States are classified by case-insensitive substring match.
TERMINAL_STATE_KEYWORDS = ("succe", "fail", "cancel")
PENDING_STATE_KEYWORDS = ("queued", "promoted", "started")

# Extract job arguments have the form "[item type, id, item name, ...". Full refresh jobs have the name second.
EXTRACT_JOB_TYPES = (
    "CreateExtracts",
    "EncryptExtracts",
    "EnqueueDataAlerts",
    "MaterializeViews",
    "RefreshExtracts",
)
FULL_REFRESH_JOB_TYPE = "ExtractServiceFullRefreshExtractTask"
ITEM_TYPES = ("Datasource", "Flow", "PublishedConnection", "Workbook")


def get_job_records(lines: DataFrame, **fields: str) -> DataFrame:
    """Return all job records with the given fields and ``job_luid`` (null if missing or empty)."""
    records = read_records(
        filter_by_type(lines, *JOB_TYPES), jobLuid="string", **fields
    )
    return records.withColumn("job_luid", non_empty(F.lower("jobLuid")))


def get_job_events(lines: DataFrame, **fields: str) -> DataFrame:
    """Return job records that have a ``job_luid`` and an ``eventTime``, with ``eventState`` and the given fields."""
    records = get_job_records(
        lines, eventTime="timestamp", eventState="string", **fields
    )
    return records.dropna(subset=["job_luid", "eventTime"])


def event_time_if_state(*words: str) -> Column:
    """Return ``eventTime`` if ``eventState`` contains any of ``words``, otherwise null."""
    return F.when(contains_any("eventState", *words), F.col("eventTime"))


def latest_event_value(value: Column) -> Column:
    """Return an aggregate that selects ``value`` from a job's latest event, breaking ties by the maximum value."""
    return F.max(F.struct("eventTime", value.alias("value")))["value"]


def job_lifecycle(lines: DataFrame) -> DataFrame:
    """Return each job's milestones, last state and error, and its queue, execution and total time in seconds.

    Unfinished phases are measured up to the latest event time across all job records.
    """
    records = get_job_records(
        lines, eventTime="timestamp", eventState="string", notes="string"
    )
    milestones = (
        records.filter(F.col("eventTime").isNotNull())
        .groupBy("job_luid")
        .agg(
            F.min("eventTime").alias("created_at"),
            F.coalesce(F.max(event_time_if_state("queued")), F.min("eventTime")).alias(
                "queued_at"
            ),
            F.min(event_time_if_state("started")).alias("started_at"),
            F.max(event_time_if_state(*TERMINAL_STATE_KEYWORDS)).alias("completed_at"),
            latest_event_value(F.col("eventState")).alias("last_state"),
            latest_event_value(
                F.when(contains_any("eventState", "failed"), F.col("notes"))
            ).alias("error_message"),
            F.max("eventTime").alias("last_seen"),
        )
    )
    jobs, metrics = materialize_with_metrics(
        milestones, "job-milestones", horizon=F.unix_seconds(F.max("last_seen"))
    )

    def elapsed_seconds(start_col: str, end_col: str) -> Column:
        return F.coalesce(
            F.unix_seconds(end_col), F.lit(metrics["horizon"])
        ) - F.unix_seconds(start_col)

    durations = {
        "queued_s": elapsed_seconds("queued_at", "started_at"),
        "execution_s": F.zeroifnull(elapsed_seconds("started_at", "completed_at")),
        "total_s": elapsed_seconds("created_at", "completed_at"),
    }
    return (
        jobs.filter(F.col("job_luid").isNotNull())
        .drop("last_seen")
        .withColumns(durations)
    )


def job_items(lines: DataFrame) -> DataFrame:
    """Return the item each job processed, derived from the fields and arguments of all its events."""
    fields = (
        "jobType",
        "args",
        "objLuid",
        "objName",
        "objType",
        "objOwnerLuid",
        "projectName",
    )
    records = get_job_records(lines, **dict.fromkeys(fields, "string")).filter(
        F.col("job_luid").isNotNull()
    )
    arguments = F.split(F.replace("args", F.lit("[")), ",")
    is_extract = F.col("jobType").isin(*EXTRACT_JOB_TYPES)
    name_index = F.when(is_extract, 2).when(
        F.col("jobType") == FULL_REFRESH_JOB_TYPE, 1
    )
    raw_type = F.lower(F.coalesce("objType", F.when(is_extract, F.get(arguments, 0))))
    canonical_types = F.create_map(
        *(F.lit(text) for name in ITEM_TYPES for text in (name.lower(), name))
    )
    item_type = F.coalesce(
        F.try_element_at(canonical_types, raw_type),
        F.when(contains_any("jobType", "flow"), "Flow"),
    )
    return records.groupBy("job_luid").agg(
        F.max(F.lower("objLuid")).alias("item_luid"),
        F.max(F.coalesce("objName", F.get(arguments, name_index))).alias("item_name"),
        F.max(item_type).alias("item_type"),
        F.max("objOwnerLuid").alias("owner_luid"),
        F.max("projectName").alias("project_name"),
    )


def get_job_owners(lines: DataFrame) -> DataFrame:
    """Return each job's item owner, content URL, project and project owner.

    Bridge jobs use the same field names with different meanings, so only the URL is read from them.
    """
    fields = ("objOwnerName", "objRepositoryUrl", "projectLuid", "projectOwnerLuid")
    records = get_job_records(lines, **dict.fromkeys(fields, "string")).filter(
        F.col("job_luid").isNotNull()
    )
    records = records.withColumn("is_background", event_type() == BACKGROUND_JOB)

    def max_if_background(column: str) -> Column:
        return F.max(F.when(F.col("is_background"), F.col(column)))

    return records.groupBy("job_luid").agg(
        max_if_background("objOwnerName").alias("item_owner_name"),
        F.max("objRepositoryUrl").alias("item_content_url"),
        max_if_background("projectLuid").alias("project_luid"),
        max_if_background("projectOwnerLuid").alias("project_owner_luid"),
    )


def compute_failure_streaks(lines: DataFrame) -> DataFrame:
    """Compute the longest and current failure streaks and last success of each scheduled task that has ever failed.

    The running success count serves as the streak id. Jobs that neither failed nor succeeded do not end a streak.
    """
    failed = F.when(contains_any("eventState", "failed"), True).when(
        contains_any("eventState", "succe"), False
    )
    events = get_job_events(filter_by_type(lines, BACKGROUND_JOB), taskLuid="string")
    jobs = events.groupBy("job_luid").agg(
        null_to_empty(F.max("site_luid")).alias("site_luid"),
        F.max(non_empty("taskLuid")).alias("task_luid"),
        F.max("eventTime").alias("end"),
        latest_event_value(failed).alias("failed"),
    )
    jobs = materialize(jobs.dropna(), "task-jobs")
    task_keys = ["site_luid", "task_luid"]
    failed = F.col("failed")
    with_streak_id = running_total(
        jobs, task_keys, ["end", "job_luid"], (~failed).cast("int"), "n"
    )
    streaks = with_streak_id.groupBy(*task_keys, "n").agg(
        F.count("*").alias("jobs"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("end"))).alias("failing_since"),
        F.max(F.when(~failed, F.col("end"))).alias("success"),
    )
    tasks = streaks.groupBy(task_keys).agg(
        F.sum("jobs").alias("jobs"),
        F.sum("failures").alias("failures"),
        F.max("failures").alias("longest_streak"),
        F.max_by("failures", "n").alias("current_streak"),
        F.max_by("failing_since", "n").alias("failing_since"),
        F.max("success").alias("last_success"),
    )
    return tasks.filter(F.col("failures") > 0)


def compute_job_health(lines: DataFrame) -> DataFrame:
    """Compute job counts by latest state and the failure rate, per site, last event date and job type."""
    jobs = get_job_events(lines, jobType="string").groupBy("job_luid")
    latest = jobs.agg(
        null_to_empty(F.max("site_luid")).alias("site_luid"),
        F.to_date(F.max("eventTime")).alias("job_day"),
        null_to_empty(F.max("jobType")).alias("job_type"),
        latest_event_value(F.col("eventState")).alias("state"),
    )
    status = (
        F.when(contains_any("state", "failed"), "failed")
        .when(contains_any("state", "success"), "succeeded")
        .when(contains_any("state", *PENDING_STATE_KEYWORDS), "pending")
        .otherwise("unknown")
    )
    counts = [
        F.count_if(F.col("kind") == name).alias(name)
        for name in ("failed", "succeeded", "pending", "unknown")
    ]
    daily_jobs = latest.withColumn("kind", status).groupBy(
        "site_luid", "job_day", "job_type"
    )
    failure_rate = F.try_divide("failed", F.col("failed") + F.col("succeeded"))
    return daily_jobs.agg(F.count("*").alias("jobs"), *counts).withColumn(
        "failure_rate", failure_rate
    )


def compute_peak_concurrency(lines: DataFrame) -> DataFrame:
    """Compute peak job concurrency and when it was first reached, per site and for the whole tenant.

    Each start adds +1 and each end -1, so concurrency is a running total over time.
    """
    intervals = (
        get_job_events(lines)
        .groupBy("job_luid")
        .agg(
            null_to_empty(F.max("site_luid")).alias("site"),
            F.min(event_time_if_state("started")).alias("start"),
            F.max(event_time_if_state(*TERMINAL_STATE_KEYWORDS)).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    # Count each job once for its site and once for the tenant, represented by a null site_luid.
    net_deltas = (
        intervals.withColumn("site_luid", F.explode(F.array("site", F.lit(None))))
        .select(
            "site_luid",
            F.explode(F.create_map(F.lit(1), "start", F.lit(-1), "end")).alias(
                "step", "time"
            ),
        )
        .groupBy("site_luid", "time")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    concurrency = running_total(
        net_deltas, ["site_luid"], ["time"], F.col("step"), "running"
    )
    peaks = concurrency.groupBy("site_luid").agg(
        F.sum("starts").alias("jobs"),
        F.max("running").alias("peak"),
        F.min(F.struct(-F.col("running"), "time"))["time"].alias("peak_at"),
    )
    return peaks.select(
        F.when(F.col("site_luid").isNull(), "tenant").otherwise("site").alias("scope"),
        "*",
    )
