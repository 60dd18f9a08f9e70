"""Select the required files from a source listing and copy them into the extract folder."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import JobFailedError, require_choice
from lakepipe.frames import (
    MaterializedFrame,
    create_local_frame,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    with_columns_once,
)
from lakepipe.functions import paths
from lakepipe.functions.paths import DATE_FIRST, TYPE_FIRST
from lakepipe.functions.text import non_empty
from lakepipe.functions.times import TimestampLike
from lakepipe.operators.inventory import with_storage_status
from lakepipe.operators.selection import with_path_metadata, keep_max_per_group
from lakepipe.operators.windows import (
    CADENCES,
    GAP_ACTIONS,
    LOOKBACK_INTERVALS,
    TimeWindow,
    handle_gaps,
    delivery_gaps,
)
from lakepipe.plans.report import DEGRADED, SUCCESS, JobReport, report
from lakepipe.sinks.files import write_binary_files, write_line_files
from lakepipe.sources.blobs import check_parquet_magic
from lakepipe.sources.folders import FileTree
from lakepipe.sources.landing import LOGS, SNAPSHOTS, Source

MAX_ATTEMPTS = 2
FAILURE_STATUSES = ("failed", "missing", "wrong_size", "corrupt")


@dataclass(frozen=True)
class ExtractJob:
    """Configuration of the files to extract.

    ``window``: delivery time range; None selects all files, including those without a delivery time.
    ``scope``: 'site' for site-level files, 'tenant' for tenant-level files, or 'both'.
    ``sites``: names of the sites to extract; None selects all active sites.
    ``types``: event or entity types to extract; None selects all types.
    ``selection``: applied per site and type. 'all' selects every file, 'latest' the latest folder hour
    plus files without one, and 'current' only the safe paths with the most recent date.
    """

    name: str
    dataset: str = LOGS
    window: TimeWindow | None = None
    scope: str = "site"
    sites: tuple[str, ...] | None = None
    types: tuple[str, ...] | None = None
    selection: str = "all"
    layout: str = DATE_FIRST
    overwrite: bool = False
    cadence: str = "hourly"
    gap_action: str = "warn"

    def __post_init__(self) -> None:
        for setting, choices in {
            "dataset": (LOGS, SNAPSHOTS),
            "scope": ("site", "tenant", "both"),
            "selection": ("all", "latest", "current"),
            "layout": (DATE_FIRST, TYPE_FIRST),
            "cadence": CADENCES,
            "gap_action": GAP_ACTIONS,
        }.items():
            require_choice(
                f"{setting} of extract {self.name}", getattr(self, setting), choices
            )

    @classmethod
    def recent_logs(
        cls, name: str, now: TimestampLike, days: float = 2, **settings
    ) -> ExtractJob:
        """Create a job that extracts the logs from the last ``days`` days."""
        return cls(name, LOGS, TimeWindow.ending(now, timedelta(days=days)), **settings)

    @classmethod
    def recent_snapshots(
        cls,
        name: str,
        now: TimestampLike,
        intervals: int = LOOKBACK_INTERVALS,
        **settings,
    ) -> ExtractJob:
        """Create a job that extracts the latest snapshots from the last ``intervals`` delivery intervals."""
        settings = {"selection": "latest", "cadence": "hourly"} | settings
        require_choice(f"cadence of extract {name}", settings["cadence"], CADENCES)
        return cls(
            name,
            SNAPSHOTS,
            TimeWindow.ending(now, intervals * CADENCES[settings["cadence"]]),
            **settings,
        )


class ExtractResult(NamedTuple):
    """``files`` is the :func:`build_fetch_plan` output with each file's final ``status`` and copied ``line_count``."""

    files: DataFrame
    report: JobReport


def filter_listing(
    listing_df: DataFrame, job: ExtractJob, sites_df: DataFrame | None = None
) -> DataFrame:
    """Return the listing rows that match the job. ``sites_df`` limits site-level files to its ``site_luid`` values."""
    filtered_df = listing_df.filter(F.col("dataset") == job.dataset)
    if job.window:
        filtered_df = filtered_df.filter(job.window.holds("delivered_at"))
    if job.types is not None:
        filtered_df = filtered_df.filter(paths.has_type("path", job.types))
    is_tenant = F.col("site_luid").isNull()
    if job.scope == "tenant":
        return filtered_df.filter(is_tenant)
    if job.scope == "site":
        filtered_df = filtered_df.filter(~is_tenant)
    if sites_df is None:
        return filtered_df
    site_lookup_df = materialize_lookup(
        sites_df.select("site_luid", F.lit(True).alias("is_chosen")).distinct(), "sites"
    )
    return (
        filtered_df.join(site_lookup_df, "site_luid", "left")
        .filter(F.col("is_chosen") | is_tenant)
        .drop("is_chosen")
    )


def build_fetch_plan(
    listing_df: DataFrame, existing_df: DataFrame, job: ExtractJob
) -> DataFrame:
    """Return one row per selected ``site_luid`` and normalized ``path``, with its planned status.

    ``status`` is 'no_path', 'unsafe', 'rejected' (the path cannot be mapped to the layout), 'present'
    (already stored in either layout) or 'wanted' (to be copied to ``local_path``).
    """
    files_df = listing_df.groupBy(
        "site_luid", non_empty(paths.clean_path("path")).alias("path")
    ).agg(F.count("*").alias("times_listed"), F.max("size_bytes").alias("size_bytes"))
    files_df = with_path_metadata(
        files_df.withColumn("is_safe", paths.is_safe("path"))
    ).withColumnRenamed("hour", "folder_hour")
    if job.selection == "latest":
        files_df = files_df.withColumn("is_dated", F.col("folder_hour").isNotNull())
        files_df = keep_max_per_group(
            files_df, ["site_luid", "type_name", "is_dated"], "folder_hour"
        )
    elif job.selection == "current":
        files_df = keep_max_per_group(
            files_df.filter("is_safe"), ["site_luid", "type_name"], "date_tuple"
        )
    local_path = paths.type_first("path") if job.layout == TYPE_FIRST else F.col("path")
    files_df = files_df.withColumn("local_path", F.when(F.col("is_safe"), local_path))
    files_df = (
        files_df.withColumn("stored_as", F.lit("missing"))
        if job.overwrite
        else with_storage_status(files_df, existing_df)
    )
    status = (
        F.when(F.col("path").isNull(), "no_path")
        .when(~F.col("is_safe"), "unsafe")
        .when(F.col("local_path").isNull(), "rejected")
        .when(F.col("stored_as") != "missing", "present")
        .otherwise("wanted")
    )
    columns = [
        "site_luid",
        "path",
        "type_name",
        "folder_hour",
        "local_path",
        "size_bytes",
        "times_listed",
    ]
    return files_df.select(*columns, status.alias("status"))


def find_existing_files(
    listing_df: DataFrame, folder: str, external_files_df: DataFrame | None = None
) -> DataFrame:
    """Return the listed files that exist in ``folder`` in either layout, plus all files in ``external_files_df``.

    Only the candidate paths are checked, so the cost does not grow with the folder's history.
    """
    candidates_df = listing_df.select(
        F.explode(F.array(paths.clean_path("path"), paths.type_first("path"))).alias(
            "path"
        )
    )
    tree = FileTree(listing_df.sparkSession, folder)
    local_df = (
        materialize(tree.look_up(candidates_df), "stored")
        if tree.root.exists()
        else tree.look_up(candidates_df)
    )
    return (
        local_df
        if external_files_df is None
        else local_df.unionByName(external_files_df.join(local_df, "path", "left_anti"))
    )


def run_extract(
    source: Source,
    job: ExtractJob,
    folder: str,
    sites_df: DataFrame | None = None,
    external_files_df: DataFrame | None = None,
) -> ExtractResult:
    """Copy the job's files, skipping those already in ``folder`` or in the ``external_files_df`` inventory.

    Snapshots are first checked for delivery gaps, and each must have its declared size and the Parquet magic bytes.
    Failed files are retried once; if any fail again, the run is reported as degraded.
    """
    available_df = filter_listing(source.listing, replace(job, window=None), sites_df)
    listing_df = (
        available_df.filter(job.window.holds("delivered_at"))
        if job.window
        else available_df
    )
    checks = {}
    if job.dataset == SNAPSHOTS and job.window:
        checks["gaps"] = handle_gaps(
            delivery_gaps(available_df, job.window, job.types, job.cadence),
            job.gap_action,
        )

    status = F.col("status")
    plan_df, plan_metrics = materialize_with_metrics(
        build_fetch_plan(
            listing_df, find_existing_files(listing_df, folder, external_files_df), job
        ),
        "fetch-plan",
        wanted=F.count_if(status == "wanted"),
        rows_without_path=F.zeroifnull(
            F.sum(F.when(status == "no_path", F.col("times_listed")))
        ),
    )
    pending_df = (
        plan_df.filter(status == "wanted").select("path", "local_path").distinct()
    )
    copy_results_df = _copy_with_retries(
        source, job.dataset, pending_df, plan_metrics["wanted"], folder
    )
    error = F.col("error")
    final_status = (
        F.when(status != "wanted", status)
        .when(
            F.col("pieces").isNull(),
            "missing" if job.dataset == SNAPSHOTS else "failed",
        )
        .when(error.isNull(), "copied")
        .when(error.isin(*FAILURE_STATUSES), error)
        .otherwise("failed")
    )
    joined_df = plan_df.filter(status != "no_path").join(
        copy_results_df, "local_path", "left"
    )
    files_df, counts = materialize_with_metrics(
        joined_df.withColumns(
            {"status": final_status, "line_count": F.zeroifnull("pieces")}
        ).drop("pieces", "error"),
        "extracted",
        copied=F.count_if(status == "copied"),
        present=F.count_if(status == "present"),
        refused=F.count_if(status.isin("unsafe", "rejected")),
        failed=F.count_if(status.isin(*FAILURE_STATUSES)),
    )
    job_status = DEGRADED if counts["failed"] else SUCCESS
    return ExtractResult(
        files_df,
        report(f"extract {job.name}", job_status, **counts, **plan_metrics, **checks),
    )


def _copy_with_retries(
    source: Source, dataset: str, pending_df: DataFrame, pending_count: int, folder: str
) -> DataFrame:
    """Copy files and return the last attempt's result per ``local_path``. Files missing from the source have no row."""
    results_df = create_local_frame(
        pending_df.sparkSession, [], "local_path string, pieces bigint, error string"
    )
    for _ in range(MAX_ATTEMPTS):
        if not pending_count:
            break
        succeeded_df = results_df.filter(F.col("error").isNull())
        fetched_df = source.fetch(
            dataset, pending_df.join(succeeded_df, "local_path", "left_anti")
        )
        if fetched_df is not None:
            attempt_df, metrics = _write(
                fetched_df.withColumn("path", F.col("local_path")), dataset, folder
            )
            results_df = succeeded_df.unionByName(
                attempt_df.withColumnRenamed("path", "local_path")
            )
            pending_count -= metrics["written"]
    return results_df


def _write(files_df: DataFrame, dataset: str, folder: str) -> MaterializedFrame:
    if "line" in files_df.columns:
        return write_line_files(files_df, folder)
    if dataset == SNAPSHOTS:
        has_wrong_size = F.col("declared_bytes") != F.length("content")
        files_df = files_df.withColumn(
            "error",
            F.when(has_wrong_size, "wrong_size").when(
                check_parquet_magic().isNotNull(), "corrupt"
            ),
        )
    return write_binary_files(files_df, folder)


def copy_pages(
    pages_df: DataFrame, folder: str, name: str = "extract lists"
) -> ExtractResult:
    """Write list pages to the extract folder. Existing pages are skipped, as a pull's pages are immutable."""
    files_df = pages_df.select(
        paths.clean_path("path").alias("path"),
        F.col("body").cast("binary").alias("content"),
    )
    existing_df, counts = materialize_with_metrics(
        FileTree(pages_df.sparkSession, folder).look_up(files_df),
        "stored",
        present=F.count("*"),
    )
    write_results_df, metrics = write_binary_files(
        files_df.join(existing_df, "path", "left_anti"), folder
    )
    copied_df = write_results_df.select(
        "path",
        F.when(F.col("error").isNull(), "copied").otherwise("failed").alias("status"),
    )
    status_df = copied_df.unionByName(
        existing_df.select("path", F.lit("present").alias("status"))
    )
    job_status = DEGRADED if metrics["failed"] else SUCCESS
    job_report = report(
        name, job_status, copied=metrics["written"], failed=metrics["failed"], **counts
    )
    return ExtractResult(status_df.withColumn("local_path", F.col("path")), job_report)


def relayout(lines_df: DataFrame, root: str) -> DataFrame:
    """Rewrite date-first log files under ``root`` in the type-first layout and return their old and new paths.

    ``status`` is 'rejected' if the path is unsafe or has no type-first equivalent, otherwise 'moved'.
    """
    path_columns = {"new_path": F.when(paths.is_safe("path"), paths.type_first("path"))}
    relocated_df = (
        with_columns_once(lines_df, path_columns)
        .dropna(subset=["new_path"])
        .withColumn("path", F.col("new_path"))
    )
    write_result = write_line_files(relocated_df, root)
    if write_result.figures["failed"]:
        failure = write_result.frame.dropna().first()
        raise JobFailedError(
            f"could not write {write_result.figures['failed']} file(s); {failure.path}: {failure.error}"
        )
    files_df = with_columns_once(
        lines_df.groupBy("path").agg(F.count("*").alias("line_count")), path_columns
    )
    status = F.when(F.col("new_path").isNull(), "rejected").otherwise("moved")
    return files_df.select("path", "new_path", status.alias("status"), "line_count")
