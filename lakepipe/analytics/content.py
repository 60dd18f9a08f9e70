"""Project and workbook reports: hierarchy, storage usage, stale content and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import map_in_parallel, materialize_lookup, materialize, union_all
from lakepipe.functions.text import null_to_empty
from lakepipe.functions.times import TimestampLike, timestamp_literal, utc
from lakepipe.mappings.builtin import VIEW_REQUEST
from lakepipe.operators.hierarchy import resolve_hierarchy, subtree_totals
from lakepipe.operators.selection import current_rows
from lakepipe.sources.records import filter_by_type, read_records

# Foreign keys within a site, as (entity, column, referenced entity).
FOREIGN_KEYS = (
    ("workbooks", "project_id", "projects"),
    ("workbooks", "owner_id", "users"),
    ("projects", "parent_project_id", "projects"),
    ("projects", "owner_id", "users"),
    ("group_users", "user_id", "users"),
    ("permissions", "workbook_id", "workbooks"),
    ("permissions", "project_id", "projects"),
    ("permissions", "user_id", "users"),
)


def _deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate by site and ``key``, taking the maximum of each column. Rows with a null key are dropped."""
    return (
        df.dropna(subset=[key])
        .groupBy("site", key)
        .agg(*(F.max(name).alias(name) for name in columns))
    )


def _deduplicate_projects(df: DataFrame) -> DataFrame:
    return _deduplicate_by_key(df, "id", "parent_project_id", "name").withColumnRenamed(
        "parent_project_id", "parent"
    )


def project_tree(project_snapshots: DataFrame) -> DataFrame:
    """Return each current project's ``status`` and, if it is 'rooted', its root project, depth and full path."""
    hierarchy = resolve_hierarchy(
        _deduplicate_projects(current_rows(project_snapshots)),
        label=null_to_empty("name"),
    )
    renamed = hierarchy.withColumnsRenamed({"top": "root_id", "route": "full_path"})
    return renamed.withColumn("depth", F.col("depth").cast("int"))


def compute_project_storage(
    project_snapshots: DataFrame, workbook_snapshots: DataFrame
) -> DataFrame:
    """Compute project, workbook and byte totals for each current project, including its descendants."""
    spark = project_snapshots.sparkSession
    projects, workbooks = map_in_parallel(
        spark, current_rows, [project_snapshots, workbook_snapshots]
    )
    workbook_totals = (
        _deduplicate_by_key(workbooks, "id", "project_id", "size_bytes")
        .groupBy("site", F.col("project_id").alias("id"))
        .agg(
            F.count("*").alias("total_workbooks"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    metrics = ["subtree_projects", "total_workbooks", "total_bytes"]
    base_nodes = (
        _deduplicate_projects(projects)
        .drop("name")
        .withColumn("subtree_projects", F.lit(1).cast("bigint"))
    )
    nodes = materialize(
        base_nodes.join(workbook_totals, ["site", "id"], "left").fillna(0, metrics),
        "project-contents",
    )
    direct_counts = nodes.select(
        "site", "id", F.col("total_workbooks").alias("own_workbooks")
    )
    totals = subtree_totals(nodes, metrics).join(direct_counts, ["site", "id"])
    return totals.select(
        "site",
        "id",
        "subtree_projects",
        "own_workbooks",
        "total_workbooks",
        "total_bytes",
    )


def stale_workbooks(
    workbook_snapshots: DataFrame,
    user_snapshots: DataFrame,
    lines: DataFrame,
    now: TimestampLike,
    idle_days: float = 7,
) -> DataFrame:
    """Return current workbooks with no view requests for ``idle_days``, with their size and owner."""
    workbooks, users = map_in_parallel(
        lines.sparkSession, current_rows, [workbook_snapshots, user_snapshots]
    )
    requests = (
        read_records(
            filter_by_type(lines, VIEW_REQUEST),
            eventTime="timestamp",
            workbookLuid="string",
        )
        .groupBy(F.col("site_luid").alias("site"), F.col("workbookLuid").alias("luid"))
        .agg(
            F.max(
                F.when(F.col("eventTime") < timestamp_literal(now), F.col("eventTime"))
            ).alias("last_request")
        )
    )
    owners = users.groupBy("site", F.col("id").alias("owner_id")).agg(
        F.min("email").alias("owner_email")
    )
    last_request = F.col("last_request")
    cutoff = timestamp_literal(utc(now) - timedelta(days=idle_days))
    return (
        _deduplicate_by_key(workbooks, "luid", "name", "owner_id", "size_bytes")
        .join(requests, ["site", "luid"], "left")
        .filter(last_request.isNull() | (last_request < cutoff))
        .join(materialize_lookup(owners, "owners"), ["site", "owner_id"], "left")
        .select(
            "site",
            "luid",
            "name",
            "owner_id",
            "owner_email",
            "size_bytes",
            "last_request",
        )
    )


def check_referential_integrity(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and dangling references in the current rows, per site and :data:`FOREIGN_KEYS` column."""
    spark = next(iter(snapshots.values())).sparkSession
    current = dict(
        zip(snapshots, map_in_parallel(spark, current_rows, snapshots.values()))
    )
    references = union_all(
        current[entity].select(
            "site",
            F.lit(f"{entity}.{column}").alias("link"),
            F.lit(target).alias("entity"),
            F.col(column).alias("id"),
        )
        for entity, column, target in FOREIGN_KEYS
    )
    target_ids = union_all(
        current[entity].select(
            "site", F.lit(entity).alias("entity"), "id", F.lit(True).alias("is_known")
        )
        for entity in sorted({target for _, _, target in FOREIGN_KEYS})
    )
    # Pre-aggregate to one row per id so that heavily referenced ids do not skew the join.
    reference_counts = (
        references.dropna()
        .groupBy("site", "link", "entity", "id")
        .agg(F.count("*").alias("uses"))
    )
    is_broken = F.col("is_known").isNull()
    return (
        reference_counts.join(target_ids.distinct(), ["site", "entity", "id"], "left")
        .groupBy("site", "link")
        .agg(
            F.sum("uses").alias("links"),
            F.sum(F.when(is_broken, F.col("uses")).otherwise(0)).alias("broken"),
            F.min(F.when(is_broken, F.col("id"))).alias("first_broken_id"),
        )
    )
