"""Flatten the latest pull of each paginated list into a table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import collect_at_most, map_in_parallel, unique_column_name
from lakepipe.functions import paths
from lakepipe.functions.values import json_type, read_value
from lakepipe.operators.discovery import MAX_COLUMNS
from lakepipe.plans.manifest import Manifest, ManifestEntry
from lakepipe.plans.report import DEGRADED, SUCCESS, JobReport, report
from lakepipe.sources.pages import (
    SITES,
    USERS,
    PagedList,
    explode_memberships,
    explode_items,
    item_id,
    filter_entity_pages,
    build_user_schema,
    with_items,
)
from lakepipe.sources.records import ALL_AS_JSON
from lakepipe.sources.rejects import REJECTED, warn_of_skipped_files

# Site and user attributes documented by the platform, and the subset that are integers.
SITE_ATTRIBUTES = """
    tenantId name contentUrl instance creatorCapacity explorerCapacity viewerCapacity location storageQuota
    storageUsed status createDateTime lastUpdateDateTime suspendedDateTime labels
""".split()
USER_ATTRIBUTES = """
    email userName displayName tenantId userStatus maxSiteRole tenantRoleName numberOfSiteRoles lastLoginTime
    language locale linkRoles
""".split()
INTEGER_ATTRIBUTES = """
    creatorCapacity explorerCapacity viewerCapacity storageQuota storageUsed numberOfSiteRoles
""".split()


class FlatList(NamedTuple):
    """A flattened pull. ``rows`` includes one rejected row per unparseable page."""

    rows: DataFrame
    pulled: str
    snapshot_time: str


def flatten_list(pages_df: DataFrame, entity: PagedList) -> FlatList | None:
    """Flatten the entity's latest pull to one row per site, or per user and site role. Return None if there is no pull."""
    entity_pages_df = filter_entity_pages(pages_df, entity)
    latest_pull, snapshot_time = entity_pages_df.agg(
        F.max("pulled"), paths.pull_partition_to_iso(F.max("pulled"))
    ).first()
    if latest_pull is None:
        return None
    latest_pages_df = entity_pages_df.filter(
        F.col("path").contains(latest_pull) & (F.col("pulled") == latest_pull)
    )
    flattened_df = (
        _membership_rows(latest_pages_df, entity)
        if entity.per_site_role
        else _site_rows(latest_pages_df, entity)
    )
    return FlatList(flattened_df, latest_pull, snapshot_time)


def _attribute_types(attributes: Iterable[str]) -> dict[str, str]:
    return {
        name: "bigint" if name in INTEGER_ATTRIBUTES else "string"
        for name in attributes
    }


def _membership_rows(pages_df: DataFrame, entity: PagedList) -> DataFrame:
    column_types = _attribute_types(USER_ATTRIBUTES)
    users_df = explode_items(
        with_items(pages_df, entity, build_user_schema(**column_types)),
        with_rejects=True,
    )
    return explode_memberships(users_df, **column_types).fillna("[]", ["linkRoles"])


def _site_rows(pages_df: DataFrame, entity: PagedList) -> DataFrame:
    """Flatten sites to one scalar column per attribute, serializing nested values as JSON strings."""
    sites_df = explode_items(
        with_items(pages_df, entity, ALL_AS_JSON), with_rejects=True
    )
    documented_types = _attribute_types(SITE_ATTRIBUTES)
    column_types = documented_types | _infer_extra_attributes(
        sites_df, [*documented_types, *entity.id_keys]
    )
    item = F.col("item")
    attribute_cols = (
        read_value(item[name], data_type).alias(name)
        for name, data_type in column_types.items()
    )
    rejected_col = F.col(REJECTED).alias(unique_column_name(REJECTED, column_types))
    return sites_df.select(
        item_id(entity, item).alias(paths.SITE_KEY), *attribute_cols, rejected_col
    )


def _infer_extra_attributes(
    items_df: DataFrame, known_attributes: list[str]
) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each unknown attribute. The result is sorted by name."""
    values_df = items_df.select(F.explode("item")).filter(
        ~F.col("key").isin(known_attributes)
    )
    types_df = values_df.select(
        "key", F.schema_of_variant("value").alias("kind")
    ).withColumn("json", json_type("kind"))

    def all_non_null_match(condition: Column) -> Column:
        return F.bool_and(F.when(F.col("json") != "null", condition))

    column_type = (
        F.when(all_non_null_match(F.col("kind") == "BIGINT"), "bigint")
        .when(all_non_null_match(F.col("json") == "number"), "double")
        .when(all_non_null_match(F.col("json") == "boolean"), "boolean")
        .otherwise("string")
    )
    return dict(
        sorted(
            collect_at_most(
                types_df.groupBy("key").agg(column_type),
                MAX_COLUMNS,
                "different attributes",
            )
        )
    )


def documented_columns(entity: PagedList) -> str:
    """Return the DDL schema of the columns always present in the entity's table, regardless of page content."""
    user_columns = ["userLuid", *USER_ATTRIBUTES, paths.SITE_KEY, "siteRole", "idpType"]
    column_types = _attribute_types(
        user_columns if entity.per_site_role else [paths.SITE_KEY, *SITE_ATTRIBUTES]
    )
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def refresh_lists(
    pages_df: DataFrame,
    manifest: Manifest,
    entities: Iterable[PagedList] = (SITES, USERS),
    run: int | None = None,
) -> list[JobReport]:
    """Overwrite each list's table and manifest entry. Both are left unchanged if the pull is missing or empty."""

    def refresh_entity(entity: PagedList) -> JobReport:
        job_name = f"transform {entity.name}"
        flattened = flatten_list(pages_df, entity)
        if flattened is None:
            return report(
                job_name,
                DEGRADED,
                ["there is no pull"],
                rows_written=0,
                pages_skipped=0,
            )
        table = manifest.table(entity.table)
        staged = table.stage(flattened.rows)
        warn_of_skipped_files(table.rejected(staged), staged.rejected)
        counts = {"rows_written": staged.rows, "pages_skipped": staged.rejected}
        if not staged.rows:
            table.keep_only_rejects(staged)
            return report(
                job_name, DEGRADED, [f"pull {flattened.pulled} has no items"], **counts
            )
        table.commit_replace(staged)
        entry = ManifestEntry(
            table.version().number,
            flattened.snapshot_time,
            staged.rows,
            None,
            flattened.pulled,
            run,
        )
        manifest.merge({entity.table: entry})
        return report(job_name, DEGRADED if staged.rejected else SUCCESS, **counts)

    return map_in_parallel(manifest.spark, refresh_entity, entities)
