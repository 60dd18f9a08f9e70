"""Reference tables built from the tenant's paginated site and user lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepipe.operators.audits import audit_pulls
from lakepipe.operators.schema import conform_to_schema
from lakepipe.plans.lists import documented_columns, refresh_lists
from lakepipe.plans.manifest import Manifest
from lakepipe.queries.common import output_folder
from lakepipe.sources.landing import Landing
from lakepipe.sources.pages import (
    SITES,
    USERS,
    PagedList,
    filter_entity_pages,
    extract_pull_id,
)


def _list_table(
    spark: SparkSession, data_dir: str, entity: PagedList, out: str | None
) -> DataFrame:
    pages = Landing(spark, data_dir).pages
    manifest = Manifest(spark, output_folder(spark, out, "lists"))
    schema = documented_columns(entity)
    refresh_lists(pages, manifest, [entity])
    return conform_to_schema(
        manifest.table(entity.table).read(if_missing=schema), schema
    )


def tenant_sites_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the latest site list with all its attributes, and return the documented columns."""
    return _list_table(spark, data_dir, SITES, out)


def tenant_users_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the latest user list with one row per user and site role."""
    return _list_table(spark, data_dir, USERS, out)


def reference_manifest_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: str = "2026-10-02",
    out: str | None = None,
) -> DataFrame:
    """Write both lists as of ``first_run``, refresh only the sites, and return the shared manifest."""
    pages = Landing(spark, data_dir).pages
    manifest = Manifest(spark, output_folder(spark, out, "lists"))
    refresh_lists(pages.filter(extract_pull_id("path") < first_run), manifest, run=1)
    refresh_lists(filter_entity_pages(pages, SITES), manifest, run=2)
    return manifest.to_frame().select(
        "table_name", "pulled", "snapshot_time", "written_by_run", "row_count"
    )


def reference_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each list pull for invalid pages and duplicate items, and report which pull will be loaded."""
    return audit_pulls(Landing(spark, data_dir).pages, [SITES, USERS])
