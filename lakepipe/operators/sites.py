"""Determine which sites can be extracted, based on the tenant's site list."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import collect_at_most, create_local_frame, materialize
from lakepipe.functions.text import (
    is_uuid,
    null_to_empty,
    padded_pattern,
    trim_whitespace,
)
from lakepipe.sources.pages import SITES, read_items

log = logging.getLogger(__name__)

# A site is active if it has one of these statuses (case-insensitive) and no suspension date.
ACTIVE_STATUSES = ("active", "unknown", "")


def is_active(
    status: Column | str = "status", suspended_at: Column | str = "suspendedDateTime"
) -> Column:
    return (null_to_empty(suspended_at) == "") & null_to_empty(status).rlike(
        "(?i)" + padded_pattern("|".join(ACTIVE_STATUSES))
    )


def _site_items(pages_df: DataFrame) -> DataFrame:
    return read_items(
        pages_df,
        SITES,
        siteUUID="string",
        contentUrl="string",
        status="string",
        suspendedDateTime="string",
    )


def active_sites(pages_df: DataFrame) -> DataFrame:
    """Return the ``site_luid`` of every active site."""
    return (
        _site_items(pages_df)
        .filter(is_active())
        .select(F.col("siteUUID").alias("site_luid"))
        .dropna()
        .distinct()
    )


def resolve_sites(pages_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return every site's name and ID, plus any requested names that match no site.

    ``status`` is 'unknown', 'inactive', 'bad_id' or 'ok'.
    """
    items_df = _site_items(pages_df).filter(
        (F.col("siteUUID") != "") & (F.col("contentUrl") != "")
    )
    sites_df = items_df.groupBy(
        trim_whitespace("contentUrl").alias("site_uri"),
        trim_whitespace("siteUUID").alias("site_luid"),
    ).agg(F.bool_and(is_active()).alias("is_active"))
    requested_df = create_local_frame(
        pages_df.sparkSession,
        [(name, True) for name in sorted(set(names))],
        "site_uri string, requested boolean",
    )
    status = (
        F.when(F.col("site_luid").isNull(), "unknown")
        .when(~F.col("is_active"), "inactive")
        .when(~is_uuid("site_luid"), "bad_id")
        .otherwise("ok")
    )
    return sites_df.join(requested_df, "site_uri", "full").select(
        "site_uri",
        "site_luid",
        F.col("requested").isNotNull().alias("requested"),
        status.alias("status"),
    )


def named_sites(pages_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ``site_luid`` of each requested site.

    Raises ``SettingsError`` for unknown names or malformed IDs. Inactive sites are skipped with a warning.
    """
    requested_df = materialize(
        resolve_sites(pages_df, names).filter("requested"), "requested-sites"
    )
    issues_df = (
        requested_df.filter(F.col("status") != "ok")
        .groupBy("site_uri")
        .agg(F.min("status"))
    )
    issues = sorted(collect_at_most(issues_df, len(names), "requested sites"))
    if invalid_sites := [
        f"{name} ({status})" for name, status in issues if status != "inactive"
    ]:
        raise SettingsError(f"cannot extract these sites: {', '.join(invalid_sites)}")
    for name, _ in issues:
        log.warning("site %s is not active and is left out", name)
    return requested_df.filter(F.col("status") == "ok").select("site_luid").distinct()
