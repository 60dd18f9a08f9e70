"""Reports on user permissions, site memberships and license usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import map_in_parallel, materialize_lookup, materialize
from lakepipe.functions.paths import folder_hour
from lakepipe.functions.text import contains_any
from lakepipe.functions.times import TimestampLike, timestamp_literal, utc
from lakepipe.operators.joins import salted_many_to_many_join
from lakepipe.operators.selection import current_rows, current_snapshot
from lakepipe.sources.pages import SITES, read_items, read_memberships
from lakepipe.sources.records import read_records

# Ordered from most to least expensive. A role maps to the first license type that its name contains.
LICENSE_TYPES = ("creator", "explorer", "viewer")
UNLICENSED = "Unlicensed"


def effective_permissions(
    rule_snapshots: DataFrame, group_snapshots: DataFrame
) -> DataFrame:
    """Resolve each user's workbook and project permissions from the current rules and group memberships.

    User rules take precedence over group rules. At the same level, deny overrides allow.
    """
    spark = rule_snapshots.sparkSession
    rules, members = map_in_parallel(
        spark, current_rows, [rule_snapshots, group_snapshots]
    )
    permission_keys = ["object_type", "object_id", "capability"]
    is_direct = F.col("user_id").isNotNull()
    # The highest rank takes precedence: 0 = group allow, 1 = group deny, 2 = user allow, 3 = user deny.
    rank = 2 * is_direct.cast("int") + F.col("permission").rlike(r"(?i)\Adeny\z").cast(
        "int"
    )
    grants = (
        rules.filter(F.col("permission").rlike(r"(?i)\A(?:allow|deny)\z"))
        .groupBy(
            "site",
            "user_id",
            F.when(~is_direct, F.col("group_id")).alias("group_id"),
            F.when(F.col("workbook_id").isNotNull(), "workbook")
            .otherwise("project")
            .alias("object_type"),
            F.coalesce("workbook_id", "project_id").alias("object_id"),
            "capability",
        )
        .agg(F.max(rank).alias("rank"))
        .dropna(subset=permission_keys)
    )
    members = members.select("site", "group_id", "user_id").dropna().distinct()
    grants, members = map_in_parallel(
        spark, lambda df: materialize(df, "permissions"), [grants, members]
    )
    inherited = salted_many_to_many_join(
        grants.drop("user_id").dropna(), members, ["site", "group_id"]
    )
    applicable_grants = grants.filter(is_direct).unionByName(inherited)
    return applicable_grants.groupBy("site", "user_id", *permission_keys).agg(
        F.max("rank").isin(0, 2).alias("allowed"),
        F.when(F.max("rank") >= 2, "user").otherwise("group").alias("decided_by"),
    )


def _valid_memberships(pages: DataFrame) -> DataFrame:
    memberships = read_memberships(pages).withColumnsRenamed(
        {"userLuid": "user_luid", "siteLuid": "site_luid"}
    )
    return memberships.filter((F.col("user_luid") != "") & (F.col("site_luid") != ""))


def find_membership_mismatches(
    pages: DataFrame, user_snapshots: DataFrame
) -> DataFrame:
    """Find users missing from either the tenant's list or the site's snapshot, or whose roles differ between them.

    Sites without a snapshot are skipped.
    """
    keys = ["site_luid", "user_luid"]
    current = current_snapshot(user_snapshots, site="site_luid")
    snapshot_hours = current.files.select(
        "site_luid", folder_hour("path").alias("snapshot_hour")
    ).distinct()
    users = current.rows.withColumnRenamed("luid", "user_luid").filter(
        "user_luid != '' AND site_luid != ''"
    )
    snapshot_roles = users.groupBy(keys).agg(
        F.min("site_role").alias("snapshot_role"), F.lit(True).alias("in_snapshot")
    )
    memberships = _valid_memberships(pages)
    list_roles = memberships.groupBy(keys).agg(
        F.min("siteRole").alias("list_role"), F.lit(True).alias("listed")
    )
    finding = (
        F.when(F.col("in_snapshot").isNull(), "list_only")
        .when(F.col("listed").isNull(), "snapshot_only")
        .when(~F.col("list_role").eqNullSafe(F.col("snapshot_role")), "role_differs")
    )
    mismatches = (
        list_roles.join(snapshot_roles, keys, "full")
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )
    with_snapshot_hour = mismatches.join(
        materialize_lookup(snapshot_hours, "snapshot-hours"), "site_luid"
    )
    return with_snapshot_hour.select(
        *keys, "finding", "list_role", "snapshot_role", "snapshot_hour"
    )


def inactive_members(
    pages: DataFrame, lines: DataFrame, now: TimestampLike, idle_days: float = 14
) -> DataFrame:
    """Return licensed members with no activity in their site for ``idle_days``, with their last activity time."""
    keys = ["user_luid", "site_luid"]
    licensed = _valid_memberships(pages).filter(F.col("siteRole") != UNLICENSED)
    members = licensed.groupBy(keys).agg(F.min("siteRole").alias("site_role"))
    activity = (
        read_records(lines, eventTime="timestamp", actorUserLuid="string")
        .groupBy(F.col("actorUserLuid").alias("user_luid"), "site_luid")
        .agg(
            F.max(
                F.when(F.col("eventTime") < timestamp_literal(now), F.col("eventTime"))
            ).alias("last_activity")
        )
    )
    last_activity = F.col("last_activity")
    cutoff = timestamp_literal(utc(now) - timedelta(days=idle_days))
    return members.join(activity, keys, "left").filter(
        last_activity.isNull() | (last_activity < cutoff)
    )


def compute_seat_usage(pages: DataFrame) -> DataFrame:
    """Compute seat capacity and usage per site and license type. A user occupies one seat per site."""
    capacities = (
        read_items(
            pages, SITES, **{f"{seat}Capacity": "bigint" for seat in LICENSE_TYPES}
        )
        .filter(F.col("item_id") != "")
        .groupBy(F.col("item_id").alias("site_luid"))
        .agg(*(F.max(f"{seat}Capacity").alias(seat) for seat in LICENSE_TYPES))
        .unpivot("site_luid", list(LICENSE_TYPES), "seat", "capacity")
    )
    seat_index = F.coalesce(
        *(
            F.when(contains_any("siteRole", seat), i)
            for i, seat in enumerate(LICENSE_TYPES)
        )
    )
    used_seats = (
        _valid_memberships(pages)
        .groupBy("site_luid", "user_luid")
        .agg(F.get(F.lit(list(LICENSE_TYPES)), F.min(seat_index)).alias("seat"))
        .groupBy("site_luid", "seat")
        .agg(F.count("*").alias("used"))
    )
    usage = capacities.join(used_seats, ["site_luid", "seat"], "left").fillna(
        0, ["used"]
    )
    return usage.withColumn("over_capacity", F.col("used") > F.col("capacity"))
