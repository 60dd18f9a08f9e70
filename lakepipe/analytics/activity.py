"""User activity reports: enriched events, rollups, sessions, response times and failed login bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.frames import map_in_parallel, materialize_lookup, materialize
from lakepipe.functions.text import non_empty, null_to_empty
from lakepipe.mappings.builtin import VIEW_REQUEST
from lakepipe.operators.joins import resolve_as_of_hours, left_join_salting_nulls
from lakepipe.operators.running import running_total
from lakepipe.operators.selection import dated_rows
from lakepipe.sources.pages import SITES, USERS, read_items, read_memberships
from lakepipe.sources.records import (
    deduplicate_events,
    event_type,
    line_digest,
    filter_by_type,
    read_records,
)

INTERACTIVE_TYPES = ("Login", "Logout", "View", "Download", VIEW_REQUEST)
_LINE_KEY = ("path", "line_no")


def is_failure() -> Column:
    return F.col("eventOutcome").eqNullSafe("failure")


def enrich_events(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each record with the site's name and status and the user's name and site role.

    Each lookup is first deduplicated on its join key, so duplicate items cannot cause join fan-out.
    """
    sites = read_items(pages, SITES, name="string", status="string").groupBy(
        F.col("item_id").alias("siteLuid")
    )
    users = read_items(pages, USERS, userName="string").groupBy(
        F.col("item_id").alias("actorUserLuid")
    )
    members = read_memberships(pages).groupBy(
        F.col("userLuid").alias("actorUserLuid"), "siteLuid"
    )
    has_site = F.col("siteLuid") != ""
    has_user = F.col("actorUserLuid") != ""
    lookups = [
        sites.agg(
            F.min("name").alias("site_name"), F.min("status").alias("site_status")
        ).filter(has_site),
        users.agg(F.min("userName").alias("user_name")).filter(has_user),
        members.agg(
            F.min("siteRole").alias("site_role"), F.lit(True).alias("is_member")
        ).filter(has_site & has_user),
    ]
    sites, users, members = map_in_parallel(
        lines.sparkSession, lambda df: materialize_lookup(df, "event-details"), lookups
    )
    records = read_records(
        lines, eventTime="timestamp", siteLuid="string", actorUserLuid="string"
    )
    events = records.withColumn("eventType", event_type())
    columns = ["path", "line_no", "eventType", "eventTime", "siteLuid", "actorUserLuid"]
    for lookup, keys in (
        (sites, ["siteLuid"]),
        (users, ["actorUserLuid"]),
        (members, ["actorUserLuid", "siteLuid"]),
    ):
        events = left_join_salting_nulls(events, lookup, keys, _LINE_KEY)
    enriched = events.select(
        *columns, "site_name", "site_status", "user_name", "site_role", "is_member"
    )
    return enriched.fillna(False, ["is_member"])


def join_roles_as_of(lines: DataFrame, user_snapshots: DataFrame) -> DataFrame:
    """Join each record to its user's role in the site snapshot in effect at the event time."""
    records = read_records(lines, eventTime="timestamp", actorUserLuid="string")
    columns = ["path", "line_no", "site_luid", "eventTime", "actorUserLuid"]
    events = materialize(records.select(columns), "as-of-events").withColumns(
        {
            "site": F.col("site_luid"),
            "hour": F.date_trunc("hour", "eventTime"),
            "luid": non_empty("actorUserLuid"),
        }
    )
    users = dated_rows(user_snapshots)
    roles = users.groupBy("site", F.col("hour").alias("in_force"), "luid").agg(
        F.lit(True).alias("in_snapshot"), F.min("site_role").alias("site_role")
    )
    lookups = [resolve_as_of_hours(events, users), roles]
    as_of_hours, roles = map_in_parallel(
        lines.sparkSession, lambda df: materialize_lookup(df, "as-of"), lookups
    )
    for lookup, keys in (
        (as_of_hours, ["site", "hour"]),
        (roles, ["site", "in_force", "luid"]),
    ):
        events = left_join_salting_nulls(events, lookup, keys, _LINE_KEY)
    enriched = events.select(
        *columns, F.col("in_force").alias("snapshot_hour"), "in_snapshot", "site_role"
    )
    return enriched.fillna(False, ["in_snapshot"])


def activity_rollup(lines: DataFrame) -> DataFrame:
    """Count events, failures and distinct users by day, site and type, with subtotals at ``level`` 2, 1 and 0."""
    events = deduplicate_events(
        lines, eventTime="timestamp", eventOutcome="string", actorUserLuid="string"
    )
    # Pre-aggregate per user, because the rollup expands each input row into four.
    per_user = (
        events.filter(F.col("eventTime").isNotNull())
        .groupBy(
            F.to_date("eventTime").alias("event_day"),
            null_to_empty("site_luid").alias("site"),
            "event_type",
            non_empty("actorUserLuid").alias("user"),
        )
        .agg(F.count("*").alias("events"), F.count_if(is_failure()).alias("failures"))
    )
    keys = ["event_day", "site", "event_type"]
    totals = per_user.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
        F.count_distinct("user").alias("users"),
    )
    return totals.select("level", *keys, "events", "failures", "users")


def user_sessions(
    lines: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize interactive events per site and user, splitting on inactivity longer than ``gap``.

    Events are pre-aggregated into time buckets of length ``gap``, which cannot span two sessions. This
    limits skew: even a busy service account adds at most one row per bucket to its window partition.
    """
    events = deduplicate_events(
        filter_by_type(lines, *INTERACTIVE_TYPES),
        eventTime="timestamp",
        actorUserLuid="string",
    )
    events = events.withColumn("user_luid", non_empty("actorUserLuid")).dropna()
    micros = F.unix_micros("eventTime")
    bucket_start = micros - F.pmod(
        micros, F.lit(max(gap // timedelta(microseconds=1), 1))
    )
    counts = {
        "events": F.count("*"),
        "views": F.count_if(F.col("event_type") == "View"),
        "downloads": F.count_if(F.col("event_type") == "Download"),
    }
    buckets = events.groupBy("site_luid", "user_luid", bucket_start).agg(
        F.min("eventTime").alias("first"),
        F.max("eventTime").alias("last"),
        *(count.alias(name) for name, count in counts.items()),
    )
    user_window = Window.partitionBy("site_luid", "user_luid").orderBy("first")
    flagged = buckets.withColumn(
        "after_pause", F.col("first") > F.lag("last").over(user_window) + F.lit(gap)
    )
    with_session_id = flagged.withColumn(
        "session", F.count_if("after_pause").over(user_window)
    )
    sessions = with_session_id.groupBy("site_luid", "user_luid", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *(F.sum(name).alias(name) for name in counts),
    )
    return sessions.drop("session")


def failed_login_bursts(
    lines: DataFrame, threshold: int = 5, window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find users with at least ``threshold`` failed logins within a sliding ``window``.

    Each failure adds +1 at its event time and -1 one ``window`` later, so the burst size is a running total.
    """
    fields = {
        "eventTime": "timestamp",
        "eventOutcome": "string",
        "actorUserLuid": "string",
        "ipAddress": "string",
    }
    logins = read_records(filter_by_type(lines, "Login"), **fields)
    failed = logins.filter(
        is_failure() & (F.col("actorUserLuid") != "") & F.col("eventTime").isNotNull()
    ).select(
        F.col("actorUserLuid").alias("user_luid"),
        "eventTime",
        "ipAddress",
        line_digest().alias("digest"),
    )
    failures = materialize(failed.distinct().drop("digest"), "failed-logins")
    event_time = F.col("eventTime")
    delta_times = F.create_map(
        F.lit(1), event_time, F.lit(-1), event_time + F.lit(window)
    )
    deltas = failures.select("user_luid", F.explode(delta_times).alias("step", "time"))
    net_deltas = deltas.groupBy("user_luid", "time").agg(F.sum("step").alias("step"))
    burst_sizes = running_total(
        net_deltas, ["user_luid"], ["time"], F.col("step"), "burst"
    )
    alerts = (
        burst_sizes.filter(F.col("burst") >= threshold)
        .groupBy("user_luid")
        .agg(F.min("time").alias("first_alert"), F.max("burst").alias("max_burst"))
    )
    totals = failures.groupBy("user_luid").agg(
        F.count("*").alias("failures"),
        F.count_distinct(non_empty("ipAddress")).alias("addresses"),
    )
    return alerts.join(totals, "user_luid")


def view_performance(lines: DataFrame) -> DataFrame:
    """Compute request, failure and user counts and exact response-time percentiles per workbook.

    Percentiles are derived from cumulative counts per duration, which avoids collecting all of a
    workbook's durations in one task.
    """
    fields = {
        "workbookLuid": "string",
        "eventOutcome": "string",
        "actorUserLuid": "string",
        "duration": "bigint",
    }
    events = deduplicate_events(filter_by_type(lines, VIEW_REQUEST), **fields)
    requests = events.filter(F.col("workbookLuid") != "").select(
        null_to_empty("site_luid").alias("site_luid"),
        F.col("workbookLuid").alias("workbook_luid"),
        is_failure().alias("failed"),
        non_empty("actorUserLuid").alias("user"),
        "duration",
    )
    requests = materialize(requests, "view-requests")
    keys = ["site_luid", "workbook_luid"]
    duration = F.when(F.col("duration") >= 0, F.col("duration"))
    traffic = requests.groupBy(keys).agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failures"),
        F.count_distinct("user").alias("users"),
        F.count(duration).alias("timed"),
        F.max(duration).alias("max_ms"),
        F.avg(duration).alias("mean_ms"),
    )
    traffic = materialize(traffic, "workbook-traffic")
    counts = (
        requests.filter(duration.isNotNull())
        .groupBy(*keys, "duration")
        .agg(F.count("*").alias("times"))
    )
    cumulative_counts = running_total(
        counts, keys, ["duration"], F.col("times"), "position"
    ).join(traffic, keys)

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("position") * 100 >= F.col("timed") * percent
        return F.min(F.when(reaches_percentile, F.col("duration"))).alias(
            f"p{percent}_ms"
        )

    percentiles = cumulative_counts.groupBy(keys).agg(percentile(50), percentile(95))
    return traffic.join(percentiles, keys, "left").select(
        *keys,
        "requests",
        "failures",
        "users",
        "timed",
        "p50_ms",
        "p95_ms",
        "max_ms",
        "mean_ms",
    )
