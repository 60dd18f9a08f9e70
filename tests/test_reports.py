"""Boundary tests for reports, with hand-calculated expected results. Users and IP addresses are synthetic."""

import json

from lakepipe.analytics import access, activity, jobs
from lakepipe.frames import create_local_frame
from lakepipe.operators.history import build_version_history
from lakepipe.sources.landing import SCHEMAS
from tests.helpers import assert_rows, log_lines, time


def timestamp_at(text):
    return time(f"2026-10-01T{text}")


def make_event(text, **fields):
    return {"eventTime": f"2026-10-01T{text}Z", "actorUserLuid": "ann"} | fields


def state(job_id, event_state, text, **fields):
    return make_event(text, jobLuid=job_id, eventState=event_state, **fields)


def snapshots(spark, schema, rows_by_hour):
    rows = [
        (f"siteLuid=s1/y=2026/m=10/d=1/h={hour}/f", *row)
        for hour, hour_rows in rows_by_hour.items()
        for row in hour_rows
    ]
    return create_local_frame(spark, rows, f"path string, {schema}")


def make_list_pages(spark, **items_by_key):
    pages = [
        (f"reference/tenant_{key}/pulled=1/page.json", json.dumps({key: items}))
        for key, items in items_by_key.items()
    ]
    return create_local_frame(spark, pages, SCHEMAS["reference_pages"])


def make_user(user_id, *roles):
    return {
        "userId": user_id,
        "siteRoles": [{"siteId": "s1", "siteRole": role} for role in roles],
    }


def test_gap_equal_to_timeout_continues_session(spark):
    views = [
        make_event(text) for text in ("09:29", "08:59", "08:59", "09:59:00.000001")
    ]
    lines_df = log_lines(
        spark, {"eventType=View/a": views, "eventType=Logout/a": [make_event("08:59")]}
    )
    after_timeout = timestamp_at("09:59:00.000001")
    expected = [
        (timestamp_at("08:59"), timestamp_at("09:29"), 3, 2, 0),
        (after_timeout, after_timeout, 1, 1, 0),
    ]
    assert_rows(
        activity.user_sessions(lines_df).drop("site_luid", "user_luid"), expected
    )


def test_failed_login_burst_window_excludes_lower_bound(spark):
    times_by_user = {
        "ann": ["08:00", "08:05", "08:10"],
        "bob": ["08:00", "08:09:59", "08:09:59", "09:00"],
    }
    failures = [
        make_event(
            text,
            actorUserLuid=user,
            eventOutcome="failure",
            ipAddress=f"192.0.2.{index}",
        )
        for user, user_times in times_by_user.items()
        for index, text in enumerate(user_times)
    ]
    bursts_df = activity.failed_login_bursts(
        log_lines(spark, {"eventType=Login/a": failures * 2}), threshold=3
    )
    assert_rows(bursts_df, [("bob", timestamp_at("08:09:59"), 3, 4, 4)])


def test_percentiles_use_nearest_rank(spark):
    durations = {"w": [*range(1, 21), -1, "slow"], "untimed": [None]}
    requests = [
        {"workbookLuid": name, "duration": duration}
        for name, values in durations.items()
        for duration in values
    ]
    report_df = activity.view_performance(
        log_lines(spark, {"eventType=view_http_request/a": requests})
    )
    metrics_df = report_df.select(
        "requests", "timed", "p50_ms", "p95_ms", "max_ms", "mean_ms"
    )
    assert_rows(
        metrics_df, [(22, 20, 10, 19, 20, 10.5), (1, 0, None, None, None, None)]
    )


def test_as_of_join_uses_only_the_snapshot_effective_at_event_time(spark):
    users_df = snapshots(
        spark,
        "luid string, site_role string",
        {8: [("ann", "Viewer")], 10: [("bob", "Creator")]},
    )
    lines_df = log_lines(
        spark,
        {
            "a": [
                make_event("07:59:59"),
                make_event("08:00"),
                make_event("09:59:59"),
                make_event("10:00"),
            ]
        },
    )
    roles_df = activity.join_roles_as_of(lines_df, users_df).select(
        "snapshot_hour", "in_snapshot", "site_role"
    )
    assert_rows(
        roles_df,
        [
            (None, False, None),
            *[(timestamp_at("08"), True, "Viewer")] * 2,
            (timestamp_at("10"), False, None),
        ],
    )


def test_last_job_state_breaks_timestamp_ties_by_max_state(spark):
    events = [
        state("J", "Failed", "08:02:00.9", notes="disk full"),
        state("j", "Cancelled", "08:02:00.9", notes="zzz"),
        state("j", "Started", "08:00:59.9"),
        state("j", "Queued", "08:00"),
        state("waiting", "Queued", "08:30"),
        state("", "Queued", "09:00"),
    ]
    lines_df = log_lines(spark, {"eventType=background_job/a": events})
    lifecycle_df = jobs.job_lifecycle(lines_df).select(
        "last_state", "error_message", "queued_s", "execution_s", "total_s"
    )
    assert_rows(
        lifecycle_df,
        [("Failed", "disk full", 59, 61, 120), ("Queued", None, 1800, 0, 1800)],
    )
    assert_rows(
        jobs.compute_job_health(lines_df).select(
            "jobs", "failed", "pending", "failure_rate"
        ),
        [(2, 1, 1, 1.0)],
    )


def test_back_to_back_jobs_are_not_concurrent(spark):
    def make_job_logs(site, **intervals):
        events = [
            state(job_id, *step)
            for job_id, interval in intervals.items()
            for step in zip(("Started", "Success"), interval)
        ]
        return log_lines(spark, {"eventType=bridge_job/a": events}, site)

    lines_df = make_job_logs("s1", a=("08:00", "09:00"), b=("09:00", "10:00")).union(
        make_job_logs("s2", c=("09:30", "11:00"), d=("09:30",))
    )
    expected = [
        ("s1", 2, 1, timestamp_at("08:00")),
        ("s2", 1, 1, timestamp_at("09:30")),
        (None, 3, 2, timestamp_at("09:30")),
    ]
    assert_rows(jobs.compute_peak_concurrency(lines_df).drop("scope"), expected)


def test_members_without_recent_activity_on_their_site_are_inactive(spark):
    users = [
        *(make_user(name, "Viewer") for name in ("ann", "bob", "cy")),
        make_user("di", "Unlicensed"),
    ]
    site_events = [
        make_event("00:00"),
        {"actorUserLuid": "bob", "eventTime": "2026-09-30T23:59Z"},
    ]
    site_events.append({"actorUserLuid": "bob", "eventTime": "2026-10-15"})
    lines_df = log_lines(spark, {"a": site_events}).union(
        log_lines(spark, {"b": [make_event("12:00", actorUserLuid="cy")]}, "s2")
    )
    inactive_df = access.inactive_members(
        make_list_pages(spark, users=users), lines_df, "2026-10-15"
    )
    assert_rows(
        inactive_df.select("user_luid", "last_activity"),
        [("bob", time("2026-09-30T23:59")), ("cy", None)],
    )


def test_seat_usage_counts_only_highest_license_tier_per_user(spark):
    sites = [{"siteUUID": "s1", "creatorCapacity": "0", "viewerCapacity": 1}]
    users = [
        make_user("ann", "Viewer", "SiteAdministratorCreator"),
        make_user("bob", "viewer"),
        make_user("bob", "Viewer"),
    ]
    usage_df = access.compute_seat_usage(
        make_list_pages(spark, sites=sites, users=users)
    ).drop("site_luid")
    assert_rows(
        usage_df,
        [("creator", 0, 1, True), ("explorer", None, 0, None), ("viewer", 1, 1, False)],
    )


def test_user_rules_override_group_rules_and_deny_wins_ties(spark):
    schema = "user_id long, group_id long, permission string, workbook_id long, project_id long, capability string"
    rules = [
        (*rule, 7, None, "read")
        for rule in ((None, 1, "allow"), (None, 2, "deny"), (30, None, "Allow"))
    ]
    groups_df = snapshots(
        spark,
        "group_id long, user_id long",
        {1: [(2, 10)], 2: [(1, 10), (1, 20), (2, 20), (2, 30)]},
    )
    permissions_df = access.effective_permissions(
        snapshots(spark, schema, {1: rules}), groups_df
    )
    expected = [(10, True, "group"), (20, False, "group"), (30, True, "user")]
    assert_rows(permissions_df.select("user_id", "allowed", "decided_by"), expected)


def test_reinserted_or_reverted_row_starts_new_version(spark):
    rows_by_hour = {
        1: [(1, None)],
        2: [(1, None)],
        3: [(1, "b")],
        4: [(1, None)],
        5: [(2, "x")],
        6: [(1, None)],
    }
    history_df = build_version_history(
        snapshots(spark, "id long, name string", rows_by_hour), "id", ["name"]
    ).filter("id = 1")
    intervals = [
        ("01", "03", None),
        ("03", "04", "b"),
        ("04", "05", None),
        ("06", None, None),
    ]
    expected = [
        (timestamp_at(start), end and timestamp_at(end), name)
        for start, end, name in intervals
    ]
    assert_rows(history_df.select("effective_from", "effective_to", "name"), expected)
