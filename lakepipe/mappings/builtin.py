"""Built-in mappings for the platform's common event types."""

from __future__ import annotations

from collections.abc import Collection

from lakepipe.mappings.spec import (
    EventMapping,
    Field,
    FilePattern,
    Input,
    ListMapping,
    SnapshotMapping,
)

JOB_TYPES = ("background_job", "bridge_job")
VIEW_REQUEST = "view_http_request"
LOG_FILES = FilePattern(name="*.*")
TEXT_FILES = FilePattern(name="*.txt")

# Platform event fields, in output column order.
COMMON_FIELDS = """
    eventTime eventProcessedTime eventType actorUserId actorUserLuid eventOutcome eventOutcomeReason
    initiatingUserId initiatingUserLuid licensingRoleName siteLuid siteRoleId systemAdminLevel
""".split()
JOB_FIELDS = """
    eventState jobId jobLuid jobType duration notes objLuid objName objRepositoryUrl objRevision objType siteName
""".split()
BACKGROUND_JOB_FIELDS = """
    args eventInitiatedTime isRunNow objOwnerLuid objOwnerName objSize podName projectLuid projectName
    projectOwnerEmail projectOwnerLuid scheduleLuid scheduleName taskId taskLuid timeZone
""".split()
BRIDGE_JOB_FIELDS = """
    bridgeClientComputerName bridgeClientDeviceLuid bridgeClientOwnerLuid bridgeClientOwnerName
    bridgeClientVersion poolId poolName
""".split()
VIEW_REQUEST_FIELDS = """
    duration endpointName ipAddress method referrer requestId requestUri sessionId siteName siteUri userAgent
    viewLuid viewName viewRepoUrl vizSessionId workbookLuid workbookName workbookRevision
""".split()

# The non-string fields above, grouped by data type.
TYPED_FIELDS = {
    "timestamp": "eventTime eventProcessedTime eventInitiatedTime".split(),
    "bigint": """
        actorUserId initiatingUserId siteRoleId systemAdminLevel jobId duration objSize taskId timeZone workbookRevision
    """.split(),
    "boolean": ["isRunNow"],
}


def _identity_fields(names: Collection[str]) -> tuple[Field, ...]:
    """Map each column to the source field of the same name, except the event type, which comes from the file path."""
    types = {
        name: data_type
        for data_type, field_names in TYPED_FIELDS.items()
        for name in field_names
    }
    return tuple(
        (
            Field(name, is_file_type=True)
            if name == "eventType"
            else Field(name, types.get(name, "string"), (name,))
        )
        for name in names
    )


def _renamed_fields(columns: dict[str, str], *sources: str | None) -> tuple[Field, ...]:
    """Map ``sources`` by position to ``columns``, a dict of column name to type."""
    return tuple(
        Field.parse(name, data_type, source)
        for (name, data_type), source in zip(columns.items(), sources, strict=True)
    )


_AUDIT_COLUMNS = dict(
    event_time="timestamp",
    event_type="str",
    user_id="str",
    site_id="str",
    resource_type="str",
    resource_id="str",
)
_SESSION_AUDIT_FIELDS = _renamed_fields(
    _AUDIT_COLUMNS, "timestamp", "type", "userId", "siteId", None, None
)
_VIEW_AUDIT_FIELDS = _renamed_fields(
    _AUDIT_COLUMNS,
    "eventTime",
    "eventType",
    "actorId",
    "siteId",
    "resourceType",
    "resourceId",
)
_DOWNLOAD_AUDIT_FIELDS = _renamed_fields(
    _AUDIT_COLUMNS,
    "created_at",
    "eventType",
    "user_id",
    "site_id",
    "resourceType",
    "resource_id",
)
AUDIT_EVENTS = EventMapping(
    "audit_events",
    (
        Input("Login", _SESSION_AUDIT_FIELDS, LOG_FILES),
        Input("Logout", _SESSION_AUDIT_FIELDS, LOG_FILES),
        Input("View", _VIEW_AUDIT_FIELDS, LOG_FILES),
        Input("Download", _DOWNLOAD_AUDIT_FIELDS, LOG_FILES),
    ),
)

BACKGROUND_JOBS = EventMapping(
    "background_jobs",
    (
        Input(
            "background_job",
            _identity_fields(COMMON_FIELDS + JOB_FIELDS + BACKGROUND_JOB_FIELDS),
            LOG_FILES,
        ),
        Input(
            "bridge_job",
            _identity_fields(COMMON_FIELDS + JOB_FIELDS + BRIDGE_JOB_FIELDS),
            LOG_FILES,
        ),
    ),
)

VIEW_REQUESTS = EventMapping(
    "view_requests",
    (
        Input(
            VIEW_REQUEST,
            _identity_fields(COMMON_FIELDS + VIEW_REQUEST_FIELDS),
            LOG_FILES,
        ),
    ),
)

_LOGIN_FIELDS = _renamed_fields(
    dict(login_time="timestamp", user_id="str", site_id="str"),
    "timestamp",
    "userId",
    "siteId",
)
LOGIN_ANALYTICS = EventMapping(
    "login_analytics", (Input("Login", _LOGIN_FIELDS, FilePattern(name="*.json")),)
)

_UNIFIED_COLUMNS = dict(
    event_id="str",
    event_timestamp="timestamp",
    event_type="str",
    user_identifier="str",
    status="str",
)
UNIFIED_EVENTS = EventMapping(
    "unified_events",
    (
        Input(
            "Login",
            _renamed_fields(
                _UNIFIED_COLUMNS, "uuid", "timestamp", "$eventType", "userId", "type"
            ),
            LOG_FILES,
        ),
        Input(
            "View",
            _renamed_fields(
                _UNIFIED_COLUMNS,
                "id",
                "eventTime",
                "$eventType",
                "actorId",
                "eventType",
            ),
            LOG_FILES,
        ),
    ),
    partition_by=("event_type",),
)

_CONTENT_CHANGE_FIELDS = (
    Field.parse("item_luid", "string", "item.luid"),
    Field.parse("project_name", "string", "item.project.name"),
    Field.parse("action", "string", "change.action"),
    Field.parse("item_size", "integer", "item.size"),
    Field.parse("ratio", "double", "change.ratio"),
    Field.parse("published", "boolean", "change.published"),
    Field.parse("previous_at", "timestamp", "change.previousAt"),
    Field.parse("tags", "string", "item.tags"),
)
CONTENT_CHANGES = EventMapping(
    "content_changes", (Input("content_change", _CONTENT_CHANGE_FIELDS),)
)

_PERMISSION_CHANGE_FIELDS = (
    *_identity_fields(["eventTime", "siteLuid", "actorUserLuid"]),
    Field.parse("item_luid", "string", "item.luid"),
    Field.parse("grantee_type", "string", "grant.grantee.type"),
    Field.parse("grantee_luid", "string", "grant.grantee.luid"),
    Field.parse("capability", "string", "grant.capability"),
    Field.parse("allowed", "boolean", "grant.allowed"),
)
PERMISSION_CHANGES = EventMapping(
    "permission_changes", (Input("permission_change", _PERMISSION_CHANGE_FIELDS),)
)

_JOB_SUMMARY_FIELDS = _identity_fields(
    "eventTime eventType jobLuid eventState objName duration notes".split()
)
JOB_EVENTS_CSV = EventMapping(
    "job_events",
    tuple(Input(job_type, _JOB_SUMMARY_FIELDS) for job_type in JOB_TYPES),
    partition_by=("eventType",),
    format="csv",
)

LATEST_HOUR = EventMapping(
    "latest_hour",
    (Input(fields=_identity_fields(["eventType", "eventTime", "siteLuid"])),),
    select="latest",
    snapshot_time_field="snapshotTimestamp",
)

ACTIVITY_KEYS = EventMapping(
    "activity_keys",
    (
        Input(
            None,
            _identity_fields(["eventType", "eventTime", "siteLuid", "actorUserLuid"]),
            TEXT_FILES,
        ),
    ),
)

_EVENT_SUMMARY_FIELDS = _identity_fields(
    "eventType eventTime eventProcessedTime siteLuid actorUserLuid eventOutcome".split()
)
EVENT_SUMMARY = EventMapping("event_summary", (Input(fields=_EVENT_SUMMARY_FIELDS),))

ACTIVITY_LOG_AUTO = EventMapping(
    "activity_log_auto", (Input(files=TEXT_FILES),), discover="all"
)

# Incremental loads declare their time fields so that one malformed value cannot make the watermark column a string.
ACTIVITY_LOG = EventMapping(
    "activity_log",
    (Input(files=TEXT_FILES),),
    discover="all",
    time_fields=("eventTime", "eventProcessedTime"),
    incremental=True,
)

BUILTIN_MAPPINGS = {
    mapping.name: mapping
    for mapping in (
        ACTIVITY_KEYS,
        ACTIVITY_LOG,
        ACTIVITY_LOG_AUTO,
        AUDIT_EVENTS,
        BACKGROUND_JOBS,
        CONTENT_CHANGES,
        EVENT_SUMMARY,
        JOB_EVENTS_CSV,
        LATEST_HOUR,
        LOGIN_ANALYTICS,
        PERMISSION_CHANGES,
        UNIFIED_EVENTS,
        VIEW_REQUESTS,
        ListMapping(),
        SnapshotMapping(),
    )
}
