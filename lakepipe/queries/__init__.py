"""Built-in jobs. Each takes a SparkSession and the landing zone directory, and returns a DataFrame.

Other options are keyword arguments with defaults. Jobs that write output accept an ``out`` path,
which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from lakepipe.queries.events import (
    activity_log_auto_table,
    audit_events_table,
    background_jobs_table,
    declared_mappings_run,
    events_csv_export,
    field_cardinality_approx,
    field_type_profile,
    first_record_schema,
    latest_hour_events,
    log_field_arrivals,
    log_line_audit,
    login_analytics_table,
    nested_field_mapping,
    permission_changes_table,
    table_compaction,
    transform_incremental,
    unified_events_partitioned,
    view_requests_table,
)
from lakepipe.queries.exports import (
    export_delta_only,
    export_overwrite,
    export_verification,
    field_catalog,
    publish_data_source,
)
from lakepipe.queries.extracts import (
    extract_preview,
    extract_site_logs,
    extract_snapshots,
    extract_tenant_logs,
    relayout_type_first,
    resolve_sites,
)
from lakepipe.queries.inventory import (
    delivery_gaps,
    event_type_coverage,
    files_by_pattern,
    layout_conflicts,
    list_source_types,
    listing_chunks,
    path_attributes,
    presence_any_layout,
    snapshot_fallback_order,
    storage_reconciliation,
    stored_file_audit,
    top_types_per_site,
)
from lakepipe.queries.lists import (
    reference_manifest_merge,
    reference_pull_audit,
    tenant_sites_table,
    tenant_users_table,
)
from lakepipe.queries.loads import (
    bulk_load,
    delivery_lag,
    late_row_loss,
    load_append,
    load_append_by_delivery,
    load_append_rebuild,
    load_bundle,
    load_folder_append,
    load_folder_replace,
    load_replace,
    load_snapshot,
    load_strict_append,
    load_strict_replace,
    load_strict_snapshot,
    new_rows_since_mark,
    normalize_for_target,
    retention_window,
)
from lakepipe.queries.reports import (
    active_users_approx,
    activity_enriched,
    activity_role_as_of,
    activity_rollup,
    effective_permissions,
    failed_login_bursts,
    inactive_members,
    job_concurrency_peaks,
    job_failure_model,
    job_health_daily,
    job_items,
    job_lifecycle,
    job_ownership,
    job_runtime_model,
    membership_reconciliation,
    project_storage_rollup,
    project_tree,
    queued_job_scores,
    request_latency_approx,
    site_capacity_usage,
    snapshot_broken_links,
    stale_workbooks,
    task_failure_streaks,
    user_sessions,
    view_performance,
)
from lakepipe.queries.runs import full_run, load_with_upstream
from lakepipe.queries.snapshots import (
    datasources_table,
    parquet_integrity_check,
    snapshot_changes,
    snapshot_schema_drift,
    snapshot_split_tables,
    snapshot_union_all,
    snapshot_union_latest,
    users_snapshot_table,
    workbook_history,
)
from lakepipe.queries.streams import (
    stream_append_high_water,
    stream_event_ingest,
    stream_hourly_activity,
    stream_job_status,
    stream_snapshot_refresh,
)

__all__ = [
    "active_users_approx",
    "activity_enriched",
    "activity_log_auto_table",
    "activity_role_as_of",
    "activity_rollup",
    "audit_events_table",
    "background_jobs_table",
    "bulk_load",
    "datasources_table",
    "declared_mappings_run",
    "delivery_gaps",
    "delivery_lag",
    "effective_permissions",
    "event_type_coverage",
    "events_csv_export",
    "export_delta_only",
    "export_overwrite",
    "export_verification",
    "extract_preview",
    "extract_site_logs",
    "extract_snapshots",
    "extract_tenant_logs",
    "failed_login_bursts",
    "field_cardinality_approx",
    "field_catalog",
    "field_type_profile",
    "files_by_pattern",
    "first_record_schema",
    "full_run",
    "inactive_members",
    "job_concurrency_peaks",
    "job_failure_model",
    "job_health_daily",
    "job_items",
    "job_lifecycle",
    "job_ownership",
    "job_runtime_model",
    "late_row_loss",
    "latest_hour_events",
    "layout_conflicts",
    "list_source_types",
    "listing_chunks",
    "load_append",
    "load_append_by_delivery",
    "load_append_rebuild",
    "load_bundle",
    "load_folder_append",
    "load_folder_replace",
    "load_replace",
    "load_snapshot",
    "load_strict_append",
    "load_strict_replace",
    "load_strict_snapshot",
    "load_with_upstream",
    "log_field_arrivals",
    "log_line_audit",
    "login_analytics_table",
    "membership_reconciliation",
    "nested_field_mapping",
    "new_rows_since_mark",
    "normalize_for_target",
    "parquet_integrity_check",
    "path_attributes",
    "permission_changes_table",
    "presence_any_layout",
    "project_storage_rollup",
    "project_tree",
    "publish_data_source",
    "queued_job_scores",
    "reference_manifest_merge",
    "reference_pull_audit",
    "relayout_type_first",
    "request_latency_approx",
    "resolve_sites",
    "retention_window",
    "site_capacity_usage",
    "snapshot_broken_links",
    "snapshot_changes",
    "snapshot_fallback_order",
    "snapshot_schema_drift",
    "snapshot_split_tables",
    "snapshot_union_all",
    "snapshot_union_latest",
    "stale_workbooks",
    "storage_reconciliation",
    "stored_file_audit",
    "stream_append_high_water",
    "stream_event_ingest",
    "stream_hourly_activity",
    "stream_job_status",
    "stream_snapshot_refresh",
    "table_compaction",
    "task_failure_streaks",
    "tenant_sites_table",
    "tenant_users_table",
    "top_types_per_site",
    "transform_incremental",
    "unified_events_partitioned",
    "user_sessions",
    "users_snapshot_table",
    "view_performance",
    "view_requests_table",
    "workbook_history",
]
