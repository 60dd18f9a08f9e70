"""Compare each built-in job with an independent reference implementation on edge-case and sample data."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest

from lakepipe import queries
from lakepipe.queries import sql
from tests import expected, plain
from tests.helpers import assert_rows

STATEMENTS = sql.load_statements()
ESTIMATES = {
    "active_users_approx",
    "field_cardinality_approx",
    "request_latency_approx",
}
MODELS = {"job_failure_model", "job_runtime_model", "queued_job_scores"}
# Output file counts depend on the number of write tasks.
FILE_COUNTS = ("data_files", "small_files")
SPARK_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


@cache
def database(folder):
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.execute(sql.load_setup_sql())


def assert_right(spark, name, folder):
    actual_df = getattr(queries, name)(spark, folder)
    if name in STATEMENTS:
        reference = database(folder).cursor().sql(STATEMENTS[name])
        types = (str(dtype).lower() for dtype in reference.types)
        assert actual_df.dtypes == [
            (column, SPARK_TYPES.get(dtype, dtype))
            for column, dtype in zip(reference.columns, types)
        ]
        assert_rows(actual_df, reference.fetchall())
    else:
        assert_rows(
            actual_df.drop(*FILE_COUNTS), expected.RESULTS[name](plain.tenant(folder))
        )


def test_all_jobs_are_covered():
    assert sorted([*STATEMENTS, *expected.RESULTS, *ESTIMATES, *MODELS]) == sorted(
        queries.__all__
    )


@pytest.fixture(scope="class")
def comparisons(request, spark, tables_named):
    """Submit all selected comparisons to a thread pool, since a single small job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_right, spark, case["name"], tables_named(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("tables", ["odd", "sf0.01"])
    @pytest.mark.parametrize("name", [*STATEMENTS, *expected.RESULTS])
    def test_result(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    """
    activity_log_auto_table activity_rollup events_csv_export export_overwrite full_run job_lifecycle layout_conflicts
    listing_chunks load_bundle load_folder_replace load_strict_append login_analytics_table new_rows_since_mark
    project_storage_rollup snapshot_union_all stream_job_status table_compaction transform_incremental
    """.split(),
)
def test_result_with_empty_input(spark, empty_tables, name):
    assert_right(spark, name, empty_tables)


@pytest.mark.parametrize(
    "name",
    [
        "activity_enriched",
        "activity_role_as_of",
        "extract_site_logs",
        "workbook_history",
    ],
)
def test_result_with_broadcast_joins_disabled(
    spark, session_settings, odd_tables, name
):
    session_settings(
        {
            "spark.lakepipe.broadcastLimitBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_right(spark, name, odd_tables)
