"""End-to-end pipeline tests using the example configs and a synthetic directory tree of raw files."""

import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
import yaml

from lakepipe import cli, queries
from lakepipe.errors import SettingsError
from lakepipe.plans.config import RunDocument
from lakepipe.plans.load import Target
from lakepipe.plans.monitoring import record_run
from lakepipe.plans.run import PHASES, Run
from lakepipe.plans.settings import RunSettings, Storage
from lakepipe.sinks.table import Table
from lakepipe.sources.folders import FileTree
from lakepipe.sources.landing import Landing
from tests import samples
from tests.helpers import assert_rows, parquet_bytes, rows, time, write_tree

EXAMPLES = Path(__file__).parents[1] / "examples"
NOW = datetime.now(UTC)
HOUR_PARTITION = f"{NOW:y=%Y/m=%m/d=%d/h=%H}"


def make_login_line(user_id, second):
    return (
        json.dumps(
            {
                "timestamp": f"{NOW:%Y-%m-%dT%H}:00:{second:02}Z",
                "userId": user_id,
                "mfaUsed": "yes",
            }
        )
        + "\n"
    )


@pytest.fixture
def project(tmp_path):
    folder = shutil.copytree(EXAMPLES, tmp_path / "project")
    sites = [
        {"siteUUID": "a", "contentUrl": "central"},
        {"siteUUID": "b", "contentUrl": "old", "status": "suspended"},
    ]
    users = [{"userId": "ann", "siteRoles": [{"siteId": "a"}, {"siteId": "b"}]}]
    files = {
        f"siteLuid=a/{HOUR_PARTITION}/eventType=Login/1.txt": make_login_line("ann", 1),
        f"siteLuid=a/{HOUR_PARTITION}/eventType=View/1.txt": "{}",
        f"siteLuid=b/{HOUR_PARTITION}/eventType=Login/1.txt": make_login_line("bob", 2),
        f"siteLuid=a/{HOUR_PARTITION}/entityType=users/1.parquet": parquet_bytes(
            id=[1, 2, 3]
        ),
        "reference/tenant_sites/pulled=2026-10-01T00-00-00Z/page-0000.json": json.dumps(
            {"sites": sites}
        ),
        "reference/tenant_users/pulled=2026-10-01T00-00-00Z/page-0000.json": json.dumps(
            {"users": users}
        ),
    }
    write_tree(folder / "incoming", files)
    write_tree(folder / "drop/charges", {"1.csv": "amount,entryId\n2.5,1\n"})
    return folder


def document(folder, **sections):
    (folder / "test.yml").write_text(
        yaml.safe_dump({"storage": {"path": "storage"}} | sections)
    )
    return str(folder / "test.yml")


def make_logins_config(folder, **overrides):
    defaults = {
        "source": {"path": "incoming"},
        "extraction": {"logs": {"data": "event_logs"}},
        "transform": {"audit": {"mapping": "audit_events"}},
        "load": {
            "main": {
                "tables": [{"table": "audit", "transformer_mappings": "audit_events"}]
            }
        },
    }
    return document(folder, **defaults | overrides)


def test_example_pipeline_runs_and_reruns_incrementally(spark, project, capsys):
    command = ["run", str(project / "run.yml")]
    assert cli.main(command, spark) == cli.EXIT_SUCCESS
    assert not list((project / "storage").rglob("eventType=View"))
    # The second line is intentionally malformed.
    write_tree(
        project / "incoming",
        {
            f"siteLuid=a/{HOUR_PARTITION}/eventType=Login/2.txt": make_login_line(
                "cy", 3
            )
            + "{"
        },
    )
    assert cli.main(command, spark) == cli.EXIT_DEGRADED

    published = Target(spark, str(project / "published/Operations"))
    assert {table.name: table.row_count for table in published.summaries()} == {
        "Extract.access_events": 2,
        "Extract.jobs": 0,
        "finance.charges": 1,
        "reference.members": 2,
        "reference.sites": 2,
        "snapshots.users": 3,
    }
    events_df = published.table("Extract.access_events").read()
    assert_rows(
        events_df.drop("happened_at"), [("Login", "ann", True), ("Login", "cy", True)]
    )
    history_df = Table(spark, str(project / "storage/state/reports")).read()
    assert_rows(
        history_df.filter("job = 'extract site_logs' AND metric = 'copied'").select(
            "value"
        ),
        [(1,), (1,)],
    )
    cli.main(["tables", published.root.uri], spark)
    assert "snapshots.users: 3 rows" in capsys.readouterr().out
    cli.main(["tables", published.root.uri, "--unreferenced"], spark)
    # Unreferenced: each replaced table's first write, plus the empty table's second write, as it needs no data folder.
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "jobs",
        "jobs",
        "charges",
    ]


def test_each_phase_can_run_separately(spark, project):
    config_path = make_logins_config(project)
    for phase, folder in (
        ("extract", "extract"),
        ("transform", "transform"),
        ("load", "target"),
    ):
        assert not (project / "storage" / folder).exists()
        assert (
            cli.main(["run", config_path, "--phase", phase], spark) == cli.EXIT_SUCCESS
        )
    assert (
        Target(spark, str(project / "storage/target/main"))
        .table("Extract.audit")
        .row_count()
        == 3
    )
    write_tree(
        project / "storage/extract",
        {"eventType=Login/by hand.txt": make_login_line("di", 4)},
    )
    cli.main(["run", config_path, "--phase", "transform", "--relist"], spark)
    assert (
        Table(spark, str(project / "storage/transform/events/audit_events")).row_count()
        == 4
    )


def test_failed_job_stops_run_before_next_phase(spark, project):
    write_tree(
        project / "incoming",
        {f"siteLuid=a/{HOUR_PARTITION}/eventType=Login/2.txt": "broken on purpose"},
    )
    assert (
        cli.main(["run", make_logins_config(project, strict=True)], spark)
        == cli.EXIT_FAILED
    )
    assert not (project / "storage/target").exists()


def test_extract_rejects_mixed_partition_layouts(spark, project, caplog):
    write_tree(
        project / "storage/extract", {f"eventType=Login/{HOUR_PARTITION}/1.txt": "{}"}
    )
    assert cli.main(["run", make_logins_config(project)], spark) == cli.EXIT_FAILED
    assert "the layout is to be date_first" in caplog.text


def test_explain_lists_jobs_without_writing(spark, tmp_path, capsys):
    assert (
        cli.main(["run", document(tmp_path), "--explain", "--now", "2026-10-07"], spark)
        == cli.EXIT_SUCCESS
    )
    output = capsys.readouterr().out
    assert (
        "from 2026-10-05T00:00:00Z to 2026-10-07T00:00:00Z" in output
        and "Extract.ActivityLog by append" in output
    )
    assert not (tmp_path / "storage").exists()


def test_extract_windows_support_fixed_range_and_lookback(spark, tmp_path):
    jobs = {
        "backfill": {
            "data": "event_logs",
            "start_time": "2026-01-01",
            "end_time": "2026-02-01",
            "sites": ["central"],
        },
        "daily": {
            "data": "snapshots",
            "cadence": "daily",
            "lookback_intervals": 3,
            "entity_types": "users",
        },
    }
    backfill, daily = (
        RunDocument(spark, document(tmp_path, extraction=jobs), "2026-10-07")
        .settings()
        .extracts
    )
    assert (backfill.window.start, backfill.window.end) == (
        time("2026-01-01"),
        time("2026-02-01"),
    )
    assert (backfill.sites, daily.types, daily.window.start) == (
        ("central",),
        ("users",),
        time("2026-10-04"),
    )


def make_load_config(**table_overrides):
    return {
        "load": {
            "main": {
                "tables": [{"table": "t", "source_file_path": "drop"} | table_overrides]
            }
        }
    }


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({"storage": {}}, "storage needs the key 'path'"),
        ({"extraction": {"x": {"data": "metrics"}}}, "data of extraction x"),
        ({"extraction": ["logs"]}, "a name and settings"),
        (
            {"extraction": {"x": {"data": "event_logs", "start_time": "9999-01-01"}}},
            "ends before it starts",
        ),
        (
            {"extraction": {"x": {"data": "event_logs", "start_time": "soon"}}},
            "is no time",
        ),
        ({"transform": {"x": {"mapping": "nowhere.yml"}}}, "there is no document"),
        (make_load_config(write_mod="append"), "a key of table t is 'write_mod'"),
        (make_load_config(write_mode="append"), "needs an increment_field"),
        (make_load_config(snapshot_source_dir="x"), "exactly one of"),
        (
            {
                "load": {
                    "main": make_load_config()["load"]["main"] | {"destination": "x"}
                }
            },
            "the destination of main",
        ),
    ],
)
def test_settings_are_validated_before_execution(spark, tmp_path, sections, complaint):
    with pytest.raises(SettingsError, match=complaint):
        RunDocument(spark, document(tmp_path, **sections)).settings()


def test_full_run_is_idempotent(spark, odd_tables, tmp_path):
    first_run_rows = rows(queries.full_run(spark, odd_tables, out=str(tmp_path)))
    assert_rows(queries.full_run(spark, odd_tables, out=str(tmp_path)), first_run_rows)
    assert not list(tmp_path.glob("target/*/*/*/_versions/*2.json"))
    assert (
        Table(spark, str(tmp_path / "transform/events/activity_log")).version().number
        == 1
    )


def test_rerun_retries_failed_files_regardless_of_name_or_age(spark, tmp_path):
    names = ["new.txt", "_log.txt", ".hidden/log.txt", "log-2026-10-06T10:00:00Z.txt"]
    files = [
        {"path": f"eventType=Login/{name}", "delivered_at": time("2026-10-06")}
        for name in names
    ]
    lines = [
        file | {"line_no": 1, "line": f'{{"eventTime": "2026-10-0{6 - age}"}}'}
        for age, file in enumerate(files)
    ]
    listing = [file | {"dataset": "activitylog"} for file in files]
    storage = tmp_path / "storage"

    def write_source(count):
        (tmp_path / str(count)).mkdir()
        return samples.write_tables(
            tmp_path / str(count),
            {"source_listing": listing, "activity_lines": lines[:count]},
        )

    assert_rows(
        queries.full_run(spark, write_source(1), out=storage),
        [("Extract.ActivityLog", 1, time("2026-10-06"))],
    )
    # This run stops before the load phase.
    Run(
        spark,
        RunSettings.bundle(Storage(storage), "2026-10-07"),
        Landing(spark, write_source(2)),
    ).run(PHASES[:2])
    queries.full_run(spark, write_source(4), out=storage)
    table = Table(spark, str(storage / "target/bundle/Extract/ActivityLog"))
    assert_rows(
        table.read(), [("Login", time(f"2026-10-0{day}")) for day in (3, 4, 5, 6)]
    )
    assert [segment.rows for segment in table.version().segments] == [1, 3]


def test_rerun_skips_extract_folder_listing_and_both_runs_are_recorded(
    spark, odd_tables, tmp_path, monkeypatch
):
    storage = Storage(tmp_path)
    for run_number in (1, 2):
        run = Run(
            spark, RunSettings.bundle(storage, "2026-10-07"), Landing(spark, odd_tables)
        ).run()
        assert record_run(run) == run_number
        monkeypatch.delattr(FileTree, "files", raising=False)
    first, second = (
        Table(spark, storage.jobs)
        .read()
        .filter("job = 'logs'")
        .orderBy("run")
        .collect()
    )
    assert (first.files_present, second.files_present, second.files_copied) == (
        0,
        first.files_copied,
        0,
    )
    failed_df = (
        Table(spark, storage.problem_files)
        .read()
        .filter("run = 2 AND job = 'extract logs'")
    )
    assert (
        second.status == "degraded"
        and failed_df.select("path").distinct().count() == second.files_failed
    )


def test_cli_runs_individual_jobs(spark, odd_tables, tmp_path, capsys):
    command = ["job", "listing_chunks", odd_tables, "--save", str(tmp_path), "--set"]
    assert (
        cli.main([*command, "start=2026-10-05", "--set", "hours=12"], spark)
        == cli.EXIT_SUCCESS
    )
    assert Table(spark, str(tmp_path)).row_count() == 4
    assert cli.main([*command, "minutes=5"], spark) == cli.EXIT_BAD_SETTINGS
    cli.main(["jobs"])
    assert "listing_chunks(start, end, hours)" in capsys.readouterr().out


def test_cli_reports_errors(spark, odd_tables, tmp_path, caplog):
    gap_check_command = [
        "job",
        "delivery_gaps",
        odd_tables,
        "--set",
        "types=flows",
        "--set",
        "action=error",
    ]
    assert cli.main(gap_check_command, spark) == cli.EXIT_FAILED
    assert cli.main(["job", "user_sessions", str(tmp_path)], spark) == cli.EXIT_FAILED
    assert (
        cli.main(["tables", str(tmp_path / "nowhere")], spark) == cli.EXIT_BAD_SETTINGS
    )
    for error_message in (
        "no site delivered flows",
        "activity_lines.parquet",
        "there is no target",
    ):
        assert error_message in caplog.text
