"""Test skew-handling operators against brute-force results and check the physical plans of large jobs."""

import random
import re
from collections import Counter
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakepipe import queries
from lakepipe.errors import SettingsError, TooManyValuesError
from lakepipe.frames import (
    BROADCAST_LIMIT_SETTING,
    collect_at_most,
    create_local_frame,
    materialize_lookup,
    materialize,
)
from lakepipe.mappings import builtin
from lakepipe.operators.hierarchy import resolve_hierarchy, subtree_totals
from lakepipe.operators.increments import is_above_watermark
from lakepipe.operators.joins import salted_many_to_many_join
from lakepipe.operators.mapping import map_events
from lakepipe.operators.running import running_total
from lakepipe.session import remove_work_folders, new_work_folder
from lakepipe.sources.landing import Landing
from lakepipe.sources.records import read_records
from tests.helpers import assert_rows, get_physical_plan, read_tree, rows, write_tree


def test_running_total_handles_skewed_key_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    totals = Counter()
    expected = []
    for position in range(2_000):
        key = rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"])
        amount = rng.randint(-5, 5)
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = create_local_frame(
        spark, [row[:3] for row in expected], "key string, place int, amount int"
    )
    assert_rows(
        running_total(df, ["key"], ["place"], F.col("amount"), "total"), expected
    )


def test_salted_join_distributes_skewed_key_and_returns_all_pairs(spark):
    left = [("hot", n) for n in range(60)] + [("a", 1), ("b", 1)]
    right = [("hot", n) for n in range(50)] + [("a", 2)]
    dfs = create_local_frame(spark, left, "key string, x int"), create_local_frame(
        spark, right, "key string, y int"
    )
    joined = rows(
        salted_many_to_many_join(*dfs, ["key"], cell_side=10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    expected = [
        (left_key, x, y)
        for (left_key, x), (right_key, y) in product(left, right)
        if left_key == right_key
    ]
    assert sorted(row[:3] for row in joined) == sorted(expected)
    assert max(Counter(row[3] for row in joined).values()) < len(expected) / 3


def test_hierarchy_operators_handle_deep_chains_long_cycles_and_wide_trees(spark):
    rng = random.Random(2)
    ids = rng.sample(range(1_000), 400)
    chain = ids[:90]
    cycle = ids[90:160]
    rest = ids[160:]
    parents = dict(zip(chain, [None, *chain])) | dict(zip(cycle, [cycle[-1], *cycle]))
    parents |= {
        node: rng.choice([chain[0], rng.choice(ids), rng.choice(rest), -1, node])
        for node in rest
    }
    expected, subtree_sizes = [], Counter()
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        subtree_sizes.update(path)
        status = {None: "rooted", -1: "orphan"}.get(parents[path[-1]], "loop")
        expected.append(
            (
                node,
                status,
                "/".join(map(str, reversed(path))) if status == "rooted" else None,
            )
        )

    schema = "site string, id bigint, parent bigint, n bigint"
    nodes_df = create_local_frame(
        spark, [("s", *edge, 1) for edge in parents.items()], schema
    )
    for usual_depth in (10, 1_000):
        hierarchy_df = resolve_hierarchy(
            nodes_df, F.col("id").cast("string"), usual_depth=usual_depth
        )
        assert_rows(hierarchy_df.select("id", "status", "route"), expected)
    assert_rows(
        subtree_totals(nodes_df, ["n"]).select("id", "n"), subtree_sizes.items()
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, session_settings):
    session_settings(
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plans = [
        get_physical_plan(
            spark.range(5).join(materialize_lookup(spark.range(size), "side"), "id")
        )
        for size in (10, 100)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyValuesError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_preserves_files_from_other_processes(spark):
    external_files = {"lakepipe-of-another-process/file": b"x"}
    checkpoint_dir = write_tree(spark.conf.get("spark.checkpoint.dir"), external_files)
    materialize(spark.range(3), "numbers")
    remove_work_folders(spark)
    assert read_tree(checkpoint_dir) == external_files


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_mapping_multiple_event_types_scans_and_parses_once(
    spark, session_settings, odd_tables
):
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(
        map_events(Landing(spark, odd_tables).lines, builtin.AUDIT_EVENTS)
    )
    assert (
        plan.count("ReadSchema: struct<path:string,line:string>")
        == plan.count("from_json(")
        == 1
    )
    assert "StringContains(path,Type=Download)" in plan


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, odd_tables):
    records = read_records(Landing(spark, odd_tables).lines, eventTime="timestamp")
    assert "GreaterThan(delivered_at," in get_physical_plan(
        records.filter(is_above_watermark(records, "delivered_at", "2026-10-01"))
    )


@pytest.mark.parametrize(
    "name",
    """
    activity_rollup delivery_lag field_cardinality_approx field_type_profile job_health_daily job_items
    nested_field_mapping new_rows_since_mark request_latency_approx user_sessions
    """.split(),
)
def test_reports_parse_once_and_do_not_shuffle_raw_lines(spark, odd_tables, name):
    plan = get_physical_plan(getattr(queries, name)(spark, odd_tables))
    assert plan.count("from_json(") == 1
    assert not re.search(r"Exchange\nInput \[\d+\]: .*\bline#", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
