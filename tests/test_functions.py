"""Tests for parsing timestamps, values and paths."""

import json

import pytest
from pyspark.sql import functions as F

from lakepipe.functions import paths, text, times
from lakepipe.functions.values import column_type, get_nested_field, read_value
from tests.helpers import evaluate, time


def assert_evaluates_to(spark, expression, cases, input_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, input_type))) == cases


def test_parse_time(spark):
    valid = {
        "2026-10-01": time("2026-10-01"),
        " 2026-10-01 02:03\t": time("2026-10-01T02:03"),
        "2026-10-01T02:03+05:30": time("2026-09-30T20:33"),
        "2026-10-01T02:03:04.999999999-05:00": time("2026-10-01T07:03:04.999999"),
        "0001-01-02T00:00:00Z": time("0001-01-02"),
    }
    invalid = "2026 2026-1-2 2026-02-30 2026-10-01T02 2026-10-01T24:00 0000-01-01 2026-10-01T02:03:04+0530 now"
    assert_evaluates_to(
        spark, times.parse_time, valid | dict.fromkeys([*invalid.split(), "", None])
    )


def test_from_epoch_treats_values_up_to_a_trillion_as_seconds(spark):
    cases = {
        1790985600.5: time("2026-10-03T00:00:00.5"),
        1791158400000.0: time("2026-10-05"),
        1e30: None,
    }
    assert_evaluates_to(spark, times.from_epoch, cases, "double")


def test_utc_or_none_is_as_strict_as_column_parsing():
    assert times.utc_or_none("2026-10-01T02:00:00+02:00") == time("2026-10-01")
    assert not any(map(times.utc_or_none, ["20261001", "2026-02-30", "", None, 5]))


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {"-3.75": -3, "true": 1, '" +7 "': 7, "1e3": 1000},
            ['"3.5"', '"1_0"', '"٣"', str(2**63), "[1]"],
        ),
        (
            "double",
            {"2": 2.0, "false": 0.0, '" -1.5e2"': -150.0, '".5"': 0.5},
            ['"NaN"', '"1d"', '"0x1"', '""', "{}"],
        ),
        (
            "boolean",
            {'"YES"': True, '"0"': False, "0.5": True, "0.0": False},
            ['"y"', '" true"', '"2"', "null"],
        ),
        (
            "string",
            {"true": "true", "12": "12", '" a "': " a ", '{"a": [1]}': '{"a":[1]}'},
            ["null"],
        ),
        (
            "timestamp",
            {'"2026-10-01"': time("2026-10-01")},
            ["1790985600", "true", '["2026-10-01"]'],
        ),
    ],
)
def test_read_value_coerces_json_values(spark, kind, readable, unreadable):
    assert_evaluates_to(
        spark,
        lambda value: read_value(F.parse_json(value), kind),
        readable | dict.fromkeys(unreadable),
    )


def test_get_nested_field_only_traverses_objects(spark):
    inner = {"it's": 1}
    cases = {json.dumps({"a": inner}): "1"} | {
        json.dumps({"a": a}): None for a in ([inner], json.dumps(inner), None)
    }
    assert_evaluates_to(
        spark,
        lambda value: get_nested_field(F.parse_json(value), ["a", "it's"]).cast(
            "string"
        ),
        cases,
    )


def test_type_names_map_to_spark_types():
    cases = {
        "INT64": "bigint",
        "Boolean": "boolean",
        "datetime64": "timestamp",
        "decimal": "string",
        None: "string",
    }
    assert {name: column_type(name) for name in cases} == cases


def test_captions(spark):
    cases = {
        "requestID": "Request ID",
        "_site--id": "Site Id",
        "acceptURLPath2x": "Accept URL Path2x",
        "": "",
    }
    assert_evaluates_to(spark, text.caption, cases)


def test_partition_value_uses_first_exact_key_match(spark):
    cases = {
        "pod=1/d=2/d=3": "2",
        "pod=1": None,
        "d=/d=3": None,
        "a\\d=4\\b": "4",
        "d=a=b": "a=b",
        None: None,
    }
    assert_evaluates_to(spark, lambda path: paths.partition_value(path, "d"), cases)


def test_date_tuples(spark):
    cases = {"y=2026/m=9/d=07/f": [2026, 9, 7, 0], "h=1/y=2": [2, 0, 0, 1]}
    assert_evaluates_to(
        spark,
        paths.date_tuple,
        cases
        | dict.fromkeys(["y=2026/m=x", "y=-1", "y=1234567890", "f"], [0, 0, 0, 0]),
    )


def test_folder_hours(spark):
    invalid_paths = [
        "y=2026/m=2/d=30",
        "y=2026/m=1/d=1/h=24",
        "y=999999999/m=1/d=1",
        "m=1/d=1",
    ]
    assert_evaluates_to(
        spark,
        paths.folder_hour,
        {"y=2026/m=9/d=7": time("2026-09-07")} | dict.fromkeys(invalid_paths),
    )


def test_conversion_to_type_first_layout(spark):
    cases = {"s\\y=1/m=2/d=3/h=4/eventType=A/r/f/": "s/eventType=A/y=1/m=2/d=3/h=4/r/f"}
    unmatched_paths = [
        "eventType=A/y=1/m=2/d=3/h=4/f",
        "y=0/y=1/m=2/d=3/h=4/eventType=A/f",
        "y=1/m=2/d=3/eventType=A/f",
    ]
    assert_evaluates_to(spark, paths.type_first, cases | dict.fromkeys(unmatched_paths))


def test_is_safe_rejects_absolute_paths_and_traversal(spark):
    assert_evaluates_to(
        spark,
        paths.is_safe,
        {
            "a/..b/c..": True,
            "": True,
            "/a": False,
            "\\a": False,
            "a\\..": False,
            "..": False,
        },
    )


def test_pull_time_round_trip(spark):
    cases = {"2026-10-06T06-30-00Z": "2026-10-06T06-30-00Z", "soon": None}
    assert_evaluates_to(
        spark,
        lambda pull_time: paths.format_pull_time(paths.parse_pull_time(pull_time)),
        cases,
    )


@pytest.mark.parametrize(
    ("pattern", "recursive", "matching"),
    [
        ("*", False, ["f", "b/f", "a=1/b/f", "a=1/b/c/f", "a=1/bb/f"]),
        ("b", True, ["b/f", "a=1/b/f", "a=1/b/c/f"]),
        ("**/b", False, ["b/f", "a=1/b/f"]),
        ("a=*/b*", False, ["a=1/b/f", "a=1/bb/f"]),
        ("b/c", True, []),
        ("f", True, []),
    ],
)
def test_folder_glob_patterns(spark, pattern, recursive, matching):
    files = ["f", "b/f", "a=1/b/f", "a=1/b/c/f", "a=1/bb/f"]
    assert_evaluates_to(
        spark,
        lambda path: paths.in_folder(path, pattern, recursive),
        {file: file in matching for file in files},
    )


def test_file_name_glob_patterns(spark):
    cases = {
        "x/a1b.txt": True,
        "x/b1b.txt": False,
        "x/a1b-txt": False,
        "a1b.txt/x": False,
        "aab.txt": False,
    }
    assert_evaluates_to(
        spark, lambda path: paths.matches_file_name(path, "[!b][0-9]?.t*"), cases
    )
