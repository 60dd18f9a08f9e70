"""Fuzz tests comparing Spark with the Python reference implementation on synthetic lines, values and paths."""

import json
import random

from pyspark.sql import functions as F

from lakepipe.frames import create_local_frame
from lakepipe.functions import paths
from lakepipe.operators.discovery import explode_fields
from lakepipe.sinks.csv import read_csv, write_csv
from lakepipe.sources.records import ALL_AS_JSON, ALL_AS_TEXT, read_records
from tests import plain
from tests.helpers import assert_rows


def damaged(seeds, tokens, count=20_000):
    """Return the seeds and their distinct mutations, each with up to three insertions, deletions or replacements."""
    rng, texts = random.Random(1), set(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice([*tokens, ""])
                + text[start + rng.choice([0, 0, 1, 1, 2, 99]) :]
            )
        texts.add(text)
    return sorted(texts)


def make_text_df(spark, column_name, texts):
    return create_local_frame(
        spark, [(text,) for text in texts], f"{column_name} string"
    ).repartition(4)


def test_json_line_parsing_matches_reference(spark):
    seeds = [
        '{"a":"x\\n","n":-12,"skipped":{"k":[1.5e3,true,"\\u00e9"]}}',
        '{"n":"7","a":null,"n":8} ',
        "{}",
    ]
    lines = damaged(
        seeds,
        [*"{}[]\",:\\ \t\r\f\x00\xa0\ufeff01-+.e/'", "null", "NaN", "//", '"a":', "{}"],
    )
    records = {
        line: record
        for line in lines
        if (record := plain.parse_object(line)) is not None
    }
    lines_df = make_text_df(spark, "line", lines)
    assert_rows(
        read_records(lines_df, n="bigint"),
        [(line, plain.as_integer(r.get("n"))) for line, r in records.items()],
    )
    for shape in (ALL_AS_TEXT, ALL_AS_JSON):
        keys_df = explode_fields(
            lines_df, F.col("line").alias("text"), shape=shape
        ).drop("value")
        assert_rows(
            keys_df, [(line, key) for line, record in records.items() for key in record]
        )


def test_type_coercion_matches_reference(spark):
    timestamps = [
        "2024-02-29T23:59:59.123456789+05:30",
        "2026-10-01 00:10Z",
        "2026-10-01",
    ]
    texts = damaged(
        [*timestamps, "-9223372036854775808", "12.5e-1", "True", "no"],
        "0123456789 \t\n\x0b+-.:TZe_٣",
    )
    numbers = damaged(
        ["-9223372036854775808", "9223372036854775807", "12.5e1", "0.0"],
        "0123456789-.e",
        3_000,
    )
    lines = [json.dumps(dict.fromkeys("tidb", text)) for text in texts]
    lines += [
        "{" + ",".join(f'"{key}":{number}' for key in "tidb") + "}"
        for number in numbers
    ]
    parsers = plain.as_time, plain.as_integer, plain.as_double, plain.as_boolean
    expected = [
        (line, *(parse(r["t"]) for parse in parsers))
        for line in lines
        if (r := plain.parse_object(line))
    ]
    actual_df = read_records(
        make_text_df(spark, "line", lines),
        t="timestamp",
        i="bigint",
        d="double",
        b="boolean",
    )
    assert_rows(actual_df, expected)


def test_path_functions_match_reference(spark):
    seeds = [
        "pod=p/siteLuid=s/y=2024/m=2/d=29/h=23/eventType=A/f.txt",
        "y=1/m=01/d=1/h=0/entityType=b",
        "a/../b",
    ]
    texts = damaged(
        seeds, [*"/\\=.09 \n$é", "..", "y=", "/d=3/", "/eventType=/", "999999999"]
    )
    reference_by_func = {
        paths.clean_path: plain.clean,
        paths.is_safe: lambda path: not plain.is_unsafe_path(path),
        paths.file_type: plain.file_type,
        paths.site: plain.site,
        paths.date_tuple: plain.date_tuple,
        paths.folder_hour: plain.folder_hour,
        paths.type_first: plain.type_first,
    }
    actual_df = make_text_df(spark, "path", texts).select(
        "path", *(func("path").alias(func.__name__) for func in reference_by_func)
    )
    assert_rows(
        actual_df,
        [
            (text, *(func(text) for func in reference_by_func.values()))
            for text in texts
        ],
    )


def test_csv_values_round_trip(spark, tmp_path):
    values = damaged(
        ["a,b", ""], [*'",\\\r\n \t#\x00\ufeff\u2028😀', "\r\n", '""', "null"], 3_000
    )
    write_csv(
        make_text_df(spark, "first", values).withColumn("last", F.col("first")),
        str(tmp_path),
    )
    assert_rows(read_csv(spark, str(tmp_path)), zip(values, values))
    reference_rows = (
        row
        for file in tmp_path.glob("*/*.csv")
        for row in plain.read_csv(file.read_bytes())
    )
    assert sorted((row["first"], row["last"]) for row in reference_rows) == list(
        zip(values, values)
    )
