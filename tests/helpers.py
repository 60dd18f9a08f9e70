"""Helpers for building small test inputs and comparing results."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakepipe.frames import create_local_frame
from lakepipe.sources.landing import SCHEMAS


def time(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(df):
    """Collect the DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return f"{value:z.12g}"
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, records)) for records in (rows(df), expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        examples = [sorted(records, key=repr)[:3] for records in (extra, missing)]
        raise AssertionError(
            f"{len(extra)} extra rows {examples[0]}\n{len(missing)} lacking rows {examples[1]}"
        )


def evaluate(spark, expression, values, dtype="string"):
    """Apply ``expression`` to a ``value`` column built from ``values`` and return the results."""
    df = create_local_frame(spark, [(value,) for value in values], f"value {dtype}")
    return [result for (result,) in rows(df.select(expression(df.value)))]


def log_lines(spark, files, site="s1", delivered="2026-10-01"):
    """Build an ``activity_lines`` landing DataFrame from ``{path: [record or text, ...]}``."""
    lines = [
        (
            path,
            line_no,
            site,
            time(delivered),
            line if isinstance(line, str) else json.dumps(line),
        )
        for path, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return create_local_frame(spark, lines, SCHEMAS["activity_lines"])


def parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_tree(root, files):
    for path, content in files.items():
        file = Path(root) / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_tree(root):
    """Read every file under ``root``, including hidden files, into ``{path: bytes}``."""
    return {
        file.relative_to(root).as_posix(): file.read_bytes()
        for file in Path(root).rglob("*")
        if file.is_file()
    }


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
