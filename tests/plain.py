"""Plain Python reference implementations of path parsing, type casting and file reading, used to verify the Spark jobs."""

import csv
import io
import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

NUMBER = int | float | Decimal
WHITESPACE = " \t\r\n"


def clean(path):
    return path.replace("\\", "/").rstrip("/")


def is_unsafe_path(path):
    return clean(path).startswith("/") or ".." in clean(path).split("/")


def get_partition_value(path, key):
    values = [
        segment[len(key) + 1 :]
        for segment in clean(path).split("/")
        if segment.startswith(f"{key}=")
    ]
    return values[0] or None if values else None


def file_type(path):
    return get_partition_value(path, "eventType") or get_partition_value(
        path, "entityType"
    )


def site(path):
    return get_partition_value(path, "siteLuid") or ""


def date_tuple(path):
    parts = [get_partition_value(path, key) or "0" for key in "ymdh"]
    return (
        tuple(map(int, parts))
        if all(re.fullmatch("[0-9]{1,9}", part) for part in parts)
        else (0, 0, 0, 0)
    )


def folder_hour(path):
    try:
        return datetime(*date_tuple(path), tzinfo=UTC)
    except ValueError:
        return None


def type_first(path):
    segments = clean(path).split("/")
    keys = [segment[: segment.find("=") + 1] for segment in segments]
    year_index = keys.index("y=") if "y=" in keys else len(keys)
    if keys[year_index:][:5] not in (
        ["y=", "m=", "d=", "h=", key] for key in ("eventType=", "entityType=")
    ):
        return None
    segments.insert(year_index, segments.pop(year_index + 4))
    return "/".join(segments)


def format_iso(timestamp):
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}" if timestamp else ""


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def _parse_float(text):
    """Parse scientific notation as a double and any other number as an exact Decimal."""
    return float(text) if "e" in text.lower() else Decimal(text)


def parse_object(text):
    try:
        value = json.loads(text, parse_constant=int, parse_float=_parse_float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def filter_objects(value):
    return (
        [element for element in value if isinstance(element, dict)]
        if isinstance(value, list)
        else []
    )


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), default=float)
    )


def as_integer(value):
    if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value.strip(WHITESPACE)):
        value = int(value)
    return (
        int(value)
        if isinstance(value, NUMBER) and -(2**63) - 1 < value < 2**63
        else None
    )


def as_double(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(WHITESPACE), re.ASCII
    ):
        value = float(value)
    return float(value) if isinstance(value, NUMBER) else None


def as_boolean(value):
    if isinstance(value, str):
        return {
            "true": True,
            "1": True,
            "yes": True,
            "false": False,
            "0": False,
            "no": False,
        }.get(value.lower())
    return value != 0 if isinstance(value, NUMBER) else None


def as_time(value):
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not isinstance(value, str) or not re.fullmatch(
        iso_pattern, value.strip(WHITESPACE), re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value.strip(WHITESPACE))
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def newest(rows, group_key, order_key):
    """Return the rows with the maximum order key in each group, including ties."""
    max_by_group = {}
    for row in rows:
        max_by_group[group_key(row)] = max(
            order_key(row), max_by_group.get(group_key(row), order_key(row))
        )
    return [row for row in rows if order_key(row) == max_by_group[group_key(row)]]


def filter_latest_snapshot(rows, before=None):
    """Filter rows or files of a single type to the latest snapshot for each site."""
    eligible_rows = [
        row
        for row in rows
        if before is None or (folder_hour(row.path) or before) < before
    ]
    return newest(
        eligible_rows, lambda row: site(row.path), lambda row: date_tuple(row.path)
    )


def newest_hour(rows):
    return (
        folder_hour(max((row.path for row in rows), key=date_tuple)) if rows else None
    )


def read_parquet(content):
    if (
        len(content) < 8
        or not content.startswith(b"PAR1")
        or not content.endswith(b"PAR1")
    ):
        return None
    try:
        return pq.ParquetFile(io.BytesIO(content)).read(use_threads=False)
    except (OSError, pa.ArrowException):
        return None


def read_csv(content):
    header, *rows = csv.reader(io.StringIO(content.decode(), newline=""))
    return (
        [dict(zip(header, row)) for row in rows]
        if all(len(row) == len(header) for row in rows)
        else []
    )


def column_types(table):
    arrow_to_spark = {
        "int": "bigint",
        "float": "double",
        "double": "double",
        "timestamp": "timestamp",
        "bool": "boolean",
    }
    return {
        field.name: arrow_to_spark.get(re.match("[a-z]+", str(field.type))[0], "string")
        for field in table.schema
    }


def merge_column_types(files):
    """Merge the schemas of readable files. Return None if a column has both string and non-string types."""
    types_by_column = {"siteLuid": {"string"}}
    for file in files:
        for name, dtype in column_types(file.table).items():
            types_by_column.setdefault(name, set()).add(dtype)
    if any(
        "string" in dtypes and len(dtypes) > 1 for dtypes in types_by_column.values()
    ):
        return None
    return {name: max(dtypes) for name, dtypes in types_by_column.items()}


def readable(files):
    return [file for file in files if file.table is not None]


def file_rows(files):
    return [
        {"siteLuid": site(file.path)} | row
        for file in readable(files)
        for row in file.table.to_pylist()
    ]


class Tenant:
    """Read a tenant's landing tables from a directory as lists of rows."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def all_records(self):
        lines = self.table("activity_lines")
        for line in lines:
            line.fields, line.type = parse_object(line.line), file_type(line.path) or ""
            line.time = as_time((line.fields or {}).get("eventTime"))
        return [line for line in lines if line.fields is not None]

    def records(self, *types, before=None):
        matching_records = (
            record for record in self.all_records if not types or record.type in types
        )
        return [
            record
            for record in matching_records
            if before is None or record.delivered_at < before
        ]

    @cached_property
    def snapshot_files(self):
        files = self.table("snapshot_files")
        for file in files:
            file.type, file.table = file_type(file.path), read_parquet(file.content)
        return files

    def files_of(self, entity_type, suffix=".parquet"):
        return [
            file
            for file in self.snapshot_files
            if file.type == entity_type and clean(file.path).endswith(suffix)
        ]

    @property
    def entity_types(self):
        return sorted(
            {
                file.type
                for file in self.snapshot_files
                if file.type and self.files_of(file.type)
            }
        )

    def newest_pull(self, entity, pull_filter=lambda pull_id: True):
        """Return the ID of the latest pull matching the filter and the number of table rows it produces."""
        entity_pages = (
            page
            for page in self.table("reference_pages")
            if page.path.startswith(f"reference/{entity}/")
        )
        pages = [
            (pull_id, page.body)
            for page in entity_pages
            if (pull_id := get_partition_value(page.path, "pulled"))
            and pull_filter(pull_id)
        ]
        latest_pull_id = greatest(pull_id for pull_id, _ in pages)
        items_key = entity.removeprefix("tenant_")
        bodies = (
            parse_object(body) or {}
            for pull_id, body in pages
            if pull_id == latest_pull_id
        )
        items = [
            item for body in bodies for item in filter_objects(body.get(items_key))
        ]
        return latest_pull_id, sum(
            (
                max(len(filter_objects(item.get("siteRoles"))), 1)
                if items_key == "users"
                else 1
            )
            for item in items
        )


def pull_id_to_iso(pull_id):
    date_part, separator, time_part = (pull_id or "").partition("T")
    return date_part + separator + time_part.replace("-", ":", 2)


@cache
def tenant(folder):
    return Tenant(folder)
