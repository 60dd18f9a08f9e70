"""Column functions for extracting file metadata from relative paths.

Paths contain Hive-style ``key=value`` partition segments, in one of two layouts::

    pod=p01/siteLuid=S/y=2026/m=10/d=06/h=23/eventType=Login/log.txt    date-first
    pod=p01/siteLuid=S/eventType=Login/y=2026/m=10/d=06/h=23/log.txt    type-first

All functions accept raw paths from a file listing, with forward slashes or backslashes.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepipe.functions.text import non_empty
from lakepipe.functions.times import parse_time

TYPE_KEYS = ("eventType", "entityType")
DATE_KEYS = ("y", "m", "d", "h")
SITE_KEY = "siteLuid"
DATE_FIRST = "date_first"
TYPE_FIRST = "type_first"

# Capture groups: the segments before the first y=, the four date segments, the type segment.
_DATE_THEN_TYPE = r"\A((?:(?!y=)[^/]*+/)*+)(y=[^/]*/m=[^/]*/d=[^/]*/h=[^/]*)/((?:eventType|entityType)=[^/]*)"
_MAX_PUSHDOWN_SUBSTRINGS = 16


def _normalize_slashes(path: Column | str) -> Column:
    return F.replace(path, F.lit("\\"), F.lit("/"))


def _with_leading_slash(path: Column | str) -> Column:
    """Normalize slashes and prepend one, so that every segment is preceded by a slash."""
    return F.concat(F.lit("/"), _normalize_slashes(path))


def _partition_value_or_empty(path: Column | str, key: str) -> Column:
    return F.regexp_extract(_with_leading_slash(path), f"/{re.escape(key)}=([^/]*)", 1)


def clean_path(path: Column | str) -> Column:
    """Normalize the path to forward slashes and strip trailing slashes."""
    return F.rtrim(_normalize_slashes(path), F.lit("/"))


def file_name(path: Column | str) -> Column:
    return F.substring_index(clean_path(path), "/", -1)


def is_safe(path: Column | str) -> Column:
    """Return false if the path is absolute or has a ``..`` segment, either of which allows path traversal."""
    is_absolute = _normalize_slashes(path).startswith("/") & (clean_path(path) != "")
    return ~is_absolute & ~F.concat(_with_leading_slash(path), F.lit("/")).contains(
        "/../"
    )


def partition_value(path: Column | str, key: str) -> Column:
    """Return the value of the first ``key=`` segment, or null if it is missing or empty."""
    return non_empty(_partition_value_or_empty(path, key))


def file_type(path: Column | str) -> Column:
    """Return the event type of a log file or the entity type of a snapshot file."""
    return F.coalesce(*(partition_value(path, key) for key in TYPE_KEYS))


def might_contain(path: Column | str, substrings: Iterable[str]) -> Column:
    """Build a cheap prefilter for Parquet pushdown. It keeps at least the paths containing any of the substrings."""
    substrings = sorted(set(substrings))
    if not 0 < len(substrings) <= _MAX_PUSHDOWN_SUBSTRINGS or "" in substrings:
        return F.lit(True)
    return functools.reduce(
        operator.or_, (F.contains(path, F.lit(substring)) for substring in substrings)
    )


def type_clue(name: str) -> str:
    """Return a substring present in the path of every file of this type."""
    return f"Type={name}"


def required_folder_substring(pattern: str) -> str:
    """Return a substring present in every path that :func:`in_folder` matches for ``pattern``."""
    return max(re.split(r"[/*\\]", pattern), key=len)


def has_type(path: Column | str, types: Iterable[str]) -> Column:
    """Check whether the file's event or entity type is in ``types``."""
    types = sorted(set(types))
    return might_contain(path, map(type_clue, types)) & file_type(path).isin(types)


def site(path: Column | str) -> Column:
    """Return the site partition value, or '' if the path has none."""
    return _partition_value_or_empty(path, SITE_KEY)


def date_tuple(path: Column | str) -> Column:
    """Return ``[y, m, d, h]`` as integers, so files sort chronologically regardless of zero padding.

    A missing part defaults to 0, and any unparseable part sets all four to 0, so undated files sort as oldest.
    """
    # A leading zero turns a missing part into 0 without changing other values.
    parts = F.concat(
        F.lit("0"),
        F.concat_ws("/0", *(_partition_value_or_empty(path, key) for key in DATE_KEYS)),
    )
    valid_parts = F.regexp_replace(
        parts, r"(?s)\A(?!0\d{0,9}(?:/0\d{0,9}){3}\z).*", "0/0/0/0"
    )
    return F.split(valid_parts, "/").cast("array<int>")


def partition_hour(date_parts: Column) -> Column:
    """Convert a date tuple to a timestamp, or null if it is invalid or outside the years 1 to 9999."""
    year, month, day, hour = (date_parts[index] for index in range(4))
    # For out-of-range years, month 0 forces a null timestamp and clamping the year prevents overflow.
    month_or_zero = year.between(1, 9999).cast("int") * month
    return F.try_make_timestamp(
        F.least(year, F.lit(9999)), month_or_zero, day, hour, F.lit(0), F.lit(0)
    )


def folder_hour(path: Column | str) -> Column:
    return partition_hour(date_tuple(path))


def type_first(path: Column | str) -> Column:
    """Reorder a date-first path to type-first, keeping each segment verbatim. Return null for other paths."""
    normalized = clean_path(path)
    return F.when(
        normalized.rlike(_DATE_THEN_TYPE),
        F.regexp_replace(normalized, _DATE_THEN_TYPE, "$1$3/$2"),
    )


def layout(path: Column | str, key: str) -> Column:
    """Detect the partition layout from the order of the date and ``key=`` segments; null if either is missing."""
    date_pos, key_pos = (
        F.nullifzero(F.instr(_with_leading_slash(path), f"/{name}="))
        for name in ("y", key)
    )
    return F.when(date_pos < key_pos, DATE_FIRST).when(date_pos > key_pos, TYPE_FIRST)


def pull_partition_to_iso(pulled: Column | str) -> Column:
    """Folder names hold no colons: 2026-10-06T06-30-00Z stands for 2026-10-06T06:30:00Z."""
    first_hyphen_after_t = r"\A([^T]*T[^-]*)-"
    return F.regexp_replace(
        F.regexp_replace(pulled, first_hyphen_after_t, "$1:"),
        first_hyphen_after_t,
        "$1:",
    )


def parse_pull_time(pulled: Column | str) -> Column:
    return parse_time(pull_partition_to_iso(pulled))


def format_pull_time(timestamp: Column | str) -> Column:
    """Return the ``pulled=`` partition value for pages fetched at ``timestamp``."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH-mm-ss'Z'")


def in_folder(path: Column | str, pattern: str, recursive: bool = True) -> Column:
    """Check whether the file is under a folder matching the glob, or directly in it if not ``recursive``.

    ``**`` matches any number of segments and ``*`` any text within a segment. ``*`` alone matches every file,
    a single literal segment matches at any depth, and other patterns are anchored at the root.
    """
    pattern = pattern.replace("\\", "/").strip("/")
    if pattern in ("", "*"):
        return F.lit(True)
    parts = pattern.split("/") if {"/", "*"} & set(pattern) else ["**", pattern]
    folder_regex = "".join(
        (
            "(?:.*/)?"
            if part == "**"
            else "[^/]*".join(map(re.escape, part.split("*"))) + "/"
        )
        for part in parts
    )
    is_candidate = might_contain(path, [required_folder_substring(pattern)])
    return is_candidate & clean_path(path).rlike(
        rf"(?s)\A{folder_regex}" + ("" if recursive else r"[^/]*\z")
    )


def matches_file_name(path: Column | str, pattern: str) -> Column:
    """Check whether the full file name matches a glob pattern. Supports ``*``, ``?`` and ``[a-z]``."""
    if pattern == "*":
        return F.lit(True)
    tokens = re.findall(r"(?s)\[!?+[^\]]+\]|.", pattern)
    return file_name(path).rlike(
        rf"(?s)\A{''.join(map(_glob_token_to_regex, tokens))}\z"
    )


def _glob_token_to_regex(token: str) -> str:
    if len(token) == 1:
        return {"*": ".*", "?": "."}.get(token) or re.escape(token)
    char_class = re.escape(token[1:-1].removeprefix("!")).replace(r"\-", "-")
    return f"[^{char_class}]" if token[1] == "!" else f"[{char_class}]"
