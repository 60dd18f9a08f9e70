"""Timestamp parsing and formatting. All timestamps are UTC."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.functions.text import null_to_empty, padded_pattern

TimestampLike = datetime | date | str

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
END_OF_TIME = datetime.max.replace(tzinfo=UTC)
ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?"
MAX_EPOCH_SECONDS = 10**12


def utc(moment: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime setting to a UTC datetime. Naive values are treated as UTC."""
    try:
        parsed = (
            moment
            if isinstance(moment, datetime)
            else datetime.fromisoformat(str(moment))
        )
    except ValueError as error:
        raise SettingsError(f"{moment!r} is no time in ISO 8601") from error
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def utc_or_none(stored: object) -> datetime | None:
    """Parse a timestamp from a state document, returning None if it is missing or invalid."""
    try:
        return utc(stored) if re.fullmatch(ISO_TIME, str(stored), re.ASCII) else None
    except (ValueError, OverflowError):
        return None


def timestamp_literal(moment: TimestampLike) -> Column:
    """Return a UTC timestamp as a literal column."""
    return F.lit(utc(moment))


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a datetime. Collecting timestamps this way avoids local time zone conversion."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def format_iso(moment: datetime | None) -> str:
    """A moment as text like 2026-10-06T23:00:00Z; '' for none."""
    return "" if moment is None else utc(moment).isoformat().replace("+00:00", "Z")


def parse_time(text: Column) -> Column:
    """Parse an extended ISO 8601 date or timestamp, truncated to microseconds. Return null for anything else."""
    # Spark's cast accepts many non-ISO formats, but requires seconds before a zone offset.
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(padded_pattern(ISO_TIME)), timestamp)


def looks_like_timestamp(text: Column) -> Column:
    """Check whether the text has both a date and a time, as schema inference requires for timestamp fields."""
    return text.contains("T") & parse_time(text).isNotNull()


def from_epoch(number: Column) -> Column:
    """Convert an epoch value (milliseconds if above 10^12, else seconds) to a timestamp; null if out of range."""
    epoch = number.try_cast("decimal(26,6)")
    micros = F.when(epoch > MAX_EPOCH_SECONDS, epoch * 1_000).otherwise(
        epoch * 1_000_000
    )
    return F.timestamp_micros(micros.try_cast("bigint"))


def format_iso_column(timestamp: Column | str) -> Column:
    """A time column as text like 2026-10-06T23:00:00Z; '' for null."""
    return null_to_empty(F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
