"""Exceptions raised by lakepipe jobs."""

from collections.abc import Iterable


class LakepipeError(Exception):
    """Base class for all lakepipe errors."""


class SettingsError(LakepipeError, ValueError):
    """A mapping, table declaration or run setting is invalid."""


class TooManyValuesError(LakepipeError):
    """A bounded collection, such as a list of column names, exceeds its size limit."""


class BadLinesError(LakepipeError):
    """A transform in strict mode found lines that are not JSON objects."""


class SchemaConflictError(LakepipeError):
    """Inputs have incompatible types for the same column."""


class SchemaDriftError(LakepipeError):
    """A load in strict mode received columns that differ from the target table's schema."""

    def __init__(self, table: str, changes: tuple) -> None:
        super().__init__(f"columns of {table} changed: {', '.join(map(str, changes))}")
        self.changes = changes


class DeliveryGapError(LakepipeError):
    """Snapshots are missing or stale, and the run is configured to fail in that case."""


class LayoutConflictError(LakepipeError):
    """The extract folder contains files that do not match the configured partition layout."""


class CorruptDocumentError(LakepipeError):
    """A persisted state document is corrupt."""


class ConcurrentWriteError(LakepipeError):
    """A concurrent writer modified a table or document first."""


class ExportError(LakepipeError):
    """An export destination could not be updated."""


class JobFailedError(LakepipeError):
    """A job in a pipeline run ended with status 'failed'."""


def require_choice(setting: str, value: object, choices: Iterable) -> None:
    """Raise a :class:`SettingsError` unless the value is one of the choices."""
    choices = list(choices)
    if value not in choices:
        raise SettingsError(
            f"{setting} is {value!r}, but must be one of {', '.join(map(repr, choices))}"
        )
