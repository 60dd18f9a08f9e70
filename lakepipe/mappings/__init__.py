"""Declarative mappings from log records, snapshot files and paginated lists to typed tables."""

from lakepipe.mappings.spec import (
    AnyMapping,
    EventMapping,
    Field,
    FilePattern,
    Input,
    ListMapping,
    SnapshotMapping,
)

__all__ = [
    "AnyMapping",
    "EventMapping",
    "Field",
    "FilePattern",
    "Input",
    "ListMapping",
    "SnapshotMapping",
]
