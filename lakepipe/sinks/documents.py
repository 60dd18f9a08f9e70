"""Small, atomically updated JSON documents for table versions, manifests and load state."""

from __future__ import annotations

import json
import logging
import re
import threading
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lakepipe.errors import ConcurrentWriteError, CorruptDocumentError
from lakepipe.filesystem import Location

log = logging.getLogger(__name__)


class VersionedDocument:
    """A document stored as a folder of numbered JSON files, where the highest number is the current version.

    Each update adds an immutable file, so readers see either the old or the new content, never a partial
    write. There is no locking: a conflict is detected only if the second write comes after the first.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = Location(spark, folder)
        self._last_seen = 0

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none. Caches it to avoid relisting a long history."""
        file_names = () if self._last_seen else self.folder.children()
        version = max(
            [
                self._last_seen,
                *(
                    int(name[:-5])
                    for name in file_names
                    if re.fullmatch(r"\d+\.json", name)
                ),
            ]
        )
        while self.edition(version + 1).exists():
            version += 1
        self._last_seen = version
        return version

    def edition(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def read(self, version: int) -> dict[str, Any]:
        file = self.edition(version)
        try:
            content = json.loads(file.read_bytes())
        except (ValueError, Py4JJavaError) as error:
            raise CorruptDocumentError(f"cannot read {file.uri}") from error
        if not isinstance(content, dict):
            raise CorruptDocumentError(f"{file.uri} holds no JSON object")
        return content

    def write(self, version: int, content: Mapping[str, Any]) -> None:
        if not self.edition(version).create(json.dumps(content, indent=1).encode()):
            raise ConcurrentWriteError(
                f"{self.folder.uri} was changed by another writer"
            )


class KeyValueStore:
    """A key-value store backed by one document. A missing or corrupt document is treated as empty.

    Intended for state that can be recomputed, such as high-water marks and manifests: losing it causes
    a reload, never data loss.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.document = VersionedDocument(spark, folder)
        self._lock = threading.Lock()

    def entries(self) -> dict[str, Any]:
        return self._read(self.document.latest_number())

    def get(self, key: str) -> Any:
        return self.entries().get(key)

    def merge(self, entries: Mapping[str, Any]) -> None:
        """Upsert the given entries, leaving all others unchanged."""
        with self._lock:
            version = self.document.latest_number()
            self.document.write(version + 1, self._read(version) | dict(entries))

    def replace(self, entries: Mapping[str, Any]) -> None:
        """Overwrite the store with the given entries."""
        with self._lock:
            self.document.write(self.document.latest_number() + 1, entries)

    def _read(self, version: int) -> dict[str, Any]:
        try:
            return self.document.read(version) if version else {}
        except CorruptDocumentError as error:
            log.warning("%s; going on as if it were empty", error)
            return {}
