"""File-level operations on local and remote file systems."""

from __future__ import annotations

import copy
import re
import uuid
from dataclasses import dataclass, field

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Name prefix for files that are still being written.
TEMP_FILE_PREFIX = ".draft-"
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Maps Hadoop S3 config keys to the equivalent Arrow S3FileSystem options.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder that Python tasks access through an Arrow file system."""

    uri: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), path
        if self.options:
            return arrow_fs.S3FileSystem(**self.options), path.lstrip("/")
        return arrow_fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{path}"
        )


class Location:
    """A file or folder, resolved with the session's Hadoop configuration exactly as Spark would."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._filesystem = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._filesystem.makeQualified(raw_path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.uri}/{name}")

    @property
    def parent(self) -> Location:
        return self._at(self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes in bytes by name (non-recursive), or an empty dict if the folder does not exist."""
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> bool:
        """Write this file atomically via a temporary file. Return False if it already exists.

        The existence check and the rename are separate steps, so two concurrent calls may both succeed.
        """
        temp_file = self.parent / f"{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if temp_file.move_to(self):
            return True
        temp_file.remove()
        return False

    def move_to(self, destination: Location) -> bool:
        """Rename to ``destination`` unless it exists, and return whether the rename succeeded."""
        return not destination.exists() and self._filesystem.rename(
            self._path, destination._path
        )

    def move(self, destination: Location) -> None:
        """Rename to ``destination``, creating parent folders. Raise OSError if it exists or the rename fails."""
        destination.parent.make_folder()
        if not self.move_to(destination):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    def remove(self) -> None:
        """Delete recursively. Only use on uniquely named temporary files or staging folders the caller created."""
        self._filesystem.delete(self._path, True)

    @property
    def _path(self):
        return self._hadoop_path(self.uri)

    def _at(self, uri: str) -> Location:
        location = copy.copy(self)
        location.uri = uri
        return location


def get_task_folder(spark: SparkSession, uri: str) -> TaskFolder:
    """Build a TaskFolder from a :attr:`Location.uri`. For S3, add the bucket's configured endpoint and credentials."""
    scheme, _, path = uri.partition(":")
    if ARROW_SCHEMES.get(scheme, scheme) != "s3":
        return TaskFolder(uri)
    conf = spark._jsc.hadoopConfiguration()
    bucket = path.lstrip("/").partition("/")[0]
    values = {
        key: conf.get(f"fs.s3a.bucket.{bucket}.{key}") or conf.get(f"fs.s3a.{key}")
        for key in S3_OPTIONS
    }
    return TaskFolder(
        uri, {S3_OPTIONS[key]: value for key, value in values.items() if value}
    )


def resolve_path(base: str, path: str) -> str:
    """Resolve a user-supplied path against ``base``, unless it is absolute or a URI."""
    return path if re.match(r"/|\w+:/", path) else f"{base}/{path}"


def folder_name(name: str) -> str:
    """Percent-encode a table or type name as a single, non-hidden path segment."""
    unsafe_chars = re.compile(r"\A[._]|[^A-Za-z0-9._-]")
    return unsafe_chars.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), name
    )
