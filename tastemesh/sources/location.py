"""Path utilities and atomic writes for Hadoop-compatible file systems."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemesh.session import releasing_shuffles

COMPLETION_MARKER = "_SUCCESS"
CLAIM_FILE = "_run.json"

_VISIBLE_FILES_GLOB = "[!_.]*"


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory contains a `_SUCCESS` marker."""
        return (self / COMPLETION_MARKER).exists()

    def children(self) -> list[str]:
        """Return the sorted names of the non-hidden entries in this directory."""
        return sorted(
            status.getPath().getName()
            for status in (self / _VISIBLE_FILES_GLOB)._matches()
        )

    def complete_children(self) -> list[str]:
        """Return the sorted names of the non-hidden subdirectories with a `_SUCCESS` marker."""
        markers = (self / _VISIBLE_FILES_GLOB / COMPLETION_MARKER)._matches()
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of all matched files to detect input changes."""
        statuses = self._matches()
        if not statuses:
            raise FileNotFoundError(f"nothing matches {self}")
        files = sorted(
            file for status in statuses for file in self._files_under(status)
        )
        return hashlib.sha256(json.dumps(files).encode()).hexdigest()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file."""
        text = json.dumps(value, indent=2) + "\n"
        self._appear(lambda staging: staging._create(text.encode()))

    def write_json_once(self, value: Any) -> None:
        """Write a JSON file unless it already exists."""
        if not self.exists():
            self.write_json(value)

    def claim(self, run_metadata: Any) -> None:
        """Record the run's inputs and settings, or validate them against the existing manifest.

        This lets a rerun safely reuse the completed outputs in this directory.
        """
        manifest = self / CLAIM_FILE
        if not manifest.exists():
            if self.children():
                raise FileExistsError(f"{self} is not empty; choose a new folder")
            manifest.write_json(run_metadata)
        elif manifest.read_json() != json.loads(json.dumps(run_metadata)):
            raise FileExistsError(
                f"{self} has other inputs or settings; choose a new folder"
            )

    def publish(self, write: Callable[[Location], object]) -> None:
        """Call `write` on a hidden staging directory, then rename that directory to this path.

        Readers never see partial output, and an existing path is never overwritten. Shuffle files
        are cleaned up as soon as the write finishes.
        """

        def write_with_marker(staging: Location) -> None:
            with releasing_shuffles(self.spark):
                write(staging)
            if not staging.is_complete():
                (staging / COMPLETION_MARKER)._create(b"")

        self._appear(write_with_marker)

    def publish_once(self, write: Callable[[Location], object]) -> None:
        """Publish unless already complete, first moving any partial output to a hidden path."""
        if self.is_complete():
            return
        if self.exists():
            self._rename(self._hidden_sibling("unfinished"))
        self.publish(write)

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Publish `df` as Parquet unless already published, and return the written table."""
        self.publish_once(lambda staging: df.write.parquet(staging.path))
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _matches(self) -> list[Any]:
        return list(self._file_system.globStatus(self._hadoop_path) or [])

    def _files_under(self, status: Any) -> Iterator[tuple[str, int, int]]:
        if status.isDirectory():
            for child in self._file_system.listStatus(status.getPath()):
                yield from self._files_under(child)
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def _appear(self, write: Callable[[Location], object]) -> None:
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        staging = self._hidden_sibling("pending")
        try:
            write(staging)
            staging._rename(self)
        except Exception:
            staging.discard()
            raise

    def _hidden_sibling(self, label: str) -> TemporaryLocation:
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        parent = Location(self.spark, qualified_path.getParent().toString())
        return TemporaryLocation(parent, f"_{label}-{qualified_path.getName()}")

    def _create(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, target: Location) -> None:
        # Hadoop would move the source into an existing target directory instead of failing.
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryLocation(Location):
    """A path with a unique random name. This is the only kind of path the library can delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
