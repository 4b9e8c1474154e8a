"""Versioned output folders with atomic commits.

Every write goes to a new numbered subfolder and is committed only once its marker file exists. A job that fails
partway therefore leaves the previous content active, readers never see a partial write, and nothing is
ever deleted or renamed, which also suits object stores. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmloom.errors import TableError
from filmloom.sources.files import Location

_VERSION_NAME = re.compile(r"(?P<number>\d{9})-(?P<kind>full|added)(?:-(?P<tag>.+))?")
_MARKER = "_COMPLETE"
_SCHEMA = "_schema.json"


@dataclass(frozen=True)
class Version:
    """A single write: either a ``full`` snapshot that supersedes all earlier versions, or an append."""

    folder: str
    name: str
    number: int
    full: bool
    tag: str | None

    @property
    def path(self) -> str:
        """The path of this version's subfolder."""
        return f"{self.folder}/{self.name}"


class VersionedFolder:
    """A folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = Location(spark, self.path)

    def current(self) -> list[Version]:
        """Return the active versions, oldest first: the latest full snapshot and all subsequent appends."""
        versions = []
        for version in filter(self._is_complete, reversed(self._attempts())):
            versions.append(version)
            if version.full:
                break
        return versions[::-1]

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in filter(self._is_complete, reversed(self._attempts())):
            return version
        raise TableError(f"Nothing complete has been written to {self.path}.")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(map(self._is_complete, reversed(self._attempts())))

    def tagged(self, tag: str | None) -> Version | None:
        """Return the committed version with this tag, if any, so a retried job can skip completed work."""
        matching = (
            version for version in self._attempts() if tag and version.tag == tag
        )
        return next(filter(self._is_complete, matching), None)

    def size(self, version: Version) -> int:
        """Return the size of a version in bytes."""
        return (self._location / version.name).size()

    def superseded(self) -> list[str]:
        """Return the subfolders older than the latest full snapshot, which a retention policy may expire."""
        current = self.current()
        return [
            version.path
            for version in self._attempts()
            if current and version.number < current[0].number
        ]

    @contextmanager
    def new_version(
        self, full: bool = True, tag: str | None = None
    ) -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an error."""
        for name in self._location.names():
            if not name.startswith(("_", ".")) and not _VERSION_NAME.fullmatch(name):
                raise TableError(
                    f"Cannot write to {self.path}: it holds {name!r}, which was not written here."
                )
        number = max((version.number for version in self._attempts()), default=0) + 1
        name = "-".join(
            filter(None, [f"{number:09d}", "full" if full else "added", tag])
        )
        version = Version(self.path, name, number, full, tag)
        yield version
        (self._location / version.name / _MARKER).create()

    def _attempts(self) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self._location.names()))
        return [
            Version(self.path, m[0], int(m["number"]), m["kind"] == "full", m["tag"])
            for m in matches
        ]

    def _is_complete(self, version: Version) -> bool:
        return (self._location / version.name / _MARKER).exists()


class VersionedTable(VersionedFolder):
    """A Parquet table with atomic overwrites and appends. Tagged writes are idempotent."""

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows, read back from storage."""
        return self._write(df, True, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._write(df, False, tag)

    def append_batch(self, df: DataFrame, tag: str) -> None:
        """Append a micro-batch, then compact the table into one version if it is fragmented."""
        self.append(df, tag)
        if self.is_fragmented():
            self.replace(self.read())

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, defaulting to the active ones."""
        versions = self.current() if versions is None else versions
        if not versions:
            raise TableError(f"No complete table at {self.path}.")
        schema = StructType.fromJson(
            json.loads((self._location / versions[-1].name / _SCHEMA).read_text())
        )
        return self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )

    def is_fragmented(self, every: int = 32, min_append_ratio: float = 0.25) -> bool:
        """Return whether the table needs compaction, checking only once per ``every`` versions.

        Waiting until appends reach ``min_append_ratio`` of the base version's size bounds write amplification.
        """
        versions = self.current()
        if len(versions) < 2 or len(versions) % every:
            return False
        base_size, *append_sizes = map(self.size, versions)
        return sum(append_sizes) >= min_append_ratio * base_size

    def _write(self, df: DataFrame, full: bool, tag: str | None) -> DataFrame:
        version = self.tagged(tag)
        if version is None:
            with self.new_version(full, tag) as version:
                df.write.parquet(version.path)
                (self._location / version.name / _SCHEMA).create(df.schema.json())
        return self.spark.read.schema(df.schema).parquet(version.path)
