"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._java("org.apache.hadoop.fs.Path")(self._path, name)
        return child

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch a single "{path,path}" string, because one JVM call per entry is slow for a long-running stream.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        separator = f",{listing.partition(':')[0]}:/"
        return sorted(
            path.rpartition("/")[2] for path in listing.split(separator) if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def row_groups(self) -> int:
        """Read the number of row groups from a Parquet file's footer."""
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path, self._settings
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(file)
        ) as reader:
            return len(reader.getRowGroups())

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create(self, text: str = "") -> None:
        """Write a small new file, creating parent folders as needed. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode("utf-8"))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
