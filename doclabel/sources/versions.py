"""Versioned outputs with atomic commits: every write goes to a new numbered subfolder.

A version is committed once its marker file exists, and the marker is written last. If a job fails
mid-write, the previous version remains current, and nothing is ever overwritten. Concurrent
writers to the same folder are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doclabel.execution import create_local_dataframe
from doclabel.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"


class VersionedFolder:
    """A folder with one subfolder per version: ``v00000001``, ``v00000002``, ..."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: dict[int, Folder] = {}

    def location(self, version: int) -> Folder:
        return self.folder / _format_version(version)

    def committed(self, after: int = 0) -> list[int]:
        """Return the committed version numbers greater than ``after``, oldest first."""
        return [
            version
            for version in self._started()
            if version > after and self._is_done(version)
        ]

    def current(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next(filter(self._is_done, reversed(self._started())), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.folder.path} holds no complete version")
        return self.location(version).path

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        if version is None:
            version = max(self._started(), default=0) + 1
        target = self.folder.new_child(_format_version(version))
        yield target.path
        target.touch(COMMIT_MARKER)
        self._written[version] = target

    def discard_before(self, min_version: int) -> None:
        """Delete the older versions written by this instance. Versions from earlier runs are kept."""
        for old_version in [
            version for version in self._written if version < min_version
        ]:
            self._written.pop(old_version).remove()

    def _started(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v\d{8}", name)
        ]

    def _is_done(self, version: int) -> bool:
        return (self.folder / f"{_format_version(version)}/{COMMIT_MARKER}").exists()


class VersionedTable(VersionedFolder):
    """A Parquet table stored as snapshots. Readers see the latest committed version."""

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the latest committed version. Pass ``schema`` to skip schema inference."""
        return self.spark.read.load(
            self.current_path(), format="parquet", schema=schema
        )

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and read it back. ``df`` may be derived from this table."""
        with self.writing(version) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class AppendTable(VersionedFolder):
    """An append-only Parquet table, read as the union of all committed versions.

    Spark's append mode would also commit files left in the folder by an earlier, interrupted write.
    """

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all appended rows, or return an empty DataFrame if there are none."""
        paths = [self.location(version).path for version in self.committed()]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        with self.writing() as path:
            df.write.parquet(path)


def _format_version(version: int) -> str:
    return f"v{version:08d}"
