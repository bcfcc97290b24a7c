"""Folder utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from doclabel.execution import is_local

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


class Folder:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> str:
        """Create a file in the folder and return its path."""
        file = self / name
        with closing(self._files.create(file._location, False)) as stream:
            stream.write(content)
        return file.path

    def new_child(self, name: str) -> "Folder":
        """Return a subfolder that must not exist yet. Only such folders support `remove`."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child._made_here = True
        return child

    def remove(self) -> None:
        """Recursively delete a folder returned by `new_child`."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._location, True)


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would lie on
    one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doclabel-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a new, uniquely named folder under `shared_root`."""
    return Folder(spark, shared_root(spark)).new_child(
        f"doclabel-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary shared folder and delete it on exit."""
    folder = new_shared_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()
