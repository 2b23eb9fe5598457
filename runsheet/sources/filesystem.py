"""Directory operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the input files of ``df``, in the format used by Spark's file scans.

    Fetches them in bulk, whereas ``DataFrame.inputFiles`` makes two JVM calls per file.
    """
    jvm = df.sparkSession.sparkContext._jvm
    uris = (
        jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        .mkString("\n")
        .split("\n")
    )
    return [uri.replace(":///", ":/", 1) for uri in uris if uri]


class Folder:
    """A folder on local disk, HDFS or an object store. Performs metadata operations only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        sc = spark.sparkContext
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()
        self.name = self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The URI in the format used by Spark's file scans."""
        return self._path.toUri().toString().replace(":///", ":/", 1)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def is_empty(self) -> bool:
        return not self._files.listStatusIterator(self._path).hasNext()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))


class OwnedFolder(Folder):
    """A new folder created by this instance. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_entries(self, names: Collection[str]) -> None:
        """Delete the named entries recursively, ignoring names that are not in the folder."""
        for name in set(self.names()).intersection(names):
            self._files.delete((self / name)._path, True)

    def move(self, entry: str, to: Folder) -> None:
        """Rename an entry to a path that does not exist yet, so its contents appear atomically."""
        if to.exists() or not self._files.rename((self / entry)._path, to._path):
            raise OSError(f"could not move {entry} of {self.path} to {to.path}")
