"""Directory operations on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        root = self._path_of(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def names(self, child: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or ``child``; empty if it doesn't exist."""
        path = self._path_of(f"{self.path}/{child}")
        if not self._files.exists(path):
            return []
        # Fetch the listing as a single string; one Py4J call per entry would be much slower.
        listing = self._as_sequence(
            self._paths_of(self._files.listStatus(path))
        ).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def has(self, child: str) -> bool:
        return self._files.exists(self._path_of(f"{self.path}/{child}"))

    def create(self, child: str = ".") -> None:
        self._files.mkdirs(self._path_of(f"{self.path}/{child}"))

    def move_in(self, source: str, name: str) -> None:
        """Rename ``source`` to a new subdirectory, so that all its files become visible at once."""
        self.create()
        target = self._path_of(f"{self.path}/{name}")
        if self._files.exists(target) or not self._files.rename(
            self._path_of(source), target
        ):
            raise OSError(f"could not rename {source} to {self.path}/{name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._path_of(f"{self.path}/{name}"), True)
