"""Directory operations for tables on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._to_path(str(path))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._to_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob pattern, fetched from the JVM in one call."""
        matches = self._system.globStatus(self._to_path(self / pattern))
        if not matches:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.removeprefix(self / "") for path in listing.split("\0"))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._system.getContentSummary(self._to_path(self / name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._to_path(self.path))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The target must not already exist."""
        source = self._to_path(self / name)
        target = self._to_path(self / new_name)
        if self.holds(new_name) or not self._system.rename(source, target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")


class ScratchFolder(Folder):
    """A randomly named temporary directory under ``parent``; the only deletable folder type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._system.delete(self._to_path(self.path), True)
