"""Directory operations on any Hadoop-compatible file system."""

from typing import Self

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore or a dot.
_DATA_FILE_GLOB = "[!_.]*"


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self.location = self._hadoop("Path", path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.location)

    def count(self, pattern: str = "*") -> int:
        """Count the entries whose names match a glob pattern."""
        return len(self._entries(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def split(self) -> tuple[str, str]:
        """Return the parent path and this directory's name."""
        return self.location.getParent().toString() or ".", self.location.getName()

    def holds_data(self) -> bool:
        """Return whether the directory or any subdirectory contains a file that Spark would read."""
        return any(
            entry.isFile() or self._child(entry).holds_data()
            for entry in self._entries(_DATA_FILE_GLOB)
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self.file_system.mkdirs(self.location)

    def renamed(self, path: str) -> Self:
        """Move the directory to `path`, which must not exist, and return a `Folder` for the new location."""
        self._rename(self.location, path)
        return type(self)(self._spark, path)

    def move_data_to(self, path: str) -> None:
        """Move the data files into another directory, preserving subdirectories. Safe to retry if interrupted."""
        target = Folder(self._spark, path)
        target.make()
        for entry in self._entries(_DATA_FILE_GLOB):
            destination = f"{path}/{entry.getPath().getName()}"
            if entry.isDirectory() and self.file_system.exists(
                self._hadoop("Path", destination)
            ):
                self._child(entry).move_data_to(destination)
            else:
                self._rename(entry.getPath(), destination)

    def _rename(self, source, path: str) -> None:
        if not self.file_system.rename(source, self._hadoop("Path", path)):
            raise OSError(f"could not move {source} to {path}")

    def _child(self, entry) -> Self:
        return type(self)(self._spark, f"{self.path}/{entry.getPath().getName()}")

    def _hadoop(self, class_name: str, arg: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")(arg)

    def _entries(self, pattern: str):
        if not self.exists():
            return []
        return self.file_system.listStatus(
            self.location, self._hadoop("GlobFilter", pattern)
        )
