"""Directory listing and marker file utilities for any file system that Spark supports.

PySpark has no file system API, so only this module calls the Hadoop API through the JVM gateway.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Method path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.entry().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, relative_path: str) -> str:
        """Return the full path as a string, for Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    def entry(self, relative_path: str = "") -> JavaObject:
        """Return the full path as a Hadoop ``Path``, for ``file_system`` calls."""
        return self._hadoop_path(self.path(relative_path))

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or folder exists."""
        return self.file_system.exists(self.entry(relative_path))

    def is_folder(self, relative_path: str = "") -> bool:
        """Return whether the path is a folder. The path must exist."""
        return self.file_system.getFileStatus(self.entry(relative_path)).isDirectory()

    def children(self, relative_path: str = "") -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        statuses = self.file_system.listStatus(self.entry(relative_path))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the location."""
        return self.file_system.getContentSummary(self.entry()).getLength()

    def changed_at(self) -> int:
        """Return the modification time of the file or folder itself, in epoch milliseconds."""
        return self.file_system.getFileStatus(self.entry()).getModificationTime()

    def make(self, relative_path: str = "") -> None:
        """Create a folder and its parents."""
        self.file_system.mkdirs(self.entry(relative_path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target) or not self.file_system.rename(
            self.entry(source), self.entry(target)
        ):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def write_marker(self, relative_path: str, text: str = "") -> None:
        """Atomically create a small text marker file."""
        stream = self.file_system.create(self.entry(f"{relative_path}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{relative_path}.draft", relative_path)

    def read_marker(self, relative_path: str) -> str:
        """Return the contents of a file created by :meth:`write_marker`."""
        stream = self.file_system.open(self.entry(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
