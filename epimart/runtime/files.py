"""Small-file I/O through the Hadoop FileSystem API, for any storage Spark can read (HDFS, S3, local)."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without a JVM round trip for every entry."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so that readers never see a partial write."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer has published {target_path.toString()}"
            )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._location, name)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._child(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is removed when its `with` block or the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/epimart-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder immediately. DataFrames staged in it can no longer be read."""
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)
