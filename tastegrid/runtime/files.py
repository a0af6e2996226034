"""Small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. ``path`` must not exist yet."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")


class ManagedFolder(HadoopFiles):
    """A new, uniquely named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.location = f"{parent.rstrip('/')}/tastegrid-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(self.location))

    def remove(self) -> None:
        self._system.delete(self._path(self.location), True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.location))
