"""Basic file operations on any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper for the Hadoop file system at `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)


class NewFolder(FileSystem):
    """A folder named `prefix` plus a unique suffix. This library deletes nothing else."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, prefix)
        self.path = f"{prefix}{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)
