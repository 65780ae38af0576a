"""File utilities that work on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute, with its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def ensure_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if the path exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent``."""
        path = self._path(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        return OwnFolder(self._system, path)


class OwnFolder:
    """A directory created by this run. A run may only delete directories that it created."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path
        self.path: str = path.toString()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
