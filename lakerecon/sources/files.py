"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Method paths are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path().getFileSystem(hadoop_conf)

    def exists(self, path: str = "") -> bool:
        """Return whether ``path`` exists. Checks this directory itself by default."""
        return self._file_system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._file_system.getContentSummary(self._path(path)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or ``None`` if none match."""
        matches = self._file_system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._file_system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def publish(self, staging_path: str, final_path: str) -> None:
        """Publish a staged file or directory with a single rename, failing if the target exists."""
        if self.exists(final_path):
            raise FileExistsError(f"{self.uri}/{final_path}")
        self._file_system.mkdirs(self._path(final_path).getParent())
        if not self._file_system.rename(
            self._path(staging_path), self._path(final_path)
        ):
            raise OSError(
                f"Could not rename {staging_path} to {final_path} in {self.uri}"
            )

    def _path(self, path: str = ""):
        return self._hadoop_path(f"{self.uri}/{path}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._file_system.mkdirs(self._path())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path(), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path())
