"""File operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def extent(self, directory: str) -> tuple[int, int]:
        """Return the number of files under a directory and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path(scratch_dir), True)

    def remove_on_exit(self, scratch_dir: str) -> None:
        """Mark a scratch directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(scratch_dir))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
