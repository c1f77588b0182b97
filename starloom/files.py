"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for paths with any URI scheme."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, which resolves the same way in any session."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files matching a glob pattern."""
        fs, path = self._resolve(pattern)
        return [status.getPath().getName() for status in fs.globStatus(path) or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, if any."""
        fs, path = self._resolve(pattern)
        statuses = fs.globStatus(path)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_head(self, location: str, num_bytes: int) -> bytes:
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def write_text(self, location: str, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        fs, path = self._resolve(location)
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether it was renamed."""
        fs, path = self._resolve(target)
        return not fs.exists(path) and fs.rename(self._path_class(source), path)

    def remove(self, location: str) -> None:
        """Recursively delete a path. Use only for paths created by the current job."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._settings), path
