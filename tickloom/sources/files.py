"""File and directory operations that Spark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """A wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, fetched from the JVM as one string to avoid a Py4J call per path."""
        matches = self._system.globStatus(self._path(pattern))
        if not matches:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        return sorted(
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)
