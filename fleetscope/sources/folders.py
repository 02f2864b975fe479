"""File system helpers that work on any file system Spark can access."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def child_names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        statuses = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        if not len(statuses):
            return []
        # Fetch all paths as a single string, "{a,b}", to avoid Py4J round trips for each path.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._hadoop.createNewFile(self._path(path))

    def make_folder(self, folder: str) -> None:
        """Create a directory if it does not exist."""
        self._hadoop.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def total_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def remove_at_exit(self, folder: str) -> None:
        """Mark a temporary directory that this process just created for deletion on exit."""
        self._hadoop.deleteOnExit(self._path(folder))


def file_versions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``path`` and a ``version`` hash that changes when the file does."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("path", "length", "modificationTime").alias("version"), "path"
    )


def files_version(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return a hash that changes when a file at or under ``paths`` is added, changed or removed."""
    return file_versions(spark, paths).agg(F.bit_xor("version")).first()[0] or 0
