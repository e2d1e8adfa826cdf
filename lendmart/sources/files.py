"""Helpers for marker files and directories on any Hadoop-compatible file system (HDFS, object store or local disk)."""

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, creating parent directories if needed, and return its fully qualified URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories if needed."""
    write_bytes(spark, path, text.encode())


def find_unmatched_name(spark: SparkSession, path: str, pattern: str) -> str | None:
    """Return the first name in a directory that does not match a glob pattern, or None.

    If the path is a file, its own name is checked. The listing is filtered in the JVM; entries are only iterated in
    Python to identify a mismatch.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    entries = fs.listStatus(hadoop_path)
    if len(entries) == len(fs.listStatus(hadoop_path, glob_filter)):
        return None
    return next(
        (
            entry.getPath().getName()
            for entry in entries
            if not glob_filter.accept(entry.getPath())
        ),
        None,
    )


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class TempFolder:
    """A temporary directory, deleted on application exit if not removed earlier. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
