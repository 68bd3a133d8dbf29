"""Hadoop FileSystem utilities for local, HDFS and object store paths."""

from collections.abc import Sequence
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Join ``segments`` onto ``root``. ``os.path`` is unsuitable because ``root`` may be a URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def next_partition_number(spark: SparkSession, root: str, column: str) -> int:
    """Return the highest ``root/<column>=<n>`` partition value plus one, or 1 if there are no partitions."""
    paths = glob_paths(spark, join_path(root, f"{column}=*"))
    return max((int(path.rpartition("=")[2]) for path in paths), default=0) + 1


def contains_only(spark: SparkSession, path: str, name_patterns: Sequence[str]) -> bool:
    """Return whether ``path`` is missing or is a directory whose entries all match one of the glob patterns."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    _, glob_path = _resolve_hadoop_path(
        spark, join_path(path, "{" + ",".join(name_patterns) + "}")
    )
    return len(fs.globStatus(glob_path) or []) == len(fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. The file must not be empty."""
    return spark.read.text(path, wholetext=True).first().value


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker file or model config."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession) -> tuple[JavaClass, JavaObject]:
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
