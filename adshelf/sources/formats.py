"""Parquet and CSV readers and writers, configured so that IDs round-trip byte for byte."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adshelf.sources.files import exists, contains_only, join_path, glob_paths

PARQUET = "parquet"
CSV = "csv"

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default Spark reads a quoted empty string as null. With a null marker made of Unicode noncharacters, which
# are reserved for such internal use, only an unquoted empty field is null.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": chr(0xFDD0) + chr(0xFDD1)}

# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": "1000000"}

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def write_table(
    df: DataFrame, path: str, fmt: str = PARQUET, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table at ``path``. Raise ``FileExistsError`` if the path contains unrelated files.

    Partitioned output is rebalanced first: a small partition gets one file, a large one is split across many tasks.
    """
    _check_safe_to_overwrite(
        df.sparkSession,
        path,
        ["part-*", *[f"{column}=*" for column in partition_by[:1]]],
    )
    _build_writer(df, fmt, partition_by, rebalance=True).option(
        "partitionOverwriteMode", "static"
    ).save(path)


def publish_table(
    df: DataFrame,
    path: str,
    fmt: str = PARQUET,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite a table like ``write_table``, but keep the previous version readable downstream if the run fails.

    Spark swaps directories only at partition level, so an unpartitioned table is stored in ``path/edition=current``.
    """
    if not partition_by:
        df = df.select("*", lit("current").alias("edition"))
        partition_by = ["edition"]
        rebalance = False
    _check_safe_to_overwrite(df.sparkSession, path, [f"{partition_by[0]}=*"])
    replace_partitions(df, path, fmt, partition_by, [f"{partition_by[0]}=*"], rebalance)


def replace_partitions(
    df: DataFrame,
    root: str,
    fmt: str,
    partition_by: Sequence[str],
    scope: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Add or replace the partitions in ``df`` using dynamic overwrite, which stages them and moves them into place.

    Partitions that receive no rows are truncated if they fall under a glob pattern in ``scope``. Without
    ``rebalance`` the rows are not shuffled, and a task that writes only a few partitions also skips the sort.
    """
    spark = df.sparkSession

    def list_files_in_scope() -> set[str]:
        patterns = [
            join_path(
                root,
                prefix,
                *["*=*"] * (len(partition_by) - prefix.count("=")),
                "part-*",
            )
            for prefix in scope
        ]
        return {file for pattern in patterns for file in glob_paths(spark, pattern)}

    existing_files = list_files_in_scope()
    with nullcontext(df) if rebalance else _with_concurrent_writers(df) as output_df:
        _build_writer(output_df, fmt, partition_by, rebalance).option(
            "partitionOverwriteMode", "dynamic"
        ).save(root)
    # Every write generates new file names, so a remaining old file marks a partition that received no rows.
    for stale_dir in {
        file.rpartition("/")[0]
        for file in existing_files and existing_files & list_files_in_scope()
    }:
        write_table(empty_table(spark, df.schema).drop(*partition_by), stale_dir, fmt)


def build_reader(
    spark: SparkSession, schema: StructType, fmt: str = PARQUET
) -> DataFrameReader:
    """Return a reader for files written by this module."""
    options = (
        {**CSV_READ_OPTIONS, "multiLine": "true", "lineSep": "\n"} if fmt == CSV else {}
    )
    return spark.read.format(fmt).schema(schema).options(**options)


def read_if_present(
    spark: SparkSession,
    root: str,
    schema: StructType,
    fmt: str = PARQUET,
    partition_dirs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table written by this module, optionally limited to ``partition_dirs``. Missing paths yield no rows."""
    existing_paths = [
        path
        for path in ([root] if partition_dirs is None else partition_dirs)
        if exists(spark, path)
    ]
    if not existing_paths:
        return empty_table(spark, schema)
    return (
        build_reader(spark, schema, fmt)
        .option("basePath", root)
        .load(existing_paths)
        .select(schema.names)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_patterns: Sequence[str]
) -> None:
    if not contains_only(spark, path, ["_*", ".*", *allowed_patterns]):
        raise FileExistsError(
            f"{path} holds something other than an earlier version of this table"
        )


@contextmanager
def _with_concurrent_writers(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` in a new session with concurrent output writers, avoiding the pre-write sort and its spill.

    Spark exposes this only as a session config, and a write fails if the config is unset while it runs. Other threads
    may be writing through the caller's session, so that session is left unchanged.
    """
    spark = df.sparkSession
    view_name = f"adshelf_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in (
        _CONCURRENT_WRITER_SETTINGS | spark.conf.getAll
    ).items() - writer_session.conf.getAll.items():
        # Application-wide configs cannot be set here, and already apply to every session.
        with suppress(AnalysisException):
            writer_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        yield writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _build_writer(
    df: DataFrame, fmt: str, partition_by: Sequence[str], rebalance: bool
) -> DataFrameWriter:
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    options = _CSV_WRITE_OPTIONS if fmt == CSV else {}
    return (
        df.write.format(fmt)
        .mode("overwrite")
        .options(**options)
        .partitionBy(*partition_by)
    )
