"""Read externally produced CSV files, flagging malformed records instead of trying to repair them."""

import csv
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    trim,
    unix_millis,
    when,
    xxhash64,
)

from adshelf.functions.csv_text import split_csv_fields, unquote_csv_field
from adshelf.schemas import TEXT, table_schema
from adshelf.sources.formats import CSV_READ_OPTIONS

# Trace columns added to every input: the source file and, for malformed records, the error reason and raw text.
FILE, FAULT, RECORD = "_file", "_fault", "_record"
UNNAMED_FIRST_COLUMN = "_c0"


def read_csv_by_header(
    spark: SparkSession, path: str, multiline: bool = False
) -> list[DataFrame]:
    """Read CSV files with all columns as strings, returning one DataFrame per distinct header.

    Spark applies one header to all files in a read, by position, which would silently swap columns in files with a
    different column order. Records with broken quoting or the wrong field count have null data columns, the reason in
    ``_fault`` and the raw text in ``_record``. A quoted line break counts as malformed unless ``multiline`` is set,
    which requires reading each file in a single task.
    """
    read_files = _read_whole_files if multiline else _read_lines
    files_by_header = _group_files_by_header(spark.read.text(path))
    return [
        read_files(spark, files if len(files_by_header) > 1 else [path], header)
        for header, files in files_by_header.items()
    ]


def source_file() -> Column:
    """Return a struct of the source file's ``path`` and a ``version`` hash that changes when the file does.

    Filters on these fields prune whole files.
    """
    modified_ms = unix_millis("_metadata.file_modification_time")
    version = xxhash64("_metadata.file_path", "_metadata.file_size", modified_ms)
    return struct(
        col("_metadata.file_path").alias("path"), version.alias("version")
    ).alias(FILE)


def _read_lines(spark: SparkSession, files: list[str], header: str) -> DataFrame:
    line = col("value")
    names = _parse_column_names(header)
    lines = (
        spark.read.text(files)
        .filter(~line.isin("", header))
        .select(source_file(), line.alias(RECORD))
    )
    records = lines.withColumn("fields", explode(array(split_csv_fields(col(RECORD)))))
    error_reason = when(isnull("fields"), "broken_quoting").when(
        size("fields") != len(names), "wrong_field_count"
    )
    return _select_with_trace_columns(
        records,
        names,
        [unquote_csv_field(get("fields", index)) for index in range(len(names))],
        error_reason,
    )


def _read_whole_files(spark: SparkSession, files: list[str], header: str) -> DataFrame:
    names = _parse_column_names(header)
    fields = [f"field_{index}" for index in range(len(names))]
    options = {
        **CSV_READ_OPTIONS,
        "multiLine": "true",
        "columnPruning": "false",
        "columnNameOfCorruptRecord": RECORD,
    }
    records = (
        spark.read.schema(table_schema(**dict.fromkeys([*fields, RECORD], TEXT)))
        .options(**options)
        .csv(files)
    )
    # Spark disallows queries that reference only the corrupt record column, so reference a data column as well.
    is_malformed = isnotnull(concat(RECORD, coalesce(fields[0], lit(""))))
    error_reason = when(is_malformed, "wrong_field_count")
    return _select_with_trace_columns(
        records.select("*", source_file()), names, list(map(col, fields)), error_reason
    )


def _select_with_trace_columns(
    records: DataFrame, names: list[str], values: list[Column], error_reason: Column
) -> DataFrame:
    columns = [
        when(isnull(FAULT), values[names.index(name)]).alias(name)
        for name in dict.fromkeys(names)
    ]
    corrupt_record = when(isnotnull(FAULT), col(RECORD)).alias(RECORD)
    return records.withColumn(FAULT, error_reason).select(
        *columns, FILE, FAULT, corrupt_record
    )


def _parse_column_names(header: str) -> list[str]:
    return [
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([header])))
    ]


def _group_files_by_header(lines: DataFrame) -> dict[str, list[str]]:
    files = lines.inputFiles()
    first_block_lines = lines.filter(
        (col("_metadata.file_block_start") == 0) & (trim("value") != "")
    )
    if len(files) == 1:
        return {row.value: [unquote(files[0])] for row in first_block_lines.take(1)}
    # Collects one row per file, no more than the file listing Spark already keeps on the driver for any read.
    numbered_lines = first_block_lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line_no")
    )
    files_by_header = defaultdict(list)
    for file, header in (
        numbered_lines.groupBy("file_path").agg(min_by("value", "line_no")).collect()
    ):
        files_by_header[header].append(unquote(file))
    return files_by_header
