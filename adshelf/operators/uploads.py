"""Parse uploaded event CSV files, each with its own header, and validate every file and record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from adshelf.functions.csv_text import split_csv_fields, split_csv_lines, csv_value
from adshelf.operators.logs import with_parsed_date
from adshelf.operators.ranking import top_k
from adshelf.schemas import ADS_LOG

_EVENT_COLUMNS = ["advertiser_id", "product_id", "type", "date"]
_MALFORMED_REASONS = ["broken_quoting", "wrong_field_count"]

# Parsing a record costs far more than shuffling it, so large files are distributed across tasks in chunks.
_RECORDS_PER_CHUNK = 1000


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name. Callers should drop ``body`` first to avoid shuffling it."""
    return top_k(
        uploads, ["file_name"], [desc("received_at"), desc("file_id")], 1
    ).drop("rank")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per record, with typed event columns and any ``file_fault`` or ``record_fault``.

    ``record_no`` is 1-based and ``record`` is the raw line. A file without records yields one row in which
    both are null, so every file appears in the output.
    """
    record_fault = (
        when(isnull("record"), None)
        .when(isnull("fields"), "broken_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
        .when(isnotnull("date_text") & isnull("date"), "bad_date")
        .when(isnull("advertiser_id"), "null_advertiser")
        .when(isnull("product_id"), "null_product")
        .when(isnull("date"), "null_date")
    )
    records = (
        _parse_headers(uploads)
        .select("*", posexplode_outer("records").alias("index", "record"))
        .drop("records")
        .withColumn("chunk", floor(col("index") / _RECORDS_PER_CHUNK))
        .hint("rebalance", "file_id", "chunk")
        .withColumn("fields", explode(array(split_csv_fields(col("record")))))
        .withColumns(
            {
                name: csv_value(try_element_at("fields", f"{name}_at"))
                for name in _EVENT_COLUMNS
            }
        )
    )
    return with_parsed_date(records).select(
        "file_id",
        "log_name",
        "date",
        "advertiser_id",
        "product_id",
        "type",
        (col("index") + 1).alias("record_no"),
        "record",
        "file_fault",
        record_fault.alias("record_fault"),
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's counts of records, malformed records and unparseable dates, and its ``verdict``."""
    file_stats = (
        parse_uploads(uploads)
        .groupBy("file_id", "file_fault")
        .agg(
            count("record").alias("n_records"),
            count_if(col("record_fault").isin(_MALFORMED_REASONS)).alias("n_malformed"),
            count_if(col("record_fault") == "bad_date").alias("n_bad_dates"),
        )
    )
    record_verdict = when(col("n_malformed") > 0, "malformed").when(
        col("n_bad_dates") > 0, "bad_date"
    )
    return file_stats.withColumn(
        "verdict", coalesce("file_fault", record_verdict, lit("ok"))
    ).drop("file_fault")


def _parse_headers(uploads: DataFrame) -> DataFrame:
    """Return each file's ``records``, header field count (``width``) and event column positions (``NAME_at``)."""
    is_ad_log = col("log_name") == ADS_LOG

    def find_column_position(name: str) -> Column:
        position = nullifzero(array_position("header", name)).cast("int")
        return when(is_ad_log, position) if name == "type" else position

    has_missing_column = (
        isnull("advertiser_id_at") | isnull("product_id_at") | isnull("date_at")
    )
    has_missing_column |= is_ad_log & isnull("type_at")
    return (
        uploads.select(
            "file_id", "log_name", split_csv_lines(col("body")).alias("lines")
        )
        .withColumn("header", transform(split_csv_fields(get("lines", 0)), csv_value))
        .withColumns(
            {f"{name}_at": find_column_position(name) for name in _EVENT_COLUMNS}
        )
        .withColumns(
            {
                "width": zeroifnull(array_size("header")),
                "records": F.slice("lines", 2, size("lines")),
                "file_fault": when(size("lines") == 0, "empty").when(
                    has_missing_column, "missing_column"
                ),
            }
        )
        .drop("lines", "header")
    )
