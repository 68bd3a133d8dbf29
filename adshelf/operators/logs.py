"""Date parsing, validation and filtering for raw event logs.

Identical rows represent separate events, so events are never deduplicated here.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    try_to_date,
    when,
)

from adshelf.functions.dates import format_iso_date, date_range_prefilter, parse_day
from adshelf.operators.joins import replicated_join, skew_safe_join
from adshelf.schemas import ADS_LOG, CLICK, DATE, IMPRESSION, TEXT, VIEWS_LOG


def union_logs(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Union the ad and view logs, recording each row's source in ``log_name``. Views have a null ``type``."""
    if _has_parsed_dates(ads) != _has_parsed_dates(views):
        ads = with_parsed_date(ads)
        views = with_parsed_date(views)
    tagged_ads = ads.select(lit(ADS_LOG).alias("log_name"), "*")
    return tagged_ads.unionByName(
        views.withColumn("log_name", lit(VIEWS_LOG)), allowMissingColumns=True
    )


def with_parsed_date(
    log: DataFrame, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the ``date`` column and keep the original string as ``date_text``.

    The three default formats are accepted unless ``pattern`` specifies another. Unparseable values become null,
    or fail the job if ``strict`` is set. Dates that are already parsed are left unchanged.
    """
    if _has_parsed_dates(log):
        return (
            log
            if "date_text" in log.columns
            else log.withColumn("date_text", format_iso_date(col("date")))
        )
    raw = col("date_text")
    parsed = parse_day(raw) if pattern is None else try_to_date(raw, pattern)
    if strict:
        parsed = coalesce(
            parsed,
            when(raw.isNotNull(), raise_error(concat(lit("Unreadable date: "), raw))),
        )
    # The explode stops Spark from inlining the expression and parsing the date again in every downstream filter.
    return log.withColumnRenamed("date", "date_text").withColumn(
        "date", explode(array(parsed))
    )


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Keep rows with non-null advertiser and product ids and a parseable date."""
    rows_with_ids = log.filter(
        col("advertiser_id").isNotNull() & col("product_id").isNotNull()
    )
    return (
        with_parsed_date(rows_with_ids)
        .filter(col("date").isNotNull())
        .drop("date_text")
    )


def filter_undated_rows(log: DataFrame) -> DataFrame:
    """Return rows with a missing or unparseable date, preserving their original values."""
    undated = with_parsed_date(log).filter(col("date").isNull())
    return undated.withColumn("date", col("date_text")).select(*log.columns)


def with_rejects(logs: DataFrame) -> DataFrame:
    """Parse unioned logs and add ``reject``: a struct of raw columns and ``reason`` for undated rows, otherwise null.

    Each reject has a unique id, so an aggregation that also groups by ``reject`` preserves every rejected row.
    """
    fault, record = (
        col(name) if name in logs.columns else lit(None).cast(TEXT)
        for name in ("fault", "record")
    )
    reason = coalesce(
        fault, when(isnull("date_text"), "null_date").otherwise("bad_date")
    )
    event_cols = [
        "log_name",
        "advertiser_id",
        "product_id",
        "type",
        col("date_text").alias("date"),
        "received_at",
    ]
    reject = struct(
        *event_cols, record.alias("record"), reason.alias("reason"), "serial"
    )
    numbered = with_parsed_date(logs).withColumn(
        "serial", monotonically_increasing_id()
    )
    return numbered.withColumn("reject", when(isnull("date"), reject)).drop("serial")


def filter_by_date_range(log: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive date range. Out-of-range rows are dropped at the scan, before parsing."""
    if not _has_parsed_dates(log):
        log = log.filter(date_range_prefilter(col("date"), start_date, end_date))
    return (
        with_parsed_date(log)
        .filter(col("date").between(start_date, end_date))
        .drop("date_text")
    )


def filter_by_dates(log: DataFrame, dates: Collection[date]) -> DataFrame:
    """Keep rows whose date is in ``dates``."""
    in_range = (
        filter_by_date_range(log, min(dates), max(dates))
        if dates
        else with_parsed_date(log).drop("date_text")
    )
    return in_range.filter(col("date").isin(list(dates)))


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates to the driver, oldest first. The result is small: at most one value per day."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def filter_active(df: DataFrame, active: DataFrame | None) -> DataFrame:
    """Keep rows for the advertisers in ``active``, or all rows if it is ``None``.

    Apply this to aggregated counts where possible. Spark pushes the join below the aggregation if ``active`` is
    small enough to broadcast; otherwise only the counts are shuffled.
    """
    if active is None:
        return df
    return skew_safe_join(
        df, active.select("advertiser_id"), ["advertiser_id"], "left_semi"
    )


def filter_advertisers(df: DataFrame, advertiser_ids: Iterable[str]) -> DataFrame:
    """Filter by a short list of literal advertiser ids."""
    return df.filter(col("advertiser_id").isin(sorted(set(advertiser_ids))))


def mark_active(df: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``is_active`` to events or product counts, handling advertiser skew even without adaptive execution."""
    active_ids = (
        active.select("advertiser_id").distinct().withColumn("is_active", lit(True))
    )
    salt_by = struct(
        *[name for name in ("product_id", "date", "received_at") if name in df.columns]
    )
    joined = replicated_join(df, active_ids, ["advertiser_id"], salt_by, "left")
    return joined.withColumn("is_active", isnotnull("is_active"))


def filter_rows_to_stage(log: DataFrame, active: DataFrame) -> DataFrame:
    """Keep rows for active advertisers, plus all undated rows so that they can be quarantined."""
    return (
        mark_active(with_parsed_date(log), active)
        .filter(isnull("date") | col("is_active"))
        .drop("is_active")
    )


def with_invalid_reason(logs: DataFrame) -> DataFrame:
    """Parse unioned logs and add each row's first validation failure as ``reason``, or null if the row is valid."""
    reason = (
        when(col("advertiser_id").isNull(), "null_advertiser")
        .when(col("product_id").isNull(), "null_product")
        .when(col("date_text").isNull(), "null_date")
        .when(col("date").isNull(), "bad_date")
        .when(is_view() | is_click_or_impression(), None)
        .otherwise("bad_type")
    )
    return with_parsed_date(logs).withColumn("reason", reason)


def is_view() -> Column:
    """Return a predicate that matches product views in the unioned logs."""
    return col("log_name") == VIEWS_LOG


def is_click_or_impression() -> Column:
    """Return a predicate that matches the valid ad event types, click and impression."""
    return col("type").isin(CLICK, IMPRESSION)


def _has_parsed_dates(log: DataFrame) -> bool:
    return log.schema["date"].dataType == DATE
