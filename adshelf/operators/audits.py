"""Data quality reports on the inputs and the published lists."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    month,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from adshelf.functions.dates import detect_date_format, parse_day
from adshelf.operators.counts import count_traffic
from adshelf.operators.joins import flag_matches, skew_safe_join
from adshelf.operators.logs import is_view, filter_valid_rows
from adshelf.schemas import (
    ADVERTISER_DAY,
    CTR_MODEL,
    LIST_KEY,
    LIST_LENGTH,
    MODELS,
    VIEWS_MODEL,
)

# An advertiser id is 20 uppercase alphanumeric characters.
ADVERTISER_ID_PATTERN = r"\A[A-Z0-9]{20}\z"


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the data type, row count and non-null count of every column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(dtype).alias("dtype"),
                count("*").alias("n_rows"),
                count(column).alias("non_null"),
            )
            for column, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("facts")).select(inline("facts"))

    return reduce(
        DataFrame.unionByName, [profile_table(name, df) for name, df in tables.items()]
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, so the result does not depend on the file layout."""
    first_rows = df.orderBy(*[asc_nulls_last(column) for column in df.columns]).limit(n)
    # The limit produces a single sorted partition, so these ids are consecutive from 0.
    return first_rows.select((monotonically_increasing_id() + 1).alias("position"), "*")


def audit_active_list(active: DataFrame) -> DataFrame:
    """Return one row per listed advertiser, with its entry count and whether its id is well formed."""
    entries = (
        active.dropna(subset="advertiser_id")
        .groupBy("advertiser_id")
        .agg(count("*").alias("n_entries"))
    )
    return entries.withColumn(
        "well_formed", col("advertiser_id").rlike(ADVERTISER_ID_PATTERN)
    )


def audit_date_formats(logs: DataFrame) -> DataFrame:
    """Report the date formats in each log and how many rows a month-first parser would read as the wrong date."""
    text = col("date").cast("string")
    day = col("day")
    is_ambiguous = (
        (col("form") == "day_first")
        & (dayofmonth(day) <= 12)
        & (dayofmonth(day) != month(day))
    )
    date_counts = (
        logs.groupBy("log_name", "date")
        .count()
        .withColumns({"form": detect_date_format(text), "day": parse_day(text)})
    )
    return date_counts.groupBy("log_name", "form").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_ambiguous, col("count")).otherwise(0)).alias("n_ambiguous"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def arrival_delays(logs: DataFrame) -> DataFrame:
    """Compute a histogram of arrival delays in days for each log, with the cumulative share of rows received."""
    delay = (
        datediff(col("received_at").cast("date"), "date")
        .cast("long")
        .alias("delay_days")
    )
    histogram = (
        filter_valid_rows(logs)
        .groupBy("log_name", delay)
        .agg(count("*").alias("n_rows"))
    )
    log_window = Window.partitionBy("log_name")
    cumulative_rows = F.sum("n_rows").over(log_window.orderBy("delay_days"))
    return histogram.withColumn(
        "cumulative_share", cumulative_rows / F.sum("n_rows").over(log_window)
    )


def audit_activity(logs: DataFrame, active: DataFrame) -> DataFrame:
    """Reconcile the active list with the logs, labeling each advertiser ``active``, ``silent`` or ``unlisted``."""
    traffic = _rows_per_advertiser(logs)
    listed = (
        active.select("advertiser_id")
        .dropna()
        .distinct()
        .withColumn("listed", lit(True))
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("first_day"), "silent")
        .otherwise("active")
    )
    return traffic.join(listed, "advertiser_id", "full").select(
        "advertiser_id",
        status.alias("status"),
        zeroifnull("ad_rows").alias("ad_rows"),
        zeroifnull("view_rows").alias("view_rows"),
        "first_day",
        "last_day",
    )


def find_near_miss_ids(logs: DataFrame, active: DataFrame) -> DataFrame:
    """Find unlisted ids in the logs that match a listed id after trimming and uppercasing, with their row counts.

    Ids are matched exactly everywhere else, so this traffic is silently dropped. If several listed ids match,
    ``listed_id`` is the smallest.
    """
    normalized_id = upper(trim("advertiser_id")).alias("folded_id")
    listed = active.groupBy(normalized_id).agg(
        F.min("advertiser_id").alias("listed_id")
    )
    unlisted = _rows_per_advertiser(logs).join(
        active.select("advertiser_id").distinct(), "advertiser_id", "left_anti"
    )
    near_misses = skew_safe_join(
        unlisted.select("*", normalized_id), listed, ["folded_id"]
    )
    return near_misses.select(
        "advertiser_id", "listed_id", "ad_rows", "view_rows", "first_day", "last_day"
    )


def find_missing_lists(
    logs: DataFrame, active: DataFrame, lists: DataFrame
) -> DataFrame:
    """Find active advertisers that have events for a model but no list on a day that model was published.

    Backfill only detects days that are missing entirely; this detects gaps within published days.
    """
    daily = count_traffic(logs, active, by=ADVERTISER_DAY)
    model_counts = daily.withColumns(
        {CTR_MODEL: col("clicks") + col("impressions"), VIEWS_MODEL: col("views")}
    )
    expected = model_counts.unpivot(
        ADVERTISER_DAY, MODELS, "modelo", "n_events"
    ).filter(col("n_events") > 0)
    published = lists.select(*LIST_KEY).distinct()
    missing = expected.join(published, LIST_KEY, "left_anti")
    return skew_safe_join(
        missing, published.select("date", "modelo").distinct(), ["date", "modelo"]
    )


def audit_lists(lists: DataFrame, active: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Find lists with over ``k`` products, duplicates, an inactive advertiser or no list from the other model."""
    sizes = lists.groupBy(*LIST_KEY).agg(
        count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
    )
    violations = {
        "too_long": col("n_products") > k,
        "has_repeats": col("n_rows") > col("n_products"),
        "inactive": ~col("listed"),
        "only_model": count("*").over(Window.partitionBy(*ADVERTISER_DAY)) == 1,
    }
    flagged = (
        flag_matches(sizes, active, ["advertiser_id"], "listed")
        .withColumns(violations)
        .drop("listed")
    )
    return flagged.filter(greatest(*violations))


def _rows_per_advertiser(logs: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(logs)
        .groupBy("advertiser_id")
        .agg(
            count_if(~is_view()).alias("ad_rows"),
            count_if(is_view()).alias("view_rows"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )
