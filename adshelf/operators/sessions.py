"""Sessionization of each advertiser's events into intervals separated by an inactivity gap.

An interval is a row of advertiser_id, first_at, last_at and n_rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    hour,
    lit,
    make_dt_interval,
)

from adshelf.operators.logs import filter_active

SESSION_GAP_HOURS = 6


def aggregate_event_intervals(
    log: DataFrame, active: DataFrame | None = None, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Aggregate events into one interval per advertiser and time bucket.

    A bucket spans at most ``gap_hours``, so it cannot contain a session break, and even busy feeds have few per day.
    """
    received_at = col("received_at")
    buckets = log.groupBy(
        "advertiser_id", received_at.cast("date"), floor(hour(received_at) / gap_hours)
    ).agg(
        F.min(received_at).alias("first_at"),
        F.max(received_at).alias("last_at"),
        count("*").alias("n_rows"),
    )
    return filter_active(
        buckets.select("advertiser_id", "first_at", "last_at", "n_rows"), active
    )


def merge_intervals(
    intervals: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge each advertiser's intervals that overlap or are at most ``gap_hours`` apart."""
    window = Window.partitionBy("advertiser_id").orderBy("first_at", "last_at")
    timeout_at = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + hours_interval(gap_hours)
    return (
        intervals.withColumn("after_pause", col("first_at") > timeout_at)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("advertiser_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session")
    )


def drop_contained_intervals(intervals: DataFrame) -> DataFrame:
    """Drop intervals contained in another interval. For identical bounds, keep the one with the largest ``n_rows``."""
    window = Window.partitionBy("advertiser_id").orderBy(
        "first_at", desc("last_at"), desc("n_rows")
    )
    covered = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("last_at")
    return (
        intervals.withColumn("covered", coalesce(covered, lit(False)))
        .filter(~col("covered"))
        .drop("covered")
    )


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(lit(0), lit(hours))
