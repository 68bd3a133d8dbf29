"""Aggregate log events into counts.

Nearly every job starts here. Map-side partial aggregation limits a hot product to one shuffled row per task and
day, regardless of its event count. All functions take raw logs and skip invalid rows.
If ``active`` is given, only those advertisers are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from adshelf.operators.logs import (
    is_click_or_impression,
    is_view,
    filter_active,
    filter_valid_rows,
    with_rejects,
)
from adshelf.schemas import CLICK, IMPRESSION, PRODUCT_DAY


def event_predicates() -> dict[str, Column]:
    """Map each count column name to the predicate that selects its rows from the unioned logs."""
    return {
        "clicks": col("type") == CLICK,
        "impressions": col("type") == IMPRESSION,
        "views": is_view(),
    }


def filter_countable_events(logs: DataFrame) -> DataFrame:
    """Filter the unioned logs to valid clicks, impressions and views."""
    return filter_valid_rows(logs).filter(is_view() | is_click_or_impression())


def count_ad_events(
    ads: DataFrame, active: DataFrame | None = None, by: Sequence[str] = PRODUCT_DAY
) -> DataFrame:
    """Count ``clicks`` and ``impressions`` for each group that has either; a missing count is 0."""
    events = filter_valid_rows(ads).filter(is_click_or_impression())
    return filter_active(
        events.groupBy(*by).agg(*_count_aggregates("clicks", "impressions")), active
    )


def count_views(
    views: DataFrame, active: DataFrame | None = None, by: Sequence[str] = PRODUCT_DAY
) -> DataFrame:
    """Count ``views`` for each group that has at least one."""
    return filter_active(
        filter_valid_rows(views).groupBy(*by).agg(count("*").alias("views")), active
    )


def count_traffic(
    logs: DataFrame, active: DataFrame | None = None, by: Sequence[str] = PRODUCT_DAY
) -> DataFrame:
    """Count ``clicks``, ``impressions`` and ``views`` in the unioned logs, with one shuffle and no join."""
    return filter_active(
        filter_countable_events(logs)
        .groupBy(*by)
        .agg(*_count_aggregates("clicks", "impressions", "views")),
        active,
    )


def count_traffic_with_rejects(logs: DataFrame) -> DataFrame:
    """Count traffic per product-day and, in the same scan, emit one ``reject`` row for each row with a null date."""
    is_countable = (
        isnotnull("advertiser_id")
        & isnotnull("product_id")
        & (is_view() | is_click_or_impression())
    )
    events = with_rejects(logs).filter(isnull("date") | is_countable)
    return events.groupBy(*PRODUCT_DAY, "reject").agg(
        *_count_aggregates("clicks", "impressions", "views")
    )


def count_event_types(ads: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Compute ``n_events`` per product-day and raw event type, so misspelled types are visible."""
    events = filter_valid_rows(ads).filter(col("type").isNotNull())
    return filter_active(
        events.groupBy(*PRODUCT_DAY, "type").agg(count("*").alias("n_events")), active
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def _count_aggregates(*names: str) -> list[Column]:
    predicates = event_predicates()
    return [count_if(predicates[name]).alias(name) for name in names]
