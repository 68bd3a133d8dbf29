"""Correct published lists to account for late-arriving log rows.

Typically, call :func:`find_days_with_late_rows`, then :func:`count_by_arrival` on those days' rows, then
:func:`refresh_late_days`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    nullifzero,
    posexplode,
    struct,
    transform,
)

from adshelf.functions.dates import add_hours
from adshelf.functions.lists import products_by_rank
from adshelf.operators.counts import filter_countable_events, event_predicates
from adshelf.operators.logs import collect_distinct_dates, filter_active
from adshelf.operators.models import (
    ADVERTISER_LIST_KEYS,
    build_recommendations_from_counts,
)
from adshelf.schemas import (
    ADVERTISER_PRODUCT,
    LIST_KEY,
    LIST_LENGTH,
    TIMESTAMP_NTZ,
    PRODUCT_DAY,
)
from adshelf.sources.day_tables import ListStore
from adshelf.sources.inputs import MissingColumnError
from adshelf.sources.scratch import materialize

# A day's lists are built at 06:00 the next day; rows received at or after that cutoff are late.
DEADLINE_HOURS = 30


def find_days_with_late_rows(
    logs: DataFrame,
    received_from: date | None = None,
    deadline_hours: int = DEADLINE_HOURS,
) -> list[date]:
    """Return the days with late rows. If ``received_from`` is set, rows received earlier are skipped at the scan.

    A null ``received_at`` counts as on time. Raises ``MissingColumnError`` if it is null in every row of non-empty
    logs, since late rows could not be detected.
    """
    if logs.filter(isnotnull("received_at")).isEmpty() and not logs.isEmpty():
        raise MissingColumnError(
            "the logs have no received_at, so late rows cannot be told from others"
        )
    if received_from is not None:
        logs = logs.filter(col("received_at") >= lit(received_from).cast(TIMESTAMP_NTZ))
    return collect_distinct_dates(
        filter_countable_events(logs).filter(_is_late(deadline_hours))
    )


def count_by_arrival(
    logs: DataFrame, active: DataFrame, deadline_hours: int = DEADLINE_HOURS
) -> DataFrame:
    """Count clicks, impressions and views per product-day, with the late-arriving counts in ``late_*`` columns.

    The result is materialized so downstream steps do not rescan the logs. It is sorted by advertiser and product,
    which keeps files small when they hold too many IDs for Parquet's dictionary encoding.
    """
    predicates = event_predicates()
    total_aggs = [
        count_if(predicate).alias(name) for name, predicate in predicates.items()
    ]
    late_aggs = [
        count_if(predicate & col("is_late")).alias(f"late_{name}")
        for name, predicate in predicates.items()
    ]
    events = filter_countable_events(logs).withColumn(
        "is_late", _is_late(deadline_hours)
    )
    counts = filter_active(
        events.groupBy(*PRODUCT_DAY).agg(*total_aggs, *late_aggs), active
    )
    return materialize(counts.sortWithinPartitions(*ADVERTISER_PRODUCT))


def publish_on_time_lists(
    counts: DataFrame, store: ListStore, k: int = LIST_LENGTH
) -> None:
    """Overwrite the store with lists built from on-time rows only, reproducing the nightly runs."""
    on_time_counts = counts.withColumns(
        {name: col(name) - col(f"late_{name}") for name in event_predicates()}
    )
    store.replace_all(
        _repartition_and_explode(_build_list_arrays(on_time_counts, k)), rebalance=False
    )


def refresh_late_days(
    counts: DataFrame, store: ListStore, k: int = LIST_LENGTH
) -> DataFrame:
    """Rebuild the days that received late rows and return the products whose rank differs from the stored rank.

    Only changed days are rewritten, so a rerun is a no-op and returns no rows.
    Lists are compared as arrays in the task that ranks them, which avoids a shuffle by product.
    """
    late_days = collect_distinct_dates(
        counts.filter(greatest(*[f"late_{name}" for name in event_predicates()]) > 0)
    )
    rebuilt = _build_list_arrays(counts.filter(col("date").isin(late_days)), k)
    old_entries = collect_list(struct("product_id", "rank")).alias("old")
    joined = (
        store.read(late_days)
        .groupBy(*ADVERTISER_LIST_KEYS)
        .agg(old_entries)
        .join(rebuilt, ADVERTISER_LIST_KEYS, "full")
    )
    rank_changes = _rank_changes(
        coalesce("old", array()), coalesce("products", array())
    )
    compared = materialize(
        joined.select(*LIST_KEY, "products", rank_changes.alias("moves"))
    )

    changes = compared.select(*LIST_KEY, inline("moves"))
    if changed_days := collect_distinct_dates(changes):
        corrected = compared.filter(col("date").isin(changed_days))
        store.replace_days(
            _repartition_and_explode(corrected), changed_days, rebalance=False
        )
    return changes


def _build_list_arrays(counts: DataFrame, k: int) -> DataFrame:
    """Build both models' lists as one row per list, with up to ``k`` ``products`` in rank order."""
    return (
        build_recommendations_from_counts(counts, k)
        .groupBy(*ADVERTISER_LIST_KEYS)
        .agg(products_by_rank().alias("products"))
    )


def _repartition_and_explode(lists: DataFrame) -> DataFrame:
    """Rebalance lists by date and model to match the store's partitioning, then explode to one row per entry."""
    entries = lists.hint("rebalance", "date", "modelo").select(
        "*", posexplode("products").alias("at", "product_id")
    )
    return entries.withColumn("rank", col("at").cast("long") + 1)


def _rank_changes(old_entries: Column, new_products: Column) -> Column:
    """Return the products whose rank differs between ``old_entries`` and ``new_products``, with both ranks."""

    def pair_ranks(product: Column, old_rank: Column) -> Column:
        new_rank = nullifzero(array_position(new_products, product))
        return struct(
            product.alias("product_id"),
            old_rank.alias("old_rank"),
            new_rank.alias("new_rank"),
        )

    existing = transform(
        old_entries, lambda entry: pair_ranks(entry["product_id"], entry["rank"])
    )
    added = transform(
        array_except(new_products, old_entries["product_id"]),
        lambda product: pair_ranks(product, lit(None).cast("long")),
    )
    return F.filter(
        concat(existing, added),
        lambda entry: ~entry["old_rank"].eqNullSafe(entry["new_rank"]),
    )


def _is_late(deadline_hours: int) -> Column:
    return col("received_at") >= add_hours(col("date"), deadline_hours)
