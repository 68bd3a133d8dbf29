"""Point lookups on recommendation lists. Each lookup returns exactly one row, even for an unknown key."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, first, lit

from adshelf.functions.lists import comma_joined, timeline, timeline_as_map
from adshelf.operators.lists import (
    exclusive_overlap,
    overlap,
    collect_product_arrays,
    filter_recent_lists,
    filter_lists,
)
from adshelf.schemas import LOOKBACK_DAYS


def lookup_list(
    lists: DataFrame, advertiser_id: str, day: date, modelo: str
) -> DataFrame:
    """Return one list as comma-separated ``products``, which is null if the list does not exist."""
    matches = collect_product_arrays(filter_lists(lists, advertiser_id, day, modelo))
    return matches.agg(
        *_literal_columns(advertiser_id=advertiser_id, date=day, modelo=modelo),
        _first_list_as_text(),
    )


def lookup_overlap(lists: DataFrame, advertiser_id: str, day: date) -> DataFrame:
    """Return the comma-separated ``products`` listed by both models for one advertiser-day; null if there are none."""
    matches = overlap(filter_lists(lists, advertiser_id, day))
    return matches.agg(
        *_literal_columns(advertiser_id=advertiser_id, date=day), _first_list_as_text()
    )


def lookup_sorted_overlap(lists: DataFrame, advertiser_id: str, day: date) -> DataFrame:
    """Return the sorted product ids listed by both models and no other for one advertiser-day; empty if none."""
    matches = exclusive_overlap(filter_lists(lists, advertiser_id, day))
    products = coalesce(first("product_id_list"), array()).alias("product_id_list")
    return matches.agg(
        *_literal_columns(advertiser_id=advertiser_id, date=day), products
    )


def lookup_history(
    lists: DataFrame,
    advertiser_id: str,
    day: date,
    modelo: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one advertiser's recent lists as ``results``, a map from date to products; empty if there are none."""
    matches = collect_product_arrays(
        filter_recent_lists(
            filter_lists(lists, advertiser_id, modelo=modelo), day, lookback_days
        )
    )
    results = timeline_as_map(timeline("products"), "products").alias("results")
    return matches.agg(
        *_literal_columns(advertiser_id=advertiser_id, modelo=modelo), results
    )


def query_lists(
    lists: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query with ``lists`` exposed as the table ``recommendations``.

    Values are bound to ``:name`` or ``?`` markers and never interpolated into the SQL. The table name is a CTE scoped
    to this query, so it does not conflict with concurrent callers or the session's existing views.
    """
    spark = lists.sparkSession
    view_name = f"lists_{uuid.uuid4().hex}"
    query = f"WITH recommendations AS (SELECT * FROM {view_name}) (\n{statement.strip().rstrip(';')}\n)"
    # Dropping a view uncaches its plan. The no-op filter makes the plan distinct, preserving the caller's cache.
    lists.filter(lit(True)).createTempView(view_name)
    try:
        return spark.sql(
            query,
            args=(
                dict(parameters)
                if isinstance(parameters, Mapping)
                else list(parameters or [])
            ),
        )
    finally:
        spark.catalog.dropTempView(view_name)


def _literal_columns(**values: Any) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]


def _first_list_as_text() -> Column:
    return comma_joined(first("products")).alias("products")
