"""Precompute the service's responses as JSON documents for all advertisers.

Both builders return the columns endpoint, advertiser_id, modelo and document. The JSON field names are part of
the service's API contract.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from adshelf.functions.dates import format_iso_date
from adshelf.functions.lists import comma_joined, json_object, timeline_as_map
from adshelf.operators.changes import count_new_products, rank_by_size_variation
from adshelf.operators.lists import (
    enumerate_advertisers,
    exclusive_overlap,
    collect_list_history,
    overlap,
    collect_product_arrays,
    filter_lists,
)
from adshelf.operators.requests import (
    HISTORY,
    OVERLAP,
    RECOMMENDATION,
    STATS,
    VARIATIONS,
)
from adshelf.schemas import ADVERTISER_DAY

BOTH_MODELS = "both"
SORTED_OVERLAP = "sorted_overlap"
SIZE_VARIATIONS = "size_variations"


def build_lookup_documents(lists: DataFrame, day: date) -> DataFrame:
    """Build the per-advertiser responses for ``day``: recommendation lists, model overlap and history."""
    day_lists = filter_lists(lists, day=day)
    advertiser_id = col("advertiser_id")
    products_doc = json_object(
        advertiser_id=advertiser_id,
        date=format_iso_date(col("date")),
        products=comma_joined(col("products")),
    )
    history_doc = json_object(
        advertiser_id=advertiser_id,
        modelo=col("modelo"),
        results=timeline_as_map(col("results"), "products"),
    )
    overlaps = (
        day_lists.select(*ADVERTISER_DAY)
        .distinct()
        .join(overlap(day_lists), ADVERTISER_DAY, "left")
    )
    endpoint_dfs = [
        _to_documents(collect_product_arrays(day_lists), RECOMMENDATION, products_doc),
        _to_documents(_with_both_models_label(overlaps), OVERLAP, products_doc),
        _to_documents(collect_list_history(lists, day), HISTORY, history_doc),
    ]
    return reduce(DataFrame.unionByName, endpoint_dfs)


def build_report_documents(lists: DataFrame, day: date) -> DataFrame:
    """Build the array-valued responses: advertisers, new products, list size changes and the sorted overlap.

    These arrays grow with the number of advertisers, so each element is a separate document. Its first field,
    ``position``, gives its order in the array.
    """
    advertiser_id = col("advertiser_id")
    modelo = col("modelo")
    build_element = partial(json_object, position=col("position"))
    advertiser_doc = build_element(advertiser_id=advertiser_id)
    new_products_doc = build_element(
        modelo=modelo, advertiser=advertiser_id, variacion_en_productos=col("n_new")
    )
    size_changes_doc = build_element(
        modelo=modelo,
        advertiser_id=advertiser_id,
        variaciones=timeline_as_map(col("variations"), "change"),
        total_variaciones=col("total"),
    )
    overlap_doc = build_element(
        fecha=format_iso_date(col("date")),
        advertiser_id=advertiser_id,
        product_id_list=col("product_id_list"),
    )
    overlaps = exclusive_overlap(filter_lists(lists, day=day)).withColumn(
        "position", lit(1)
    )
    endpoint_dfs = [
        _to_documents(
            _with_both_models_label(enumerate_advertisers(lists)),
            STATS,
            advertiser_doc,
            "position",
        ),
        _to_documents(
            count_new_products(lists, day=day), VARIATIONS, new_products_doc, "position"
        ),
        _to_documents(
            rank_by_size_variation(lists), SIZE_VARIATIONS, size_changes_doc, "position"
        ),
        _to_documents(
            _with_both_models_label(overlaps), SORTED_OVERLAP, overlap_doc, "position"
        ),
    ]
    return reduce(DataFrame.unionByName, endpoint_dfs)


def _to_documents(
    df: DataFrame, endpoint: str, document: Column, *extra_columns: str
) -> DataFrame:
    return df.select(
        lit(endpoint).alias("endpoint"),
        "advertiser_id",
        "modelo",
        *extra_columns,
        document.alias("document")
    )


def _with_both_models_label(df: DataFrame) -> DataFrame:
    return df.withColumn("modelo", lit(BOTH_MODELS))
