"""Batch queries over recommendation lists, computed for all keys at once.

``lists`` is any DataFrame with date, advertiser_id, modelo, product_id and rank. Ranks only define the order, so they
may have gaps, and a product duplicated within a list keeps its best rank. Entries are always deduplicated before
a list is collected, which limits a task's memory use to the one result it is building. Lists and overlaps can also
be built from a source without ranks, such as a database table, in which case products are ordered by id.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    min_by,
    size,
    sort_array,
    when,
)

from adshelf.functions.lists import comma_joined, products_by_rank, timeline
from adshelf.operators.ranking import (
    top_k_products,
    renumber_consecutively,
    add_row_numbers,
    top_k,
)
from adshelf.schemas import (
    ADVERTISER_DAY,
    ADVERTISER_MODEL,
    CTR_MODEL,
    LIST_ENTRY_KEY,
    LIST_EXPORT,
    LIST_KEY,
    LIST_LENGTH,
    LOOKBACK_DAYS,
    MODELS,
    PRODUCT_DAY,
    RECOMMENDATIONS,
    VIEWS_MODEL,
)


def filter_lists(
    lists: DataFrame,
    advertiser_id: str | None = None,
    day: date | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Filter by the given keys; an omitted key matches all rows. Values are treated as literals, never as SQL."""
    for column, value in (
        ("advertiser_id", advertiser_id),
        ("date", day),
        ("modelo", modelo),
    ):
        if value is not None:
            lists = lists.filter(col(column) == value)
    return lists


def deduplicate_entries(lists: DataFrame) -> DataFrame:
    """Deduplicate the products in each list, keeping the best rank."""
    return lists.groupBy(*LIST_ENTRY_KEY).agg(F.min(_rank_column(lists)).alias("rank"))


def with_true_ranks(lists: DataFrame) -> DataFrame:
    """Deduplicate each list and assign consecutive ranks from 1, as in stored recommendations."""
    return renumber_consecutively(deduplicate_entries(lists), LIST_KEY, "rank").select(
        RECOMMENDATIONS.names
    )


def with_row_numbers(lists: DataFrame) -> DataFrame:
    """Convert to the export schema, with a zero-based ``row_no`` ordered by model, day, advertiser and rank."""
    numbered = add_row_numbers(lists, ["modelo", "date", "advertiser_id", "rank"])
    return numbered.withColumn("row_no", col("position") - 1).select(LIST_EXPORT.names)


def list_sizes(lists: DataFrame) -> DataFrame:
    """Count the distinct products in each list as ``n_products``."""
    return lists.groupBy(*LIST_KEY).agg(
        count_distinct("product_id").alias("n_products")
    )


def collect_product_arrays(lists: DataFrame) -> DataFrame:
    """Return one row per list, with its ``products`` as an array in rank order."""
    return (
        deduplicate_entries(lists)
        .groupBy(*LIST_KEY)
        .agg(products_by_rank().alias("products"))
    )


def collect_product_sets(lists: DataFrame) -> DataFrame:
    """Return one row per list, with its distinct ``products`` sorted by id, for sources without ranks."""
    return lists.groupBy(*LIST_KEY).agg(
        sort_array(collect_set("product_id")).alias("products")
    )


def format_product_lists(df: DataFrame) -> DataFrame:
    """Convert the ``products`` array to a comma-separated string and add ``n_products``."""
    products = col("products")
    return df.withColumn("n_products", size(products).cast("long")).withColumn(
        "products", comma_joined(products)
    )


def filter_recent_lists(
    lists: DataFrame, day: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the lists for ``day`` and the preceding ``lookback_days`` days."""
    return lists.filter(col("date").between(day - timedelta(days=lookback_days), day))


def collect_list_history(
    lists: DataFrame, day: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Collect recent lists per advertiser and model into ``results``, oldest first, omitting days without a list."""
    recent = collect_product_arrays(filter_recent_lists(lists, day, lookback_days))
    return recent.groupBy(*ADVERTISER_MODEL).agg(timeline("products").alias("results"))


def enumerate_advertisers(lists: DataFrame) -> DataFrame:
    """Number the distinct advertisers in id order and add their total count as ``n_advertisers``."""
    return add_row_numbers(
        lists.select("advertiser_id").distinct(),
        ["advertiser_id"],
        total="n_advertisers",
    )


def advertiser_summary(lists: DataFrame) -> DataFrame:
    """Return the date range and the distinct day and product counts per advertiser and model."""
    return lists.groupBy(*ADVERTISER_MODEL).agg(
        count_distinct("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct("product_id").alias("n_products"),
    )


def with_combined_key(lists: DataFrame) -> DataFrame:
    """Concatenate both ids into ``advertiser_product``. For export only: without a separator, values can collide."""
    return lists.withColumn("advertiser_product", concat("advertiser_id", "product_id"))


def overlap(lists: DataFrame) -> DataFrame:
    """Return the ``products`` listed by both models per advertiser-day in CTR rank order, omitting empty overlaps."""
    shared = (
        _pivot_model_ranks(lists)
        .filter(_in_both_models())
        .withColumnRenamed("ctr_rank", "rank")
    )
    return shared.groupBy(*ADVERTISER_DAY).agg(products_by_rank().alias("products"))


def exclusive_overlap(lists: DataFrame) -> DataFrame:
    """Return the products listed by both models and no other model per advertiser-day, sorted by id."""
    modelo = col("modelo")
    in_both_only = (
        bool_or(modelo == CTR_MODEL)
        & bool_or(modelo == VIEWS_MODEL)
        & bool_and(modelo.isin(MODELS))
    )
    return (
        lists.groupBy(*PRODUCT_DAY)
        .agg(in_both_only.alias("qualifies"))
        .filter("qualifies")
        .groupBy(*ADVERTISER_DAY)
        .agg(sort_array(collect_list("product_id")).alias("product_id_list"))
    )


def model_agreement(lists: DataFrame) -> DataFrame:
    """Compute agreement metrics between the two models per advertiser, over the days on which both have a list."""
    daily_stats = (
        _pivot_model_ranks(lists)
        .groupBy(*ADVERTISER_DAY)
        .agg(
            count_if(_in_both_models()).alias("in_both"),
            count("*").alias("in_either"),
            F.min("ctr_rank").alias("ctr_rank"),
            F.min("views_rank").alias("views_rank"),
            min_by("views_rank", "ctr_rank").alias("views_rank_of_ctr_top"),
        )
        .filter(_in_both_models())
    )
    return daily_stats.groupBy("advertiser_id").agg(
        count("*").alias("n_days"),
        F.sum("in_both").alias("n_shared"),
        avg(col("in_both") / col("in_either")).alias("mean_jaccard"),
        count_if(col("views_rank_of_ctr_top") == col("views_rank")).alias("n_same_top"),
    )


def blend_models(lists: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Blend both models' lists per advertiser-day by Borda count: rank 1 scores ``k`` points and rank ``k`` one."""
    ranked = top_k(
        deduplicate_entries(lists.filter(col("modelo").isin(MODELS))),
        LIST_KEY,
        ["rank"],
        k,
        name="place",
    )
    points = ranked.groupBy(*PRODUCT_DAY).agg(
        F.sum(k + 1 - col("place")).alias("points"), count("*").alias("n_models")
    )
    blended = top_k_products(points, ADVERTISER_DAY, col("points"), k)
    return blended.select(*ADVERTISER_DAY, "rank", "product_id", "points", "n_models")


def _pivot_model_ranks(lists: DataFrame) -> DataFrame:
    """Pivot each product-day's ranks into one column per model, with one scan and shuffle instead of a self-join."""

    def min_rank_for(modelo: str) -> Column:
        return F.min(when(col("modelo") == modelo, _rank_column(lists)))

    return (
        lists.filter(col("modelo").isin(MODELS))
        .groupBy(*PRODUCT_DAY)
        .agg(
            min_rank_for(CTR_MODEL).alias("ctr_rank"),
            min_rank_for(VIEWS_MODEL).alias("views_rank"),
        )
    )


def _rank_column(lists: DataFrame) -> Column:
    return col("rank" if "rank" in lists.columns else "product_id")


def _in_both_models() -> Column:
    return col("ctr_rank").isNotNull() & col("views_rank").isNotNull()
