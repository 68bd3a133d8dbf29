"""Variants of the two models that are less sensitive to a single low-traffic day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
)

from adshelf.functions.dates import explode_date_offsets
from adshelf.functions.lists import products_by_rank, timeline
from adshelf.functions.rates import Z_95, wilson_lower_bound
from adshelf.operators.counts import count_ad_events, count_traffic, sum_columns
from adshelf.operators.logs import filter_by_date_range
from adshelf.operators.models import (
    RANKED_PRODUCT_COLUMNS,
    build_recommendations_from_counts,
    top_products,
)
from adshelf.operators.ranking import top_k_products
from adshelf.operators.slicing import repartition_by_key_range
from adshelf.schemas import (
    ADVERTISER_DAY,
    ADVERTISER_PRODUCT,
    LIST_LENGTH,
    LOOKBACK_DAYS,
    PRODUCT_DAY,
)
from adshelf.sources.scratch import materialize

_COPIES_PER_TASK = 2_000_000
_STABLE_LISTS_TYPE = "array<struct<date: date, ranking: array<string>, n_kept: int, products: array<string>>>"


def confidence_top_ctr(
    ads: DataFrame,
    active: DataFrame | None = None,
    k: int = LIST_LENGTH,
    z: float = Z_95,
) -> DataFrame:
    """Rank products by the Wilson lower bound of their CTR, which accounts for volume and is always finite."""
    scored = count_ad_events(ads, active).withColumn("score", wilson_lower_bound(z))
    ranked = top_k_products(scored, ADVERTISER_DAY, col("score"), k)
    return ranked.select(*RANKED_PRODUCT_COLUMNS, "clicks", "impressions", "score")


def sum_trailing_counts(counts: DataFrame, lookback_days: int) -> DataFrame:
    """Compute rolling sums of each product's counts over each day and the preceding ``lookback_days``.

    Rows are partitioned by product before being exploded into overlapping windows, so the exploded rows are never
    shuffled. Spark sizes tasks by shuffle size, which excludes those rows, so the partition count is derived from the
    exploded row count. Range partitioning keeps an advertiser's products adjacent, which lets a downstream top-k
    truncate most lists before its own shuffle.
    """
    measures = [column for column in counts.columns if column not in PRODUCT_DAY]
    return (
        repartition_by_key_range(
            materialize(counts),
            ADVERTISER_PRODUCT,
            _COPIES_PER_TASK // (lookback_days + 1),
        )
        .withColumn("date", explode_date_offsets(col("date"), 0, lookback_days))
        .groupBy(*PRODUCT_DAY)
        .agg(*sum_columns(*measures))
    )


def build_trailing_window_lists(
    logs: DataFrame,
    active: DataFrame | None,
    start_date: date,
    end_date: date,
    k: int = LIST_LENGTH,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build both models' lists for each day in a date range, using trailing-window counts instead of daily counts."""
    counts = count_traffic(
        filter_by_date_range(
            logs, start_date - timedelta(days=lookback_days), end_date
        ),
        active,
    )
    return build_recommendations_from_counts(
        sum_trailing_counts(counts, lookback_days).filter(
            col("date").between(start_date, end_date)
        ),
        k,
    )


def build_stable_lists(
    views: DataFrame,
    active: DataFrame | None = None,
    k: int = LIST_LENGTH,
    keep_within: int = 2 * LIST_LENGTH,
) -> DataFrame:
    """Build most-viewed lists that retain a product as long as it ranks within ``keep_within``.

    Each list depends on the previous one, so an advertiser's days are aggregated in date order. Only a day's top
    ``keep_within`` products affect the result, which bounds the aggregation's input regardless of advertiser size.
    """
    if keep_within < k:
        raise ValueError(
            f"keep_within ({keep_within}) must be at least the list length ({k})"
        )

    def append_daily_list(acc: Column, day: Column) -> Column:
        previous_products = coalesce(try_element_at(acc, lit(-1))["products"], array())
        retained = array_intersect(day["ranking"], previous_products)
        products = F.slice(array_union(retained, day["ranking"]), 1, k)
        fields = {
            "date": day["date"],
            "ranking": day["ranking"],
            "n_kept": size(retained),
            "products": products,
        }
        return array_append(
            acc, struct(*[value.alias(name) for name, value in fields.items()])
        )

    return (
        top_products(views, active, keep_within)
        .groupBy(*ADVERTISER_DAY)
        .agg(products_by_rank().alias("ranking"))
        .groupBy("advertiser_id")
        .agg(timeline("ranking").alias("days"))
        .select(
            "advertiser_id",
            inline(
                aggregate("days", array().cast(_STABLE_LISTS_TYPE), append_daily_list)
            ),
        )
        .select("*", posexplode("products").alias("index", "product_id"))
        .select(
            *PRODUCT_DAY,
            array_position("ranking", col("product_id")).alias("view_rank"),
            (col("index") < col("n_kept")).alias("kept"),
        )
    )
