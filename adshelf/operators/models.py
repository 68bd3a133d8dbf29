"""The two recommendation models: highest click-through rate (CTR) and most views, per advertiser and day.

Neither applies a minimum volume threshold. Products with clicks but no impressions have infinite CTR and rank first,
and products without clicks fill any remaining slots. Ties are broken by smallest product id and never extend a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullifzero

from adshelf.functions.rates import ranking_ctr, reported_ctr
from adshelf.operators.counts import count_ad_events, count_traffic, count_views
from adshelf.operators.ranking import top_k_products, top_k
from adshelf.schemas import (
    ADVERTISER_DAY,
    CTR_MODEL,
    LIST_LENGTH,
    PRODUCT_DAY,
    RECOMMENDATIONS,
    VIEWS_MODEL,
)

RANKED_PRODUCT_COLUMNS = [*ADVERTISER_DAY, "rank", "product_id"]
# The list key with advertiser_id first, so sorting keeps an advertiser's rows together and repeated ids compress well.
ADVERTISER_LIST_KEYS = ["advertiser_id", "date", "modelo"]


def compute_daily_ctr(ads: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Compute clicks, impressions and ``ctr`` per product-day. Infinite CTR is reported as null."""
    return count_ad_events(ads, active).withColumn("ctr", reported_ctr())


def top_ctr(
    ads: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` products by CTR per advertiser-day, with their clicks, impressions and CTR."""
    ranked = top_k_products(
        compute_daily_ctr(ads, active), ADVERTISER_DAY, ranking_ctr(), k
    )
    return ranked.select(*RANKED_PRODUCT_COLUMNS, "clicks", "impressions", "ctr")


def top_products(
    views: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most viewed products per advertiser-day, with their view counts."""
    return top_k_products(
        count_views(views, active), ADVERTISER_DAY, col("views"), k
    ).select(*RANKED_PRODUCT_COLUMNS, "views")


def least_viewed_products(
    views: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` least viewed products per advertiser-day, among those with at least one view."""
    ranked = top_k(
        count_views(views, active), ADVERTISER_DAY, ["views", "product_id"], k
    )
    return ranked.select(*RANKED_PRODUCT_COLUMNS, "views")


def union_model_lists(ctr_lists: DataFrame, view_lists: DataFrame) -> DataFrame:
    """Label and union two separately ranked results, for example to publish a variant of either model."""
    labelled = [
        ranked.withColumn("modelo", lit(modelo)).select(RECOMMENDATIONS.names)
        for ranked, modelo in ((ctr_lists, CTR_MODEL), (view_lists, VIEWS_MODEL))
    ]
    return DataFrame.unionByName(*labelled)


def score_candidates(counts: DataFrame) -> DataFrame:
    """Compute a ``score`` for each model's candidates from clicks, impressions and views per product-day."""
    scores = counts.select(
        *PRODUCT_DAY,
        ranking_ctr().alias(CTR_MODEL),
        nullifzero("views").cast("double").alias(VIEWS_MODEL),
    )
    return scores.unpivot(
        PRODUCT_DAY, [CTR_MODEL, VIEWS_MODEL], "modelo", "score"
    ).filter(col("score").isNotNull())


def build_recommendations_from_counts(
    counts: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Build both models' lists as one DataFrame from clicks, impressions and views per product-day."""
    return top_k_products(
        score_candidates(counts), ADVERTISER_LIST_KEYS, col("score"), k
    ).select(RECOMMENDATIONS.names)


def build_recommendations(
    logs: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Build both models' lists for every day in the unioned logs, using one shuffle to count and one to rank."""
    return build_recommendations_from_counts(count_traffic(logs, active), k)
