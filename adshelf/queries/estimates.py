"""Cross-advertiser queries: sketch-based estimates and analysis of the advertiser-product graph."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import network, sketches
from adshelf.operators.similarity import find_similar_advertisers
from adshelf.queries.shared_sql import LOG_CTES
from adshelf.sources.day_tables import DatePartitionedTable
from adshelf.sources.inputs import InputTables
from adshelf.sources.workspace import Workspace


def approx_distinct_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct viewed products per advertiser and week, and in total, from stored daily sketches."""
    tables = InputTables(spark, data_dir)
    daily_sketches = sketches.build_daily_product_sketches(tables.views, tables.active)
    store = DatePartitionedTable(
        spark, Workspace(spark, output).path("product_summaries"), daily_sketches.schema
    )
    store.replace_all(daily_sketches)
    return sketches.estimate_distinct_products(store.read())


def approx_heavy_products(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.0005,
    error_share: float = 0.0001,
) -> DataFrame:
    """Find the most viewed products (heavy hitters) across all advertisers without keeping a count per product."""
    return sketches.find_heavy_hitters(
        InputTables(spark, data_dir).views, min_share, error_share
    )


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of product click-through rate (CTR) across all active advertisers."""
    tables = InputTables(spark, data_dir)
    return sketches.estimate_ctr_quantiles(tables.ads, tables.active)


def approx_similar_advertisers(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5
) -> DataFrame:
    """Find advertiser pairs whose viewed products have high Jaccard similarity, without comparing all pairs."""
    return find_similar_advertisers(InputTables(spark, data_dir).views, min_jaccard)


APPROX_SIMILAR_ADVERTISERS_SQL = f"""
WITH {LOG_CTES}, pairs AS (
    SELECT advertiser_id, product_id, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM counted WHERE is_view GROUP BY advertiser_id, product_id
)
SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM pairs a JOIN pairs b ON a.product_id = b.product_id AND a.advertiser_id < b.advertiser_id
GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.5
"""


def advertiser_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group advertisers into connected components linked by shared product IDs.

    Advertisers in the same component can mask each other's new products in ``new_products_global``.
    """
    tables = InputTables(spark, data_dir)
    return network.group_linked_advertisers(tables.logs)


ADVERTISER_GROUPS_SQL = f"""
WITH RECURSIVE {LOG_CTES}, pairs AS (SELECT DISTINCT advertiser_id, product_id FROM usable), links AS (
    SELECT DISTINCT a.advertiser_id, b.advertiser_id AS other FROM pairs a JOIN pairs b USING (product_id)
), reached AS (
    SELECT DISTINCT advertiser_id, advertiser_id AS origin FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (advertiser_id) WHERE origin < other
)
SELECT advertiser_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY advertiser_id
"""


def product_centrality(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Score products by PageRank on the view graph, so no single large advertiser dominates the ranking."""
    tables = InputTables(spark, data_dir)
    return network.compute_product_centrality(tables.views, tables.active, iterations)


PRODUCT_CENTRALITY_SQL = f"""
WITH RECURSIVE {LOG_CTES}, pairs AS (
    SELECT 'a' || advertiser_id AS a, 'p' || product_id AS p, count(*) AS weight FROM served WHERE is_view GROUP BY ALL
), links AS (
    SELECT node, target, weight / sum(weight) OVER (PARTITION BY node) AS share
    FROM (SELECT a AS node, p AS target, weight FROM pairs UNION ALL SELECT p, a, weight FROM pairs)
), scores AS (
    SELECT 0 AS step, node, count(*) OVER () AS n, count(*) AS n_links, 1 / n AS score FROM links GROUP BY node
    UNION ALL
    SELECT step + 1, target, n, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (node) WHERE step < 10 GROUP BY step, target, n
)
SELECT substr(node, 2) AS product_id, n_links AS n_advertisers, score FROM scores WHERE step = 10 AND node LIKE 'p%'
"""
