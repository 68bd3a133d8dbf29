"""Queries for the two recommendation models: scores, variants and evaluation metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import evaluation, models, variants
from adshelf.queries.defaults import FIRST_DAY, LAST_DAY
from adshelf.queries.shared_sql import LIST_CTES, LOG_CTES, candidates_sql, lists_sql
from adshelf.schemas import LIST_LENGTH, LOOKBACK_DAYS
from adshelf.sources.inputs import InputTables

_FIRST_FULL_WINDOW = FIRST_DAY + timedelta(days=LOOKBACK_DAYS)


def _top_twenty_sql(table: str, order_by: str) -> str:
    return f"""
    SELECT date, advertiser_id, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY {order_by}, product_id)
           AS rank, * EXCLUDE (date, advertiser_id)
    FROM {table} QUALIFY rank <= 20"""


def ctr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, impressions and click-through rate (CTR) per product and day."""
    tables = InputTables(spark, data_dir)
    return models.compute_daily_ctr(tables.ads, tables.active)


CTR_TABLE_SQL = f"WITH {LOG_CTES} SELECT * FROM ad_counts"


def top_ctr(spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` products by CTR per active advertiser and day, with their scores."""
    tables = InputTables(spark, data_dir)
    return models.top_ctr(tables.ads, tables.active, k)


TOP_CTR_SQL = f"WITH {LOG_CTES} {_top_twenty_sql('ad_counts', 'ctr DESC NULLS FIRST')}"


def top_products(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most viewed products per active advertiser and day, with their view counts."""
    tables = InputTables(spark, data_dir)
    return models.top_products(tables.views, tables.active, k)


TOP_PRODUCTS_SQL = f"WITH {LOG_CTES} {_top_twenty_sql('view_counts', 'views DESC')}"


def least_viewed_products(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` least viewed products per active advertiser and day, excluding products with no views."""
    tables = InputTables(spark, data_dir)
    return models.least_viewed_products(tables.views, tables.active, k)


LEAST_VIEWED_PRODUCTS_SQL = f"WITH {LOG_CTES} {_top_twenty_sql('view_counts', 'views')}"


def confidence_top_ctr(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Build daily lists ranked by the lower bound of the CTR's 95% Wilson interval to account for sample size."""
    tables = InputTables(spark, data_dir)
    return variants.confidence_top_ctr(tables.ads, tables.active, k)


CONFIDENCE_TOP_CTR_SQL = f"""
WITH {LOG_CTES}, scored AS (
    SELECT date, advertiser_id, product_id, clicks, impressions,
           if(clicks = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
           AS score
    FROM (SELECT *, greatest(clicks, impressions) AS n, clicks / n AS p, CAST(1.96 AS DOUBLE) AS z FROM ad_counts)
) {_top_twenty_sql('scored', 'score DESC')}
"""


def trailing_window_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = _FIRST_FULL_WINDOW,
    last: date = LAST_DAY,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Run both models over a trailing eight-day window to give small advertisers longer, more stable lists."""
    tables = InputTables(spark, data_dir)
    return variants.build_trailing_window_lists(
        tables.logs, tables.active, first, last, k
    )


TRAILING_WINDOW_RECOMMENDATIONS_SQL = f"""
WITH {LOG_CTES}, pooled AS (SELECT * REPLACE (date + CAST(unnest(range(8)) AS INTEGER) AS date) FROM served)
SELECT * FROM {lists_sql('pooled')} WHERE date BETWEEN '2023-04-17' AND '2023-05-07'
"""


def stable_lists(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Build most-viewed lists with less churn by retaining a listed product while it ranks in the top ``2 * k``."""
    tables = InputTables(spark, data_dir)
    return variants.build_stable_lists(
        tables.views, tables.active, k, keep_within=2 * k
    )


STABLE_LISTS_SQL = f"""
WITH RECURSIVE {LOG_CTES}, ranked AS (
    SELECT date, advertiser_id, product_id, dense_rank() OVER (PARTITION BY advertiser_id ORDER BY date) AS step,
           row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) AS view_rank
    FROM view_counts
), built AS (
    SELECT *, false AS kept FROM ranked WHERE step = 1 AND view_rank <= 20
    UNION ALL
    SELECT r.*, r.view_rank <= 40 AND list_contains(b.ids, r.product_id) AS stays
    FROM ranked r JOIN (SELECT advertiser_id, step, list(product_id) AS ids FROM built GROUP BY ALL) b
    ON r.advertiser_id = b.advertiser_id AND r.step = b.step + 1
    QUALIFY row_number() OVER (PARTITION BY r.advertiser_id ORDER BY stays DESC, r.view_rank) <= 20
)
SELECT * EXCLUDE (step) FROM built
"""


def cut_tie_report(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Report score ties at the top-``k`` cutoff, where the tie-breaker decides which products are listed."""
    tables = InputTables(spark, data_dir)
    return evaluation.count_cutoff_ties(tables.logs, tables.active, k)


CUT_TIE_REPORT_SQL = f"""
WITH {LOG_CTES}, candidates AS {candidates_sql('served')}
SELECT date, advertiser_id, modelo, count(*) AS n_candidates, count(*) FILTER (a.score = b.score) AS n_tied,
       count(*) FILTER (a.score = b.score AND a.rank > 20) AS n_tied_dropped
FROM candidates a JOIN candidates b USING (date, advertiser_id, modelo)
WHERE b.rank = 20 GROUP BY ALL HAVING count(*) > 20
"""


def model_backtest(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Backtest each model by counting the next day's clicks and views on its recommended products."""
    tables = InputTables(spark, data_dir)
    return evaluation.backtest(tables.logs, tables.active, k)


MODEL_BACKTEST_SQL = f"""
WITH {LOG_CTES}, replayed AS (
    SELECT date, advertiser_id, modelo, list(product_id) AS ids FROM {lists_sql('served')} GROUP BY ALL
)
SELECT r.date, r.modelo, count(DISTINCT r.advertiser_id) AS n_lists,
       count(*) FILTER (is_click) AS next_clicks,
       count(*) FILTER (is_click AND list_contains(ids, product_id)) AS caught_clicks,
       count(*) FILTER (is_view) AS next_views,
       count(*) FILTER (is_view AND list_contains(ids, product_id)) AS caught_views
FROM replayed r LEFT JOIN served s ON s.advertiser_id = r.advertiser_id AND s.date = r.date + 1 GROUP BY ALL
"""


def listed_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CTR lift of recommended products over other products, using the list in effect at each ad event."""
    tables = InputTables(spark, data_dir)
    return evaluation.listed_product_lift(tables.ads, tables.lists)


LISTED_PRODUCT_LIFT_SQL = f"""
WITH {LOG_CTES}, {LIST_CTES}, judged AS (
    SELECT e.advertiser_id, e.modelo, is_click, list_contains(l.ids, e.product_id) AS listed
    FROM (SELECT * FROM counted JOIN (SELECT DISTINCT advertiser_id, modelo FROM lists) USING (advertiser_id)) e
    ASOF JOIN lists l ON e.advertiser_id = l.advertiser_id AND e.modelo = l.modelo AND e.date > l.date
    WHERE NOT is_view
)
SELECT advertiser_id, modelo,
       count(*) FILTER (listed AND is_click) AS listed_clicks,
       count(*) FILTER (listed AND NOT is_click) AS listed_impressions,
       count(*) FILTER (NOT listed AND is_click) AS other_clicks,
       count(*) FILTER (NOT listed AND NOT is_click) AS other_impressions,
       CASE WHEN least(listed_impressions, other_clicks, other_impressions) > 0
            THEN (listed_clicks / listed_impressions) / (other_clicks / other_impressions) END AS lift
FROM judged GROUP BY advertiser_id, modelo
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each active advertiser's products that have been recommended at least once."""
    tables = InputTables(spark, data_dir)
    return evaluation.catalog_coverage(tables.logs, tables.lists, tables.active)


CATALOG_COVERAGE_SQL = f"""
WITH {LOG_CTES},
seen AS (SELECT DISTINCT advertiser_id, product_id FROM usable SEMI JOIN active_advertisers USING (advertiser_id)),
listed AS (SELECT DISTINCT advertiser_id, product_id FROM published_lists)
SELECT advertiser_id, count(seen.product_id) AS n_products,
       count(*) FILTER (seen.product_id = listed.product_id) AS n_recommended,
       count(*) FILTER (seen.product_id IS NULL) AS n_unseen, n_recommended / n_products AS coverage
FROM seen FULL JOIN listed USING (advertiser_id, product_id) GROUP BY 1 HAVING n_products > 0
"""
