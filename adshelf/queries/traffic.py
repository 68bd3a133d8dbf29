"""Traffic reports built from the event logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import traffic
from adshelf.operators.logs import filter_advertisers, filter_by_dates
from adshelf.queries.defaults import DAY, LAST_DAY
from adshelf.queries.shared_sql import LOG_CTES
from adshelf.schemas import LIST_LENGTH, PRODUCT_DAY
from adshelf.sources.inputs import InputTables

_EXTRACTED_ADVERTISERS = ("K7Q2ZP0XW4M9TB1RC8VD", "3HN5YJ6EAL0UG2SF9XWB", "NO'SUCH")


def advertiser_log_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    advertiser_ids: Sequence[str] = _EXTRACTED_ADVERTISERS,
) -> DataFrame:
    """Extract one day's ad events for the given advertisers, whether or not they are active."""
    events = filter_by_dates(
        filter_advertisers(InputTables(spark, data_dir).ads, advertiser_ids), [day]
    )
    return events.select(*PRODUCT_DAY, "type", "received_at")


ADVERTISER_LOG_EXTRACT_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, type, received_at FROM parsed
WHERE log_name = 'ads_views' AND date = '2023-04-28'
  AND advertiser_id IN ('K7Q2ZP0XW4M9TB1RC8VD', '3HN5YJ6EAL0UG2SF9XWB', 'NO''SUCH')
"""


def sorted_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily view counts with a row number ordered by date, advertiser and descending views."""
    tables = InputTables(spark, data_dir)
    return traffic.sorted_view_counts(tables.views, tables.active)


SORTED_VIEW_REPORT_SQL = f"""
WITH {LOG_CTES}
SELECT row_number() OVER (ORDER BY date, advertiser_id, views DESC, product_id) AS position, * FROM view_counts
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks, views and CTR by advertiser and date, with subtotals and a grand total."""
    tables = InputTables(spark, data_dir)
    return traffic.rollup_traffic(tables.logs, tables.active)


TRAFFIC_ROLLUP_SQL = f"""
WITH {LOG_CTES}
SELECT ['advertiser_day', 'advertiser', 'day', 'total'][grouping(advertiser_id, date) + 1] AS level,
       advertiser_id, date, count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (is_view) AS views, count(DISTINCT product_id) AS n_products,
       clicks / nullif(impressions, 0) AS ctr
FROM served GROUP BY CUBE (advertiser_id, date) HAVING count(*) > 0
"""


def trending_products(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = LAST_DAY,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active advertiser's top ``k`` products by week-over-week increase in views."""
    tables = InputTables(spark, data_dir)
    return traffic.find_trending_products(tables.views, tables.active, last_day, k)


TRENDING_PRODUCTS_SQL = f"""
WITH {LOG_CTES}, weeks AS (
    SELECT advertiser_id, product_id, count(*) FILTER (date BETWEEN '2023-05-01' AND '2023-05-07') AS views,
           count(*) FILTER (date BETWEEN '2023-04-24' AND '2023-04-30') AS previous_views,
           views - previous_views AS gain
    FROM served WHERE is_view GROUP BY advertiser_id, product_id
)
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY gain DESC, product_id) AS rank,
       * EXCLUDE (advertiser_id)
FROM weeks WHERE gain > 0 QUALIFY rank <= 20
"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each advertiser's view concentration across products, to assess whether a top-20 list is enough."""
    tables = InputTables(spark, data_dir)
    return traffic.compute_view_concentration(tables.views, tables.active)


VIEW_CONCENTRATION_SQL = f"""
WITH {LOG_CTES}, products AS (
    SELECT advertiser_id, count(*) AS n, row_number() OVER best_first AS place, sum(n) OVER best_first AS running,
           sum(n) OVER (PARTITION BY advertiser_id) AS total
    FROM served WHERE is_view GROUP BY advertiser_id, product_id
    WINDOW best_first AS (PARTITION BY advertiser_id ORDER BY count(*) DESC, product_id)
)
SELECT advertiser_id, count(*) AS n_products, CAST(sum(n) AS BIGINT) AS views,
       sum(n) FILTER (place <= 20) / sum(n) AS top20_share, min(place) FILTER (5 * running >= 4 * total) AS n_for_80,
       median(n) AS median_views
FROM products GROUP BY advertiser_id
"""


def click_anomalies(
    spark: SparkSession, data_dir: str, *, min_clicks: int = 10, factor: int = 3
) -> DataFrame:
    """Find dates on which an advertiser's CTR exceeds ``factor`` times its trailing seven-day baseline."""
    tables = InputTables(spark, data_dir)
    return traffic.detect_click_anomalies(tables.ads, tables.active, min_clicks, factor)


CLICK_ANOMALIES_SQL = f"""
WITH {LOG_CTES}, days AS (
    SELECT date, advertiser_id, count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_impression) AS impressions
    FROM served GROUP BY ALL
)
SELECT a.date, a.advertiser_id, a.clicks, a.impressions, CAST(sum(b.clicks) AS BIGINT) AS base_clicks,
       CAST(sum(b.impressions) AS BIGINT) AS base_impressions
FROM days a JOIN days b ON a.advertiser_id = b.advertiser_id AND b.date BETWEEN a.date - 7 AND a.date - 1
GROUP BY 1, 2, 3, 4 HAVING a.clicks >= 10 AND a.clicks * base_impressions > 3 * base_clicks * a.impressions
"""
