"""Streaming jobs that process all available data. Rerunning a job with the same ``output`` resumes it."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators.logs import union_logs
from adshelf.queries.shared_sql import REQUEST_CTES, LIST_CTES, LOG_CTES, lists_sql
from adshelf.schemas import ADS_LOG, API_REQUESTS, LIST_LENGTH, LOG_SCHEMAS, VIEWS_LOG
from adshelf.sources.inputs import InputTables
from adshelf.sources.workspace import Workspace
from adshelf.streaming.base import read_stream
from adshelf.streaming.monitoring import FeedSessions, FirstSeenProducts, RequestHitRate
from adshelf.streaming.staging import ContinuousStaging
from adshelf.streaming.traffic import (
    ClickedAndViewed,
    LiveCtr,
    LiveRecommendations,
    SlidingViews,
)


def stream_stage_logs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage the ad event stream: parse dates, filter to active advertisers and append to date partitions."""
    tables = InputTables(spark, data_dir)
    job = ContinuousStaging(
        spark, Workspace(spark, output).path("streams", "staging"), tables.active
    )
    return job.run(_read_log_stream(tables, ADS_LOG))


STREAM_STAGE_LOGS_SQL = f"""
WITH {LOG_CTES} SELECT date, advertiser_id, product_id, type, received_at FROM staged WHERE log_name = 'ads_views'
"""


def stream_daily_ctr(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update daily click-through rates, accepting late events for two days after the event date ends."""
    tables = InputTables(spark, data_dir)
    job = LiveCtr(
        spark, Workspace(spark, output).path("streams", "daily_ctr"), tables.active
    )
    return job.run(_read_log_stream(tables, ADS_LOG))


STREAM_DAILY_CTR_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (is_impression) AS impressions, clicks / nullif(impressions, 0) AS ctr
FROM served WHERE NOT is_view AND received_at < date + INTERVAL 72 HOUR GROUP BY date, advertiser_id, product_id
"""


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update both models' daily lists from the event streams, without waiting for the nightly batch."""
    tables = InputTables(spark, data_dir)
    job = LiveRecommendations(
        spark,
        Workspace(spark, output).path("streams", "recommendations"),
        tables.active,
        k,
    )
    return job.run(_read_combined_log_stream(tables))


STREAM_RECOMMENDATIONS_SQL = f"WITH {LOG_CTES} SELECT * FROM {lists_sql('served')}"


def stream_sliding_views(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count views per advertiser over an eight-day sliding window."""
    tables = InputTables(spark, data_dir)
    job = SlidingViews(
        spark, Workspace(spark, output).path("streams", "sliding_views"), tables.active
    )
    return job.run(_read_log_stream(tables, VIEWS_LOG))


STREAM_SLIDING_VIEWS_SQL = f"""
WITH {LOG_CTES}
SELECT advertiser_id, window_start, window_start + 7 AS window_end, count(*) AS views
FROM (SELECT advertiser_id, date - CAST(unnest(range(8)) AS INTEGER) AS window_start FROM served WHERE is_view)
GROUP BY ALL
"""


def stream_first_seen_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit each unpublished product once, when it first appears in an advertiser's ad or view stream."""
    tables = InputTables(spark, data_dir)
    job = FirstSeenProducts(
        spark,
        Workspace(spark, output).path("streams", "first_seen"),
        tables.active,
        tables.lists,
    )
    return job.run(_read_combined_log_stream(tables))


STREAM_FIRST_SEEN_PRODUCTS_SQL = f"""
WITH {LOG_CTES}
SELECT advertiser_id, product_id FROM staged WHERE product_id IS NOT NULL
EXCEPT SELECT advertiser_id, product_id FROM published_lists
"""


def stream_clicked_and_viewed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match the ad and view streams to find products that were clicked and viewed on the same date."""
    tables = InputTables(spark, data_dir)
    job = ClickedAndViewed(
        spark,
        Workspace(spark, output).path("streams", "clicked_and_viewed"),
        tables.active,
    )
    return job.run(_read_combined_log_stream(tables))


STREAM_CLICKED_AND_VIEWED_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_view) AS views,
       greatest(min(received_at) FILTER (is_click), min(received_at) FILTER (is_view)) AS matched_at
FROM served GROUP BY date, advertiser_id, product_id HAVING clicks > 0 AND views > 0
"""


def stream_request_hit_rate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the hourly hit rate of recommendation lookups from the request stream."""
    tables = InputTables(spark, data_dir)
    requests = read_stream(spark, tables.path("api_requests"), API_REQUESTS)
    job = RequestHitRate(
        spark, Workspace(spark, output).path("streams", "hit_rate"), tables.lists
    )
    return job.run(requests)


STREAM_REQUEST_HIT_RATE_SQL = f"""
WITH {LIST_CTES}, {REQUEST_CTES}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests, count(l.date) AS n_hits,
       n_hits / n_requests AS hit_rate
FROM calls c LEFT JOIN lists l ON l.advertiser_id = c.advertiser_id AND l.modelo = c.modelo AND l.date = c.day
WHERE endpoint = 'recommendation' GROUP BY hour_start
"""


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize the ad stream by advertiser, starting a new session after a gap of more than six hours."""
    tables = InputTables(spark, data_dir)
    job = FeedSessions(
        spark, Workspace(spark, output).path("streams", "feed_sessions"), tables.active
    )
    return job.run(_read_log_stream(tables, ADS_LOG))


STREAM_FEED_SESSIONS_SQL = """
WITH marked AS (
    SELECT advertiser_id, received_at,
           received_at > lag(received_at) OVER (PARTITION BY advertiser_id ORDER BY received_at) + INTERVAL 6 HOUR
           AS after_pause
    FROM ads_views SEMI JOIN active_advertisers USING (advertiser_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY advertiser_id ORDER BY received_at) AS session
    FROM marked
)
SELECT advertiser_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_rows
FROM numbered GROUP BY advertiser_id, session
"""


def _read_log_stream(tables: InputTables, log_name: str) -> DataFrame:
    return read_stream(tables.spark, tables.path(log_name), LOG_SCHEMAS[log_name])


def _read_combined_log_stream(tables: InputTables) -> DataFrame:
    return union_logs(
        _read_log_stream(tables, ADS_LOG), _read_log_stream(tables, VIEWS_LOG)
    )
