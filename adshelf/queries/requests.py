"""Batch queries that build responses for and validate logged API requests."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import requests
from adshelf.queries.shared_sql import REQUEST_CTES, LIST_CTES
from adshelf.sources.inputs import InputTables


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products for each recommendation request, or null if the lookup key has no match."""
    tables = InputTables(spark, data_dir)
    return requests.answer_recommendations(tables.requests, tables.lists)


SERVE_RECOMMENDATION_REQUESTS_SQL = f"""
WITH {LIST_CTES}, {REQUEST_CTES}
SELECT request_id, c.advertiser_id, c.date, c.modelo, products
FROM calls c LEFT JOIN lists l ON l.advertiser_id = c.advertiser_id AND l.modelo = c.modelo AND l.date = c.day
WHERE endpoint = 'recommendation'
"""


def serve_overlap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products recommended by both models for each overlap request, or null if there are none."""
    tables = InputTables(spark, data_dir)
    return requests.answer_overlaps(tables.requests, tables.lists)


SERVE_OVERLAP_REQUESTS_SQL = f"""
WITH {LIST_CTES}, {REQUEST_CTES}
SELECT request_id, c.advertiser_id, c.date, products
FROM calls c LEFT JOIN shared s ON s.advertiser_id = c.advertiser_id AND s.date = c.day WHERE endpoint = 'overlap'
"""


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation lists in each history request's eight-day window."""
    tables = InputTables(spark, data_dir)
    return requests.answer_histories(tables.requests, tables.lists)


SERVE_HISTORY_REQUESTS_SQL = f"""
WITH {LIST_CTES}, {REQUEST_CTES}, ranges AS (
    SELECT *, if(date IS NULL, CAST(requested_at AS DATE), day) AS end_date FROM calls WHERE endpoint = 'history'
)
SELECT request_id, end_date,
       CASE WHEN end_date IS NOT NULL THEN coalesce(
           list(struct_pack(date := l.date, products := ids) ORDER BY l.date) FILTER (l.date IS NOT NULL), []
       ) END AS results
FROM ranges r LEFT JOIN lists l
ON l.advertiser_id = r.advertiser_id AND l.modelo = r.modelo AND l.date BETWEEN end_date - 7 AND end_date
GROUP BY request_id, end_date
"""


def latest_list_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest list as of the requested date for each recommendation request, with its age in days."""
    tables = InputTables(spark, data_dir)
    return requests.answer_with_latest_list(tables.requests, tables.lists)


LATEST_LIST_FALLBACK_SQL = f"""
WITH {LIST_CTES}, {REQUEST_CTES}
SELECT request_id, max(l.date) AS list_date, day - list_date AS age_days, arg_max(products, l.date) AS products
FROM calls c LEFT JOIN lists l ON l.advertiser_id = c.advertiser_id AND l.modelo = c.modelo AND l.date <= c.day
WHERE endpoint = 'recommendation' GROUP BY request_id, day
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by date, endpoint and outcome: valid, missing parameter, malformed date or unknown key."""
    tables = InputTables(spark, data_dir)
    return requests.count_outcomes(tables.requests, tables.lists)


VALIDATE_REQUESTS_SQL = f"""
WITH {REQUEST_CTES}, judged AS (
    SELECT requested_at, endpoint, CASE
        WHEN CASE endpoint WHEN 'recommendation' THEN advertiser_id || date || modelo
                           WHEN 'overlap' THEN advertiser_id || date
                           WHEN 'history' THEN advertiser_id || modelo
                           WHEN 'variations' THEN date || modelo ELSE '' END IS NULL THEN 'missing_parameter'
        WHEN date IS NOT NULL AND day IS NULL THEN 'bad_date'
        WHEN modelo NOT IN ('modelo_1', 'modelo_2') THEN 'unknown_model'
        WHEN advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT advertiser_id FROM published_lists)
            THEN 'unknown_advertiser'
        ELSE 'valid' END AS outcome
    FROM calls
)
SELECT CAST(requested_at AS DATE) AS date, endpoint, outcome, count(*) AS n_requests FROM judged GROUP BY ALL
"""
