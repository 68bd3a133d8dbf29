"""Common table expressions (CTEs) shared by the DuckDB queries."""

PARSE_DATE_SQL = r"""CAST(CASE
    WHEN date LIKE '0000-%' OR date LIKE '%/0000' THEN NULL
    WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_strptime(left(date, 10), '%Y-%m-%d')
    WHEN regexp_full_match(date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date, '%d/%m/%Y')
END AS DATE)"""

LOG_CTES = f"""
raw AS (
    SELECT 'ads_views' AS log_name, advertiser_id, product_id, type, date, received_at FROM ads_views
    UNION ALL
    SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at FROM product_views
), parsed AS (
    SELECT * REPLACE ({PARSE_DATE_SQL} AS date), raw.date AS date_text FROM raw
), staged AS (
    SELECT * FROM parsed SEMI JOIN active_advertisers USING (advertiser_id) WHERE date IS NOT NULL
), usable AS (
    SELECT * FROM parsed WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, coalesce(type = 'click', false) AS is_click, coalesce(type = 'impression', false) AS is_impression,
           log_name = 'product_views' AS is_view
    FROM usable WHERE log_name = 'product_views' OR type IN ('click', 'impression')
), served AS (
    SELECT * FROM counted SEMI JOIN active_advertisers USING (advertiser_id)
), ad_counts AS (
    SELECT date, advertiser_id, product_id, count(*) FILTER (is_click) AS clicks,
           count(*) FILTER (is_impression) AS impressions, clicks / nullif(impressions, 0) AS ctr
    FROM served WHERE NOT is_view GROUP BY date, advertiser_id, product_id
), view_counts AS (
    SELECT date, advertiser_id, product_id, count(*) AS views FROM served WHERE is_view GROUP BY ALL
)"""

LIST_CTES = """
entries AS (
    SELECT date, advertiser_id, modelo,
           row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY min(row_no)) AS rank, product_id
    FROM published_lists GROUP BY date, advertiser_id, modelo, product_id
), lists AS (
    SELECT date, advertiser_id, modelo, list(product_id ORDER BY rank) AS ids,
           string_agg(product_id, ',' ORDER BY rank) AS products, count(*) AS n_products
    FROM entries GROUP BY ALL
), shared AS (
    SELECT date, advertiser_id, string_agg(product_id, ',' ORDER BY a.rank) AS products, count(*) AS n_products
    FROM entries a JOIN entries b USING (date, advertiser_id, product_id)
    WHERE a.modelo = 'modelo_1' AND b.modelo = 'modelo_2' GROUP BY ALL
), successors AS (
    SELECT a.date, a.advertiser_id, a.modelo FROM lists a JOIN lists b
    ON b.date = a.date - 1 AND b.advertiser_id = a.advertiser_id AND b.modelo = a.modelo
)"""

REQUEST_CTES = rf"""
calls AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(date, '\d+-\d+-\d+') THEN {PARSE_DATE_SQL} END AS day
    FROM api_requests
)"""


def candidates_sql(events: str) -> str:
    """Build a subquery that scores and ranks all candidates for both models from a click/impression/view table."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY score DESC, product_id) AS rank
    FROM (
        SELECT date, advertiser_id, if(is_view, 'modelo_2', 'modelo_1') AS modelo, product_id,
               if(is_view, count(*), coalesce(count(*) FILTER (is_click) / nullif(count(*) FILTER (is_impression), 0),
                                              CAST('infinity' AS DOUBLE))) AS score
        FROM {events} GROUP BY date, advertiser_id, is_view, product_id
    ))"""


def lists_sql(events: str) -> str:
    """Build a subquery that returns the top-20 lists for both models from a click/impression/view table."""
    return f"(SELECT date, advertiser_id, modelo, rank, product_id FROM {candidates_sql(events)} WHERE rank <= 20)"
