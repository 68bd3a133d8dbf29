"""Data profiling and data quality audit queries."""

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import audits
from adshelf.operators.counts import count_event_types
from adshelf.queries.shared_sql import LOG_CTES
from adshelf.schemas import ADS_LOG, LIST_LENGTH, VIEWS_LOG
from adshelf.sources.inputs import InputTables

_PROFILED_TABLES = (ADS_LOG, VIEWS_LOG, "active_advertisers", "published_lists")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, column types and non-null counts for the input tables and the consolidated table."""
    tables = InputTables(spark, data_dir)
    dfs = (tables.ads, tables.views, tables.active, tables.export)
    return audits.profile(dict(zip(_PROFILED_TABLES, dfs, strict=True)))


PROFILE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS dtype,
           (SELECT count(*) FROM {table}) AS n_rows, non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    JOIN (DESCRIBE {table}) USING (column_name)""" for table in _PROFILED_TABLES)


def preview_rows(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return a deterministic preview of ``n`` rows from the ad log."""
    return audits.preview(InputTables(spark, data_dir).ads, n)


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY advertiser_id, product_id, type, date, received_at) AS position, *
FROM ads_views QUALIFY position <= 5
"""


def load_active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active advertisers, flagging duplicate and malformed IDs."""
    return audits.audit_active_list(InputTables(spark, data_dir).active)


LOAD_ACTIVE_ADVERTISERS_SQL = """
SELECT advertiser_id, count(*) AS n_entries, regexp_full_match(advertiser_id, '[A-Z0-9]{20}') AS well_formed
FROM active_advertisers WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id
"""


def ad_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad events by product, date and event type to surface unexpected types."""
    tables = InputTables(spark, data_dir)
    return count_event_types(tables.ads, tables.active)


AD_EVENT_TYPE_COUNTS_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, type, count(*) AS n_events
FROM staged WHERE product_id IS NOT NULL AND type IS NOT NULL GROUP BY ALL
"""


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by date format, including unparseable dates and dates with ambiguous day/month order."""
    tables = InputTables(spark, data_dir)
    return audits.audit_date_formats(tables.logs)


DATE_FORMAT_AUDIT_SQL = f"""
WITH {LOG_CTES}, spelled AS (
    SELECT *, CASE WHEN date_text IS NULL THEN 'missing' WHEN date IS NULL THEN 'unreadable'
                   WHEN date_text LIKE '%/%' THEN 'day_first' WHEN length(date_text) = 10 THEN 'iso'
                   ELSE 'iso_time' END AS form
    FROM parsed
)
SELECT log_name, form, count(*) AS n_rows,
       count(*) FILTER (form = 'day_first' AND day(date) <= 12 AND day(date) <> month(date)) AS n_ambiguous,
       min(date) AS first_day, max(date) AS last_day
FROM spelled GROUP BY log_name, form
"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay distribution in days, to help set the completeness cutoff and backfill window."""
    tables = InputTables(spark, data_dir)
    return audits.arrival_delays(tables.logs)


ARRIVAL_DELAY_REPORT_SQL = f"""
WITH {LOG_CTES}, delays AS (
    SELECT log_name, CAST(received_at AS DATE) - date AS delay_days, count(*) AS n_rows FROM usable GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (PARTITION BY log_name ORDER BY delay_days) / sum(n_rows) OVER (PARTITION BY log_name)
       AS cumulative_share
FROM delays
"""


def advertiser_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile active advertisers with the logs to find dropped traffic and active advertisers with no events."""
    tables = InputTables(spark, data_dir)
    return audits.audit_activity(tables.logs, tables.active)


ADVERTISER_ACTIVITY_AUDIT_SQL = f"""
WITH {LOG_CTES}, listed AS (SELECT DISTINCT advertiser_id FROM active_advertisers WHERE advertiser_id IS NOT NULL)
SELECT advertiser_id,
       CASE WHEN count(listed.advertiser_id) = 0 THEN 'unlisted' WHEN count(date) = 0 THEN 'silent' ELSE 'active' END
       AS status,
       count(*) FILTER (log_name = 'ads_views') AS ad_rows, count(*) FILTER (log_name = 'product_views') AS view_rows,
       min(date) AS first_day, max(date) AS last_day
FROM usable FULL JOIN listed USING (advertiser_id) GROUP BY 1
"""


def near_miss_advertiser_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic dropped because its advertiser ID differs from an active ID only in case or surrounding spaces."""
    tables = InputTables(spark, data_dir)
    return audits.find_near_miss_ids(tables.logs, tables.active)


NEAR_MISS_ADVERTISER_IDS_SQL = f"""
SELECT u.advertiser_id, min(a.advertiser_id) AS listed_id, ad_rows, view_rows, first_day, last_day
FROM ({ADVERTISER_ACTIVITY_AUDIT_SQL}) u
JOIN active_advertisers a ON upper(trim(a.advertiser_id, ' ')) = upper(trim(u.advertiser_id, ' '))
WHERE status = 'unlisted' GROUP BY ALL
"""


def missing_advertiser_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active advertisers that have events on a published date but no recommendation list."""
    tables = InputTables(spark, data_dir)
    return audits.find_missing_lists(tables.logs, tables.active, tables.lists)


MISSING_ADVERTISER_LISTS_SQL = f"""
WITH {LOG_CTES}, due AS (
    SELECT date, advertiser_id, if(is_view, 'modelo_2', 'modelo_1') AS modelo, count(*) AS n_events
    FROM served GROUP BY ALL
)
SELECT * FROM due SEMI JOIN published_lists a USING (date, modelo)
ANTI JOIN published_lists b USING (date, advertiser_id, modelo)
"""


def published_list_audit(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Find published lists that fail validation.

    A list fails if it has more than ``k`` products, contains duplicates, belongs to an inactive advertiser or has no
    corresponding list from the other model.
    """
    tables = InputTables(spark, data_dir)
    return audits.audit_lists(tables.lists, tables.active, k)


PUBLISHED_LIST_AUDIT_SQL = """
SELECT * FROM (
    SELECT *, n_products > 20 AS too_long, n_rows > n_products AS has_repeats,
           NOT EXISTS (SELECT 1 FROM active_advertisers a WHERE a.advertiser_id = s.advertiser_id) AS inactive,
           NOT EXISTS (SELECT 1 FROM published_lists p
                       WHERE p.advertiser_id = s.advertiser_id AND p.date = s.date AND p.modelo <> s.modelo)
           AS only_model
    FROM (
        SELECT date, advertiser_id, modelo, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
        FROM published_lists GROUP BY ALL
    ) s
) WHERE too_long OR has_repeats OR inactive OR only_model
"""
