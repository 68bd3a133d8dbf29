"""Batch jobs that build, publish and maintain recommendations from event logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from adshelf.plans import daily, late_rows, publishing
from adshelf.plans.running_counts import RunningCounts
from adshelf.queries.defaults import DAY, FIRST_DAY, LAST_DAY, LAST_WEEK_START, RUN_DATE
from adshelf.queries.shared_sql import LIST_CTES, LOG_CTES, lists_sql
from adshelf.schemas import LIST_LENGTH, TIMESTAMP_NTZ
from adshelf.sources.day_tables import ListStore
from adshelf.sources.formats import PARQUET
from adshelf.sources.inputs import InputTables
from adshelf.sources.workspace import Workspace


def daily_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    k: int = LIST_LENGTH,
    output: str | None = None,
    resume: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run the daily job: stage the previous day's events and publish both models' lists per active advertiser."""
    tables = InputTables(spark, data_dir, multiline)
    workspace = Workspace(spark, output)
    return daily.run_daily(
        tables.traced_logs,
        tables.active,
        run_date,
        workspace.staging(),
        workspace.store(),
        k,
        resume,
    )


DAILY_RECOMMENDATIONS_SQL = (
    f"WITH {LOG_CTES} SELECT * FROM {lists_sql('served')} WHERE date = '2023-04-28'"
)


def stage_daily_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stage the previous day's events for active advertisers as CSV and read them back."""
    tables = InputTables(spark, data_dir, multiline)
    return daily.stage_day(
        tables.traced_logs, tables.active, run_date, Workspace(spark, output).staging()
    )


STAGE_DAILY_LOGS_SQL = f"""
WITH {LOG_CTES} SELECT log_name, date, advertiser_id, product_id, type FROM staged WHERE date = '2023-04-28'
"""


def stage_all_days(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage both logs as Parquet by date, so later runs read only the date they need, and return a manifest."""
    tables = InputTables(spark, data_dir)
    return daily.stage_history(
        tables.logs, tables.active, Workspace(spark, output).staging(PARQUET)
    )


STAGE_ALL_DAYS_SQL = f"""
WITH {LOG_CTES}
SELECT log_name, date, log_name || '_filtered_' || (date + 1) || '.csv' AS dataset_name,
       count(*) AS n_rows, count(DISTINCT advertiser_id) AS n_advertisers
FROM staged GROUP BY log_name, date
"""


def backfill_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Backfill both models for every date in the logs and publish the consolidated and overlap tables."""
    tables = InputTables(spark, data_dir, multiline)
    return publishing.backfill(
        tables.traced_logs, tables.active, Workspace(spark, output), k
    )


BACKFILL_RECOMMENDATIONS_SQL = f"WITH {LOG_CTES} SELECT * FROM {lists_sql('served')}"


def publish_day_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Recompute one day's lists from the logs, overwrite that partition and return all stored lists."""
    tables = InputTables(spark, data_dir)
    store = _open_list_store(tables, output)
    publishing.republish_day(tables.logs, tables.active, day, store, k)
    return store.read()


PUBLISH_DAY_UPSERT_SQL = f"""
WITH {LOG_CTES}, {LIST_CTES}
SELECT * FROM entries WHERE date <> '2023-04-28'
UNION ALL
SELECT * FROM {lists_sql('served')} WHERE date = '2023-04-28'
"""


def catch_up_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Backfill the (date, model) pairs missing from the store and return the inserted rows."""
    tables = InputTables(spark, data_dir)
    store = _open_list_store(tables, output)
    return publishing.publish_missing_days(
        tables.logs, tables.active, first, last, store, k
    )


CATCH_UP_MISSING_DAYS_SQL = f"""
WITH {LOG_CTES}
SELECT * FROM {lists_sql('served')} ANTI JOIN published_lists USING (date, modelo)
WHERE date BETWEEN '2023-04-10' AND '2023-05-07'
"""


def sync_active_advertisers(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Delete inactive advertisers' lists, backfill newly active advertisers and return the removed and added rows."""
    tables = InputTables(spark, data_dir)
    return publishing.sync_advertisers(
        tables.logs, tables.active, _open_list_store(tables, output), k
    )


SYNC_ACTIVE_ADVERTISERS_SQL = f"""
WITH {LOG_CTES}, {LIST_CTES}
SELECT *, 'removed' AS action FROM entries ANTI JOIN active_advertisers USING (advertiser_id)
UNION ALL
SELECT *, 'added' FROM {lists_sql('served')} ANTI JOIN published_lists USING (advertiser_id)
"""


def late_rows_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored lists with late-arriving rows and return the rank changes.

    An empty store is first seeded with lists built from the rows that arrived in time for the nightly runs.
    """
    tables = InputTables(spark, data_dir)
    store = Workspace(spark, output).store()
    counts = late_rows.count_by_arrival(tables.logs, tables.active)
    if not store.days():
        late_rows.publish_on_time_lists(counts, store, k)
    return late_rows.refresh_late_days(counts, store, k)


LATE_ROWS_REFRESH_SQL = f"""
WITH {LOG_CTES}, on_time AS (SELECT * FROM served WHERE received_at < date + INTERVAL 30 HOUR)
SELECT date, advertiser_id, modelo, product_id, a.rank AS old_rank, b.rank AS new_rank
FROM {lists_sql('on_time')} a FULL JOIN {lists_sql('served')} b USING (date, advertiser_id, modelo, product_id)
WHERE a.rank IS DISTINCT FROM b.rank
"""


def merge_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    received_from: date = LAST_WEEK_START,
    output: str | None = None,
) -> DataFrame:
    """Store counts for rows received before ``received_from``, merge the rest and return counts with merge status."""
    tables = InputTables(spark, data_dir)
    is_new = col("received_at") >= lit(received_from).cast(TIMESTAMP_NTZ)
    counts = RunningCounts(spark, Workspace(spark, output).path("running_counts"))
    counts.merge(tables.logs.filter(~is_new), batch_id=0)
    counts.merge(tables.logs.filter(is_new | isnull("received_at")), batch_id=1)
    return counts.read_with_status(since_batch=1)


MERGE_DAILY_COUNTS_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_view) AS views,
       CASE WHEN min(received_at) >= '2023-05-01' THEN 'inserted'
            WHEN max(received_at) < '2023-05-01' THEN 'unchanged' ELSE 'updated' END AS status
FROM counted GROUP BY date, advertiser_id, product_id
"""


def _open_list_store(tables: InputTables, output: str | None) -> ListStore:
    """Open the list store under ``output``, seeding it with the published lists if it is empty."""
    store = Workspace(tables.spark, output).store()
    if not store.days():
        publishing.import_lists(tables.lists, store)
    return store
