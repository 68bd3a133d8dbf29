"""The daily job: stage the previous day's events, then score them.

The run date is passed in rather than read from the system clock, so a run that spans midnight or a later rerun
behaves the same way. Outputs are partitioned by data date, not run date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, count_distinct, date_add, lit

from adshelf.functions.dates import format_iso_date
from adshelf.operators.logs import filter_by_dates, filter_rows_to_stage
from adshelf.operators.models import build_recommendations
from adshelf.schemas import LIST_LENGTH
from adshelf.session import run_concurrently
from adshelf.sources.day_tables import ListStore
from adshelf.sources.staged_logs import StagedLogs


def get_data_date(run_date: date) -> date:
    """Return the date a run processes: the day before ``run_date``."""
    return run_date - timedelta(days=1)


def stage_day(
    logs: DataFrame, active: DataFrame, run_date: date, staging: StagedLogs
) -> DataFrame:
    """Stage active advertisers' events for the data date, quarantine undated rows, and return the staged events.

    The date filter is pushed down to the scan. For logs with source file tracking, only files that no earlier run has
    seen are read in full.
    """
    data_date = get_data_date(run_date)
    run_concurrently(
        logs.sparkSession,
        lambda: staging.rejects.check(logs, label=f"the logs of {run_date}"),
        lambda: staging.replace_day(
            filter_rows_to_stage(filter_by_dates(logs, [data_date]), active), data_date
        ),
    )
    return staging.read(data_date)


def score_day(
    run_date: date, staging: StagedLogs, store: ListStore, k: int = LIST_LENGTH
) -> DataFrame:
    """Publish and return both models' lists for a fully staged day. Other days are left unchanged."""
    data_date = get_data_date(run_date)
    store.replace_days(build_recommendations(staging.read(data_date), k=k), [data_date])
    return store.read([data_date])


def run_daily(
    logs: DataFrame,
    active: DataFrame,
    run_date: date,
    staging: StagedLogs,
    store: ListStore,
    k: int = LIST_LENGTH,
    resume: bool = False,
) -> DataFrame:
    """Stage and score one day. With ``resume``, skip staging if the day is already fully staged."""
    if not (resume and staging.has_day(get_data_date(run_date))):
        stage_day(logs, active, run_date, staging)
    return score_day(run_date, staging, store, k)


def stage_history(logs: DataFrame, active: DataFrame, staging: StagedLogs) -> DataFrame:
    """Stage all days in a single pass and return a summary of what was written per log and day."""
    staging.replace_all(filter_rows_to_stage(logs, active))
    run_date = format_iso_date(date_add("date", 1))
    dataset_name = concat("log_name", lit("_filtered_"), run_date, lit(".csv"))
    return (
        staging.read()
        .groupBy("log_name", "date")
        .agg(
            dataset_name.alias("dataset_name"),
            count("*").alias("n_rows"),
            count_distinct("advertiser_id").alias("n_advertisers"),
        )
    )
