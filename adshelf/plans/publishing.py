"""Populate and repair the recommendation store from the combined logs or from an export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from adshelf.functions.dates import days_between
from adshelf.operators.counts import count_traffic_with_rejects
from adshelf.operators.joins import skew_safe_join
from adshelf.operators.lists import with_combined_key, with_true_ranks
from adshelf.operators.logs import (
    collect_distinct_dates,
    filter_active,
    filter_by_dates,
)
from adshelf.operators.models import (
    build_recommendations_from_counts,
    build_recommendations,
)
from adshelf.schemas import LIST_LENGTH, MODELS
from adshelf.session import run_concurrently
from adshelf.sources.day_tables import ListStore
from adshelf.sources.formats import PARQUET, publish_table
from adshelf.sources.scratch import materialize
from adshelf.sources.workspace import Workspace


def import_lists(lists: DataFrame, store: ListStore) -> DataFrame:
    """Overwrite the store with exported lists, renumbering ranks in order from 1, and return its contents."""
    store.replace_all(with_true_ranks(lists))
    return store.read()


def backfill(
    logs: DataFrame,
    active: DataFrame,
    workspace: Workspace,
    k: int = LIST_LENGTH,
    fmt: str = PARQUET,
) -> DataFrame:
    """Overwrite the workspace's store with both models' lists for every day in the logs, and return its contents.

    Also writes the same rows with their combined key to ``overlap``, and undated log rows to ``set_aside``.
    The logs are scanned only once.
    """
    counts = materialize(count_traffic_with_rejects(logs))
    rejects = counts.filter(isnull("date")).select("reject.*").drop("serial")
    store = workspace.store(fmt)
    run_concurrently(
        logs.sparkSession,
        lambda: store.replace_all(
            build_recommendations_from_counts(
                filter_active(counts.filter(isnotnull("date")), active), k
            )
        ),
        lambda: publish_table(
            rejects, workspace.path("set_aside"), fmt, ["log_name"], rebalance=False
        ),
    )
    published = store.read()
    publish_table(with_combined_key(published), workspace.path("overlap"), fmt)
    return published


def republish_day(
    logs: DataFrame,
    active: DataFrame,
    day: date,
    store: ListStore,
    k: int = LIST_LENGTH,
) -> None:
    """Rebuild one day's lists directly from the logs. Its existing lists are deleted even if the result is empty."""
    store.replace_days(
        build_recommendations(filter_by_dates(logs, [day]), active, k), [day]
    )


def find_missing_days(
    store: ListStore, start_date: date, end_date: date
) -> dict[str, list[date]]:
    """Return, for each model, the days in the date range that have no stored lists."""
    days = days_between(start_date, end_date)
    stored = (
        store.read(days)
        .filter(col("modelo").isin(MODELS))
        .select("modelo", "date")
        .distinct()
    )
    existing_partitions = {tuple(row) for row in stored.collect()}
    return {
        model: [day for day in days if (model, day) not in existing_partitions]
        for model in MODELS
    }


def publish_missing_days(
    logs: DataFrame,
    active: DataFrame,
    start_date: date,
    end_date: date,
    store: ListStore,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Publish the missing (date, model) partitions in the date range and return the added rows.

    Each partition directory is moved into place once fully written; existing partitions are not rewritten.
    """
    missing_by_model = find_missing_days(store, start_date, end_date)
    days = sorted(set().union(*missing_by_model.values()))
    is_missing = lit(False)
    for model, missing_days in missing_by_model.items():
        is_missing |= (col("modelo") == model) & col("date").isin(missing_days)
    if days:
        store.put(
            build_recommendations(filter_by_dates(logs, days), active, k).filter(
                is_missing
            )
        )
    return store.read(days).filter(is_missing)


def sync_advertisers(
    logs: DataFrame, active: DataFrame, store: ListStore, k: int = LIST_LENGTH
) -> DataFrame:
    """Delete inactive advertisers' lists, backfill lists for new advertisers, and return the changed rows.

    Each returned row has an ``action`` of ``removed`` or ``added``. Only days with changes are rewritten.
    """
    active_ids = active.select("advertiser_id")
    stored = store.read()
    new_ids = materialize(
        active_ids.join(
            stored.select("advertiser_id").distinct(), "advertiser_id", "left_anti"
        )
    )
    removed = skew_safe_join(
        stored, active_ids, ["advertiser_id"], "left_anti"
    ).withColumn("action", lit("removed"))
    changes = materialize(
        removed.unionByName(
            build_recommendations(logs, new_ids, k).withColumn("action", lit("added"))
        )
    )
    if changed_days := collect_distinct_dates(changes):
        added = changes.filter(col("action") == "added").drop("action")
        store.replace_days(
            filter_active(store.read(changed_days), active).unionByName(added),
            changed_days,
        )
    return changes
