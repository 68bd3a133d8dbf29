"""Carrying uploaded events through to the published lists."""

from pyspark.sql import DataFrame

from adshelf.operators.counts import count_traffic, sum_columns
from adshelf.operators.joins import skew_safe_join
from adshelf.operators.logs import collect_distinct_dates, filter_by_dates
from adshelf.operators.models import build_recommendations_from_counts, score_candidates
from adshelf.plans.intake import UploadedLogs
from adshelf.schemas import (
    ADVERTISER_DAY,
    LIST_ENTRY_KEY,
    LIST_KEY,
    LIST_LENGTH,
    PRODUCT_DAY,
    RECOMMENDATIONS,
)
from adshelf.sources.day_tables import ListStore
from adshelf.sources.scratch import materialize


def publish_uploads(
    uploads: DataFrame,
    uploaded: UploadedLogs,
    logs: DataFrame,
    active: DataFrame,
    store: ListStore,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Load a delivery and rebuild the lists that its files touch, or touched in a version that they replace.

    Returns those of the lists that uploaded events now count for, each product with the ``old_rank`` that the logs
    alone give it. Only days on which a list differs are rewritten, so a second run changes nothing, and a run that
    stopped halfway is completed by running it again.
    """
    uploaded.load(uploads)
    affected = materialize(
        _affected_list_keys(count_traffic(uploaded.events_ever_named(uploads), active))
    )
    days = collect_distinct_dates(affected)

    def affected_counts(events: DataFrame) -> DataFrame:
        counts = count_traffic(filter_by_dates(events, days))
        return materialize(
            skew_safe_join(
                counts, affected.select(*ADVERTISER_DAY), ADVERTISER_DAY, "left_semi"
            )
        )

    logged = affected_counts(logs)
    added = affected_counts(uploaded.read().accepted)
    totals = (
        logged.union(added)
        .groupBy(*PRODUCT_DAY)
        .agg(*sum_columns("clicks", "impressions", "views"))
    )
    rebuilt = materialize(
        build_recommendations_from_counts(totals, k).join(
            affected, LIST_KEY, "left_semi"
        )
    )

    before = store.read(days).join(affected, LIST_KEY, "left_semi")
    if changed_days := collect_distinct_dates(
        before.exceptAll(rebuilt).union(rebuilt.exceptAll(before))
    ):
        others = store.read(changed_days).join(affected, LIST_KEY, "left_anti")
        store.replace_days(
            others.unionByName(filter_by_dates(rebuilt, changed_days)), changed_days
        )

    old_ranks = build_recommendations_from_counts(logged, k).withColumnRenamed(
        "rank", "old_rank"
    )
    touched = rebuilt.join(_affected_list_keys(added), LIST_KEY, "left_semi")
    return touched.join(old_ranks, LIST_ENTRY_KEY, "left").select(
        *RECOMMENDATIONS.names, "old_rank"
    )


def _affected_list_keys(counts: DataFrame) -> DataFrame:
    return score_candidates(counts).select(*LIST_KEY).distinct()
