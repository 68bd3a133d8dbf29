"""Exploration slots for low-impression products in the CTR lists.

Recommending only established products yields no feedback on the rest. The last slots of each list therefore go to
the products with the highest sliding-window upper confidence bound (Garivier and Moulines, 2011). A product that
keeps underperforming loses its slot as its bound falls, and can return once those events leave the window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lit

from adshelf.functions.rates import wilson_upper_bound
from adshelf.operators.counts import count_ad_events
from adshelf.operators.joins import skew_safe_join
from adshelf.operators.lists import deduplicate_entries, filter_lists
from adshelf.operators.logs import filter_active
from adshelf.operators.models import RANKED_PRODUCT_COLUMNS
from adshelf.operators.ranking import top_k
from adshelf.operators.variants import sum_trailing_counts
from adshelf.schemas import (
    ADVERTISER_DAY,
    CTR_MODEL,
    LIST_LENGTH,
    LOOKBACK_DAYS,
    PRODUCT_DAY,
)
from adshelf.sources.scratch import materialize


def add_exploration_slots(
    ads: DataFrame,
    active: DataFrame | None,
    lists: DataFrame,
    k: int = LIST_LENGTH,
    trial_places: int = 4,
    impression_threshold: int = 30,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add up to ``trial_places`` exploration slots to the end of each published CTR list, capping its length at ``k``.

    Candidates are unlisted products with fewer than ``impression_threshold`` impressions in the window ending on the
    list's date; later events are ignored. ``role`` is ``published`` or ``trial``, and trial rows include the
    ``clicks``, ``impressions`` and ``upper_bound`` used to select them. Unfilled slots keep their published entries.
    """
    entries = filter_active(
        deduplicate_entries(filter_lists(lists, modelo=CTR_MODEL)), active
    )
    published = materialize(
        top_k(entries, ADVERTISER_DAY, ["rank"], k, name="place").select(
            *PRODUCT_DAY, "place"
        )
    )

    start, end = (
        lit(day).cast("date")
        for day in published.agg(F.min("date"), F.max("date")).first()
    )
    counts = count_ad_events(ads, active).filter(
        col("date").between(date_sub(start, lookback_days), end)
    )
    trailing_counts = sum_trailing_counts(counts, lookback_days).filter(
        col("date").between(start, end)
    )
    candidates = trailing_counts.filter(
        col("impressions") < impression_threshold
    ).withColumn("upper_bound", wilson_upper_bound())
    ucb_order = [desc("upper_bound"), desc("clicks"), "product_id"]
    # At most k candidates are already listed, so the top k + trial_places always include the ones to select.
    top_candidates = top_k(
        candidates, ADVERTISER_DAY, ucb_order, k + trial_places, name="place"
    )
    list_keys = published.filter(col("place") == 1).select(*ADVERTISER_DAY)
    unlisted = skew_safe_join(top_candidates, list_keys, ADVERTISER_DAY).join(
        published, PRODUCT_DAY, "left_anti"
    )
    trials = top_k(unlisted, ADVERTISER_DAY, ["place"], trial_places, name="place")

    combined = published.withColumn("role", lit("published"))
    combined = combined.unionByName(
        trials.withColumn("role", lit("trial")), allowMissingColumns=True
    )
    is_trial = col("role") == "trial"
    selected = top_k(combined, ADVERTISER_DAY, [is_trial.desc(), "place"], k)
    ranked = top_k(selected, ADVERTISER_DAY, [is_trial, "place"], k)
    return ranked.select(
        *RANKED_PRODUCT_COLUMNS, "role", "clicks", "impressions", "upper_bound"
    )
