"""Offline evaluation metrics for recommendation lists, computed against the event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    try_divide,
)

from adshelf.operators.counts import count_ad_events, count_traffic, sum_columns
from adshelf.operators.joins import latest_date_as_of, skew_safe_join
from adshelf.operators.logs import filter_active, filter_valid_rows
from adshelf.operators.models import build_recommendations_from_counts, score_candidates
from adshelf.operators.ranking import exclusive_cumsum, top_k
from adshelf.schemas import (
    ADVERTISER_DAY,
    ADVERTISER_MODEL,
    ADVERTISER_PRODUCT,
    LIST_ENTRY_KEY,
    LIST_KEY,
    LIST_LENGTH,
    PRODUCT_DAY,
)
from adshelf.sources.scratch import materialize


def backtest(
    logs: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Count next-day clicks and views per day and model, in total and on the recommended products."""
    counts = materialize(count_traffic(logs, active))
    next_day = counts.filter(col("clicks") + col("views") > 0).withColumn(
        "date", date_sub("date", 1)
    )
    next_day_totals = next_day.groupBy(*ADVERTISER_DAY).agg(
        F.sum("clicks").alias("next_clicks"), F.sum("views").alias("next_views")
    )
    hits = (
        build_recommendations_from_counts(counts, k)
        .join(next_day, PRODUCT_DAY, "left")
        .groupBy(*LIST_KEY)
        .agg(
            F.sum("clicks").alias("caught_clicks"), F.sum("views").alias("caught_views")
        )
    )
    return (
        hits.join(next_day_totals, ADVERTISER_DAY, "left")
        .groupBy("date", "modelo")
        .agg(
            count("*").alias("n_lists"),
            *sum_columns("next_clicks", "caught_clicks", "next_views", "caught_views"),
        )
        .fillna(0)
    )


def listed_product_lift(ads: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute the ratio of listed to unlisted products' click-through rate per advertiser and model.

    Each event is attributed to the latest list dated before the event's day. This as-of lookup runs once per
    advertiser-day, not per event. Unlisted counts are derived by subtracting the listed counts from the totals.
    """
    counts = materialize(count_ad_events(ads))
    daily_totals = counts.groupBy(*ADVERTISER_DAY).agg(
        *sum_columns("clicks", "impressions")
    )
    model_days = daily_totals.join(
        lists.select(*ADVERTISER_MODEL).distinct(), "advertiser_id"
    )
    matched_days = latest_date_as_of(
        model_days, lists, ADVERTISER_MODEL, date_sub("date", 1), "list_date"
    )
    matched_days = materialize(matched_days.filter(col("list_date").isNotNull()))

    entries = (
        lists.select(*LIST_ENTRY_KEY).distinct().withColumnRenamed("date", "list_date")
    )
    listed_totals = (
        skew_safe_join(
            entries,
            matched_days.drop("clicks", "impressions"),
            [*ADVERTISER_MODEL, "list_date"],
        )
        .join(counts, PRODUCT_DAY)
        .groupBy(*ADVERTISER_MODEL)
        .agg(
            F.sum("clicks").alias("listed_clicks"),
            F.sum("impressions").alias("listed_impressions"),
        )
    )
    totals = matched_days.groupBy(*ADVERTISER_MODEL).agg(
        *sum_columns("clicks", "impressions")
    )
    listed_ctr, other_ctr = (
        try_divide(f"{group}_clicks", f"{group}_impressions")
        for group in ("listed", "other")
    )
    return (
        totals.join(listed_totals, ADVERTISER_MODEL, "left")
        .fillna(0)
        .withColumns(
            {
                f"other_{name}": col(name) - col(f"listed_{name}")
                for name in ("clicks", "impressions")
            }
        )
        .drop("clicks", "impressions")
        .withColumn("lift", try_divide(listed_ctr, other_ctr))
    )


def catalog_coverage(
    logs: DataFrame, lists: DataFrame, active: DataFrame | None = None
) -> DataFrame:
    """Return each advertiser's share of logged products ever listed and count of listed products never logged."""
    products = filter_valid_rows(logs).select(
        *ADVERTISER_PRODUCT, lit(True).alias("in_log")
    )
    products = products.unionByName(
        lists.select(*ADVERTISER_PRODUCT, lit(False).alias("in_log"))
    )
    is_seen = col("seen")
    is_listed = col("listed")
    advertisers = (
        products.groupBy(*ADVERTISER_PRODUCT)
        .agg(bool_or("in_log").alias("seen"), bool_or(~col("in_log")).alias("listed"))
        .groupBy("advertiser_id")
        .agg(
            count_if(is_seen).alias("n_products"),
            count_if(is_seen & is_listed).alias("n_recommended"),
            count_if(~is_seen).alias("n_unseen"),
        )
        .filter(col("n_products") > 0)
    )
    return filter_active(advertisers, active).withColumn(
        "coverage", col("n_recommended") / col("n_products")
    )


def count_cutoff_ties(
    logs: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """For each truncated list, count the products tied at the cutoff score and how many of them were dropped.

    Products are aggregated by score first, and only a list's top ``k`` scores can be the cutoff score.
    """
    scores = (
        score_candidates(count_traffic(logs, active))
        .groupBy(*LIST_KEY, "score")
        .agg(count("*").alias("n_tied"))
    )
    scores = materialize(scores)
    truncated = (
        scores.groupBy(*LIST_KEY)
        .agg(F.sum("n_tied").alias("n_candidates"))
        .filter(col("n_candidates") > k)
    )
    remaining_slots = k - col("n_better")
    return (
        top_k(scores, LIST_KEY, [desc("score")], k)
        .withColumn("n_better", exclusive_cumsum("n_tied", LIST_KEY, [desc("score")]))
        .filter(remaining_slots.between(1, col("n_tied")))
        .join(truncated, LIST_KEY)
        .select(
            *LIST_KEY,
            "n_candidates",
            "n_tied",
            (col("n_tied") - remaining_slots).alias("n_tied_dropped"),
        )
    )
