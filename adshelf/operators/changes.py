"""Day-over-day changes in recommendation lists.

Each window partition holds the dates of one list or one listed product, so its size is bounded by the number of days.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from adshelf.functions.dates import explode_date_offsets
from adshelf.functions.lists import timeline
from adshelf.operators.joins import skew_safe_join
from adshelf.operators.lists import (
    list_sizes,
    filter_recent_lists,
    filter_lists,
    with_true_ranks,
)
from adshelf.operators.ranking import add_row_numbers
from adshelf.schemas import ADVERTISER_MODEL, LIST_ENTRY_KEY, LIST_KEY

Scope = Literal["global", "advertiser"]

_LISTED_PRODUCT_KEYS = [*ADVERTISER_MODEL, "product_id"]
_SCOPE_KEYS = {"global": ["product_id"], "advertiser": _LISTED_PRODUCT_KEYS}


def count_new_products(
    lists: DataFrame,
    scope: Scope = "global",
    day: date | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Count each list's products that were not recommended the previous day, ranking advertisers in ``position``.

    In the ``global`` scope a product is new only if no advertiser or model listed it the previous day. The
    ``advertiser`` scope compares within the same advertiser and model. Lists with no new products are omitted.
    """
    keys = _SCOPE_KEYS[scope]
    if day is not None:
        lists = filter_recent_lists(lists, day, lookback_days=1)
    previous_day = lists.select(date_add("date", 1).alias("date"), *keys).distinct()
    added = skew_safe_join(
        filter_lists(lists, day=day, modelo=modelo),
        previous_day,
        ["date", *keys],
        "left_anti",
    )
    counts = added.groupBy("date", "modelo", "advertiser_id").agg(
        count_distinct("product_id").alias("n_new")
    )
    return add_row_numbers(
        counts, [desc("n_new"), "advertiser_id"], by=["date", "modelo"]
    )


def rank_by_size_variation(lists: DataFrame) -> DataFrame:
    """Rank each model's advertisers by the total absolute change in list size between published days."""
    next_size = lead("n_products").over(_date_window(*ADVERTISER_MODEL))
    totals = (
        list_sizes(lists)
        .withColumn("change", F.abs(next_size - col("n_products")))
        .groupBy("modelo", "advertiser_id")
        .agg(
            timeline("change").alias("variations"),
            zeroifnull(F.sum("change")).alias("total"),
        )
    )
    return add_row_numbers(totals, [desc("total"), "advertiser_id"], by=["modelo"])


def rank_by_turnover(lists: DataFrame) -> DataFrame:
    """Rank each model's advertisers by the share of their products replaced day over day."""
    entries = (
        lists.select(*LIST_ENTRY_KEY)
        .distinct()
        .withColumn("stayed", _has_previous_day(*_LISTED_PRODUCT_KEYS))
    )
    daily = entries.groupBy(*LIST_KEY).agg(
        count("*").alias("size"), count_if(~col("stayed")).alias("entered")
    )
    totals = (
        daily.withColumn("comparable", _has_previous_day(*ADVERTISER_MODEL))
        .filter("comparable")
        .groupBy("modelo", "advertiser_id")
        .agg(
            count("*").alias("n_days"),
            F.sum("size").alias("n_listed"),
            F.sum("entered").alias("n_new"),
        )
        .withColumn("turnover", col("n_new") / col("n_listed"))
    )
    return add_row_numbers(totals, [desc("turnover"), "advertiser_id"], by=["modelo"])


def find_list_gaps(lists: DataFrame) -> DataFrame:
    """Find the gaps between published dates for each advertiser and model."""
    return (
        lists.select("modelo", "advertiser_id", "date")
        .distinct()
        .withColumn("next_date", lead("date").over(_date_window(*ADVERTISER_MODEL)))
        .withColumn("missing_days", (datediff("next_date", "date") - 1).cast("long"))
        .filter(col("missing_days") > 0)
    )


def classify_rank_changes(lists: DataFrame) -> DataFrame:
    """Label each product as entered, left, up, down or same, for lists also published on the previous day."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    is_current = col("date") == col("listed_on")
    # Explode each entry to its own date and the next, to compute ranks once and avoid a self-join.
    rank_pairs = (
        with_true_ranks(lists)
        .withColumnRenamed("date", "listed_on")
        .withColumn("date", explode_date_offsets(col("listed_on"), 0, 1))
        .groupBy(*LIST_ENTRY_KEY)
        .agg(
            F.min(when(~is_current, rank)).alias("previous_rank"),
            F.min(when(is_current, rank)).alias("rank"),
        )
    )
    list_days = (
        lists.select(*LIST_KEY)
        .distinct()
        .withColumn("comparable", _has_previous_day(*ADVERTISER_MODEL))
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    comparable = skew_safe_join(
        rank_pairs, list_days.filter("comparable"), LIST_KEY, "left_semi"
    )
    return comparable.withColumn("movement", movement)


def find_product_streaks(lists: DataFrame) -> DataFrame:
    """Find every streak of consecutive days on which a product appeared in an advertiser's list."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the group key.
    streak_id = unix_date("date") - row_number().over(
        _date_window(*_LISTED_PRODUCT_KEYS)
    )
    return (
        with_true_ranks(lists)
        .withColumn("run", streak_id)
        .groupBy(*_LISTED_PRODUCT_KEYS, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )


def _date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def _has_previous_day(*keys: str) -> Column:
    """Check whether the key also has a row on the previous calendar day."""
    return lag("date").over(_date_window(*keys)).eqNullSafe(date_sub("date", 1))
