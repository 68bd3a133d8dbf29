"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling every product."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from adshelf.functions.dates import week_start
from adshelf.operators.counts import sum_columns
from adshelf.operators.logs import filter_active, mark_active, filter_valid_rows
from adshelf.operators.models import compute_daily_ctr
from adshelf.operators.traffic import cube_level
from adshelf.schemas import ADVERTISER_DAY

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
_HLL_BITS = 14

# A frequent-items sketch that tracks m items overestimates a count by at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256

_QUANTILE_ACCURACY = 10_000


def build_daily_product_sketches(
    views: DataFrame, active: DataFrame | None = None
) -> DataFrame:
    """Return the ``views`` count and a mergeable HLL sketch of distinct ``products`` per advertiser and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("product_id"), _HLL_BITS).alias("products")
    return filter_active(
        filter_valid_rows(views)
        .groupBy(*ADVERTISER_DAY)
        .agg(count("*").alias("views"), sketch),
        active,
    )


def estimate_distinct_products(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into views and estimated distinct products per advertiser and week, with subtotals."""
    weekly_sketches = daily_sketches.groupBy(
        "advertiser_id", week_start(col("date")).alias("week_start")
    ).agg(*sum_columns("views"), hll_union_agg("products").alias("products"))
    totals = weekly_sketches.cube("advertiser_id", "week_start").agg(
        *sum_columns("views"),
        hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
    )
    return totals.select(cube_level("week_start", "week"), "*")


def find_heavy_hitters(
    views: DataFrame, min_share: float = 0.0005, error_share: float = 0.0001
) -> DataFrame:
    """Find products with at least ``min_share`` of all views, in a single pass with bounded memory.

    Estimates never undercount, so there are no false negatives, and overcount by at most ``error_share`` of all views.
    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    if not 0 < error_share < min_share <= 1:
        raise ValueError("The shares must satisfy 0 < error_share < min_share <= 1")
    max_results = math.ceil(1 / (min_share - error_share))
    max_tracked = max(math.ceil(_FREQUENT_ITEMS_ERROR / error_share), max_results)
    sketch = (
        filter_valid_rows(views)
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias(
                "summary"
            ),
            count("*").alias("n"),
        )
        # approx_top_k_combine fails on empty input. Grouping by a constant makes an empty log yield no rows instead.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
            F.sum("n").alias("total_views"),
        )
    )
    return (
        sketch.select(
            inline(expr(f"approx_top_k_estimate(summary, {max_results})")),
            "total_views",
        )
        .toDF("product_id", "views", "total_views")
        .filter(col("views") / col("total_views") >= min_share)
    )


def estimate_ctr_quantiles(
    ads: DataFrame,
    active: DataFrame | None = None,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate daily percentiles of finite product CTRs. Each is an observed CTR with at most 0.01% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_ctr = compute_daily_ctr(ads).filter(col("impressions") > 0)
    daily_quantiles = (
        (
            daily_ctr
            if active is None
            else mark_active(daily_ctr, active).filter("is_active")
        )
        .groupBy("date")
        .agg(
            count("*").alias("n_rates"),
            percentile_approx("ctr", fractions, _QUANTILE_ACCURACY).alias("ctr"),
        )
        .withColumn("percentile", lit(list(percentiles)).cast("array<long>"))
    )
    exploded = daily_quantiles.select(
        "date", "n_rates", inline(arrays_zip("percentile", "ctr"))
    )
    return exploded.select("date", "percentile", "n_rates", "ctr")
