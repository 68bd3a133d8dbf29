"""Traffic reports computed from the event logs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    unix_date,
    when,
)

from adshelf.functions.rates import reported_ctr
from adshelf.operators.counts import (
    count_ad_events,
    count_traffic,
    count_views,
    sum_columns,
)
from adshelf.operators.logs import (
    filter_active,
    filter_by_date_range,
    filter_valid_rows,
)
from adshelf.operators.ranking import top_k_products, add_row_numbers, exclusive_cumsum
from adshelf.schemas import (
    ADVERTISER_DAY,
    ADVERTISER_PRODUCT,
    LIST_LENGTH,
    LOOKBACK_DAYS,
    PRODUCT_DAY,
)


def sorted_view_counts(views: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Return daily view counts with a global ``position``, ordered by the advertiser-day key and descending views."""
    numbered = add_row_numbers(
        count_views(views, active), [*ADVERTISER_DAY, desc("views"), "product_id"]
    )
    return numbered.select("position", *PRODUCT_DAY, "views")


def rollup_traffic(logs: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Aggregate traffic per advertiser and day, per advertiser, per day and overall. ``level`` gives the grain."""
    totals = (
        count_traffic(logs, active)
        .cube("advertiser_id", "date")
        .agg(
            *sum_columns("impressions", "clicks", "views"),
            count_distinct("product_id").alias("n_products"),
        )
    )
    return totals.select(cube_level("date", "day"), "*", reported_ctr().alias("ctr"))


def cube_level(period_column: str, period: str) -> Column:
    """Return a row's aggregation ``level`` in an advertiser-period cube. Both keys must be non-null before cubing."""
    all_advertisers = isnull("advertiser_id")
    all_periods = isnull(period_column)
    level = (
        when(all_advertisers & all_periods, "total")
        .when(all_advertisers, period)
        .when(all_periods, "advertiser")
    )
    return level.otherwise(f"advertiser_{period}").alias("level")


def find_trending_products(
    views: DataFrame,
    active: DataFrame | None,
    end_date: date,
    k: int = LIST_LENGTH,
    period_days: int = 7,
) -> DataFrame:
    """Return each advertiser's top ``k`` products by view growth between the last two periods up to ``end_date``."""
    start_date = end_date - timedelta(days=2 * period_days - 1)
    is_recent = col("date") > end_date - timedelta(days=period_days)
    gains = (
        filter_valid_rows(filter_by_date_range(views, start_date, end_date))
        .groupBy(*ADVERTISER_PRODUCT)
        .agg(
            count_if(is_recent).alias("views"),
            count_if(~is_recent).alias("previous_views"),
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
    )
    ranked = top_k_products(
        filter_active(gains, active), ["advertiser_id"], col("gain"), k
    )
    return ranked.select(
        "advertiser_id", "rank", "product_id", "views", "previous_views", "gain"
    )


def compute_view_concentration(
    views: DataFrame, active: DataFrame | None = None
) -> DataFrame:
    """Measure how concentrated each advertiser's views are in its most viewed products.

    Uses a histogram with one bin per distinct view count to avoid sorting each catalogue. An advertiser with
    n views has fewer than sqrt(2n) bins.
    """
    view_count = col("views")
    bin_size = col("count")
    products_before = col("products_before")
    partition_by = ["advertiser_id"]
    order_by = [view_count.desc()]
    histogram = (
        count_views(views, active, by=ADVERTISER_PRODUCT)
        .groupBy("advertiser_id", "views")
        .count()
    )
    histogram = histogram.withColumns(
        {
            "products_before": exclusive_cumsum(bin_size, partition_by, order_by),
            "views_before": exclusive_cumsum(
                bin_size * view_count, partition_by, order_by
            ),
            "all_products": F.sum(bin_size).over(Window.partitionBy(*partition_by)),
            "all_views": F.sum(bin_size * view_count).over(
                Window.partitionBy(*partition_by)
            ),
        }
    )

    def clamp_to_bin_size(n_products: Column) -> Column:
        return greatest(lit(0), least(bin_size, n_products))

    def views_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                rank.between(products_before + 1, products_before + bin_size),
                view_count,
            )
        )

    # Products still needed to reach 80% of views. Integer ceiling division keeps the boundary exact.
    products_needed = expr(
        "(4 * all_views - 5 * views_before + 5 * views - 1) div (5 * views)"
    )
    median_rank = (col("all_products") + 1) / 2
    return histogram.groupBy("advertiser_id").agg(
        F.sum(bin_size).alias("n_products"),
        F.sum(bin_size * view_count).alias("views"),
        (
            F.sum(clamp_to_bin_size(LIST_LENGTH - products_before) * view_count)
            / F.sum(bin_size * view_count)
        ).alias("top20_share"),
        F.sum(clamp_to_bin_size(products_needed)).alias("n_for_80"),
        (
            (views_at_rank(floor(median_rank)) + views_at_rank(ceil(median_rank))) / 2
        ).alias("median_views"),
    )


def detect_click_anomalies(
    ads: DataFrame,
    active: DataFrame | None = None,
    min_clicks: int = 10,
    factor: int = 3,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the days on which an advertiser's CTR exceeds ``factor`` times its CTR over the lookback window."""
    lookback_window = (
        Window.partitionBy("advertiser_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_counts = count_ad_events(ads, active, by=ADVERTISER_DAY).withColumns(
        {
            f"base_{name}": coalesce(F.sum(name).over(lookback_window), lit(0))
            for name in ("clicks", "impressions")
        }
    )
    # Compare CTRs by cross-multiplying. Use decimals because the product of two large counts can overflow 64 bits.
    clicks, base_clicks = (
        col(name).cast("decimal(19,0)") for name in ("clicks", "base_clicks")
    )
    is_spike = (
        clicks * col("base_impressions") > base_clicks * col("impressions") * factor
    )
    return daily_counts.filter((col("clicks") >= min_clicks) & is_spike)
