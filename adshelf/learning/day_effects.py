"""Adjust product click-through rates for advertiser-level day effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from adshelf.operators.counts import count_ad_events, sum_columns
from adshelf.operators.joins import salted_join
from adshelf.operators.logs import mark_active
from adshelf.schemas import ADVERTISER_DAY, ADVERTISER_PRODUCT
from adshelf.sources.scratch import materialize

_PARTITION_KEYS = ["advertiser_id", "salt"]


def day_adjusted_ctr(
    ads: DataFrame,
    active: DataFrame | None = None,
    iterations: int = 10,
    cells_per_salt: int = 10_000,
) -> DataFrame:
    """Fit clicks ~ impressions * product rate * day factor, and return each product's rate as ``adjusted_ctr``.

    Uses iterative proportional fitting: factors start at 1, then rates and factors are updated alternately. Each
    product's days are collected into one row, and products are partitioned once, with salting for large advertisers.
    An iteration then shuffles only sums per advertiser and day, plus a copy of the factors for each salt. Products
    without clicks have rate 0 and do not affect any factor, so they are excluded from the loop.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    cells = count_ad_events(ads).filter(col("impressions") > 0)
    cells = materialize(
        cells if active is None else mark_active(cells, active).filter("is_active")
    )
    products = materialize(build_salted_products(cells, cells_per_salt))
    clicked = (
        products.filter(col("clicks") > 0)
        .repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS)
        .persist()
    )
    try:
        rates = clicked.withColumn("rate", col("clicks") / col("impressions"))
        for _ in range(iterations - 1):
            rates = refit_rates(clicked, rates)
        fitted = materialize(
            rates.select(*ADVERTISER_PRODUCT, "clicks", "impressions", "rate")
        )
    finally:
        clicked.unpersist()
    unclicked = (
        products.filter(col("clicks") == 0)
        .withColumn("rate", lit(0.0))
        .select(fitted.columns)
    )
    return fitted.union(unclicked).withColumnRenamed("rate", "adjusted_ctr")


def build_salted_products(cells: DataFrame, cells_per_salt: int) -> DataFrame:
    """Aggregate to one row per advertiser and product, with a ``salt`` and a ``days`` array.

    Each day's ``place`` is its index in the advertiser's factor array. Days on which the advertiser had no clicks
    have a factor of 0 and are omitted.
    """
    window = Window.partitionBy("advertiser_id")
    has_clicks = col("clicks") > 0
    advertiser_days = cells.groupBy(*ADVERTISER_DAY).agg(
        *sum_columns("clicks"), count("*").alias("n_cells")
    )
    advertiser_days = advertiser_days.select(
        *ADVERTISER_DAY,
        when(has_clicks, count_if(has_clicks).over(window.orderBy("date")) - 1)
        .cast("int")
        .alias("place"),
        ceil(F.sum("n_cells").over(window) / cells_per_salt).alias("n_salts"),
    )
    day_struct = when(isnotnull("place"), struct("place", "clicks", "impressions"))
    return (
        salted_join(cells, advertiser_days, ADVERTISER_DAY, col("product_id"))
        .groupBy(*ADVERTISER_PRODUCT, "n_salts")
        .agg(
            *sum_columns("clicks", "impressions"),
            collect_list(day_struct).alias("days"),
        )
        .withColumn("salt", pmod(xxhash64("product_id"), col("n_salts")))
    )


def refit_rates(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Run one iteration: estimate the day factors from ``rates``, then update each product's ``rate``."""
    factors = materialize(
        rates.select("advertiser_id", "n_salts", "rate", inline("days"))
        .groupBy("advertiser_id", "n_salts", "place")
        .agg(
            _safe_divide(
                F.sum("clicks"), F.sum(col("impressions") * col("rate"))
            ).alias("factor")
        )
        .groupBy("advertiser_id", "n_salts")
        .agg(
            sort_array(collect_list(struct("place", "factor")))["factor"].alias(
                "factors"
            )
        )
        .select(
            "advertiser_id",
            "factors",
            explode(sequence(lit(0), col("n_salts") - 1)).alias("salt"),
        )
    )

    def add_exposure(acc: Column, day: Column) -> Column:
        return acc + day["impressions"] * col("factors")[day["place"]]

    exposure = aggregate("days", lit(0.0), add_exposure)
    return products.join(factors, _PARTITION_KEYS).withColumn(
        "rate", _safe_divide(col("clicks"), exposure)
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_divide(dividend, divisor), lit(0.0))
