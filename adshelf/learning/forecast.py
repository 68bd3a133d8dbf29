"""Forecast each product's views for the next week.

A product's views are modelled as its share of daily traffic, so a global traffic spike does not inflate forecasts.
Older days are down-weighted by exponential decay. The forecast is the median of a Poisson count, which minimises
absolute error. The decay half-life and a damping factor for the mean are tuned by forecasting the last training week
from the preceding days.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    when,
)

from adshelf.functions.dates import days_between
from adshelf.learning.scorecard import Scorecard
from adshelf.operators.counts import count_views
from adshelf.operators.logs import filter_by_date_range
from adshelf.schemas import ADVERTISER_PRODUCT
from adshelf.sources.scratch import materialize

WEEK = timedelta(days=7)

_HALF_LIVES_IN_DAYS = [1.5, 3.0, 6.0, 12.0, 48.0]
_DAMPINGS = [0.8, 0.9, 1.0]


def forecast_views(
    views: DataFrame, active: DataFrame | None, start: date, end: date
) -> tuple[DataFrame, Scorecard]:
    """Forecast the week after ``end`` for every product viewed from ``start`` through ``end``.

    The result also includes the last training week's views, which serve as the baseline, and any actual views logged
    for the forecast week.
    """
    counts = materialize(
        count_views(filter_by_date_range(views, start, end + WEEK), active)
    )
    train_df = counts.filter(col("date") <= end)
    traffic = dict.fromkeys(days_between(start, end), 0) | dict(
        train_df.groupBy("date").sum("views").collect()
    )
    half_life, damping = _tune_hyperparameters(train_df, traffic, end - WEEK)

    weekly_views = WEEK.days * _estimate_daily_views(list(traffic.values()))
    forecasts = materialize(
        counts.groupBy(*ADVERTISER_PRODUCT)
        .agg(
            F.min("date").alias("first_seen"),
            _views_in_week_after(end - WEEK).alias("last_week_views"),
            _views_in_week_after(end).alias("actual_views"),
            _poisson_median(
                _decayed_view_share(traffic, end, half_life) * weekly_views * damping
            ).alias("forecast"),
        )
        .filter(col("first_seen") <= end)
        .drop("first_seen")
    )
    errors = forecasts.agg(
        _absolute_error(col("forecast")), _absolute_error(col("last_week_views"))
    ).first()
    return forecasts, Scorecard("summed absolute error", *errors)


def _tune_hyperparameters(
    train_df: DataFrame, traffic: dict[date, int], cutoff: date
) -> tuple[float, float]:
    """Grid-search the half-life and damping factor in one pass, validating on the week after ``cutoff``."""
    week_traffic = sum(total for day, total in traffic.items() if day > cutoff)
    shares = array(
        *[
            _decayed_view_share(traffic, cutoff, half_life)
            for half_life in _HALF_LIVES_IN_DAYS
        ]
    )
    best = (
        train_df.groupBy(*ADVERTISER_PRODUCT)
        .agg(shares.alias("shares"), _views_in_week_after(cutoff).alias("actual_views"))
        .select("actual_views", posexplode("shares").alias("choice", "share"))
        .withColumn("damping", explode(lit(_DAMPINGS)))
        .groupBy("choice", "damping")
        .agg(
            _absolute_error(
                _poisson_median(col("share") * week_traffic * col("damping"))
            ).alias("error")
        )
        .orderBy("error", desc("choice"), desc("damping"))
        .first()
    )
    return (
        (_HALF_LIVES_IN_DAYS[best.choice], best.damping)
        if best
        else (_HALF_LIVES_IN_DAYS[-1], 1.0)
    )


def _estimate_daily_views(totals: list[int]) -> float:
    """Estimate daily views as the median nonzero daily total times the fraction of days with traffic."""
    nonzero_totals = [total for total in totals if total]
    return (
        median(nonzero_totals) * len(nonzero_totals) / len(totals)
        if nonzero_totals
        else 0.0
    )


def _decayed_view_share(
    traffic: dict[date, int], cutoff: date, half_life: float
) -> Column:
    """Return an aggregate expression for a product's exponentially weighted share of views through ``cutoff``."""
    daily_decay = 0.5 ** (1 / half_life)
    weighted_total = sum(
        total * daily_decay ** (cutoff - day).days
        for day, total in traffic.items()
        if day <= cutoff
    )
    age = datediff(lit(cutoff), "date")
    return F.sum(
        when(age >= 0, col("views") * F.pow(daily_decay, age)).otherwise(0.0)
    ) / (weighted_total or 1.0)


def _views_in_week_after(day: date) -> Column:
    return F.sum(
        when((col("date") > day) & (col("date") <= day + WEEK), col("views")).otherwise(
            0
        )
    )


def _poisson_median(mean: Column) -> Column:
    return floor(mean + 1 / 3).cast("double")


def _absolute_error(forecast: Column) -> Column:
    return F.sum(F.abs(forecast - col("actual_views")))
