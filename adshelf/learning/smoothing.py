"""Empirical Bayes smoothing of click-through rates.

Clicks are modelled as Poisson with a mean of impressions times the product's true rate, and true rates share a gamma
prior. Its shape and rate act as pseudo-counts of clicks and impressions for every product.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, log1p

from adshelf.operators.counts import count_ad_events, sum_columns
from adshelf.operators.models import RANKED_PRODUCT_COLUMNS
from adshelf.operators.ranking import top_k_products
from adshelf.schemas import ADVERTISER_DAY, LIST_LENGTH
from adshelf.sources.scratch import materialize

# Number of shape values evaluated per pass. The initial grid spans 1e-6 to 1e8.
_SHAPE_GRID_SIZE = 17
_LOG_SHAPE_BOUNDS = (math.log(1e-6), math.log(1e8))
_LOG_SHAPE_TOLERANCE = 0.01
_MAX_PASSES = 60


@dataclass(frozen=True)
class CtrPrior:
    """Pseudo-counts added to each product's observed clicks and impressions."""

    clicks: float
    impressions: float


def fit_prior(counts: DataFrame) -> CtrPrior:
    """Fit the prior by maximum likelihood on rows with impressions, or return a neutral prior if there are none.

    The likelihood depends only on the frequency of each (clicks, impressions) pair. This exact histogram stays in
    Spark, and each pass evaluates a grid of shape values, each with a Newton step for the mean rate. The grid is
    refined around the best value.
    """
    with_impressions = counts.filter(col("impressions") > 0)
    clicks, impressions = with_impressions.agg(
        *sum_columns("clicks", "impressions")
    ).first()
    if not clicks:
        # With no clicks, the likelihood increases monotonically as the mean rate approaches zero.
        return CtrPrior(1e-6, float(impressions)) if impressions else CtrPrior(1.0, 1.0)
    histogram = materialize(with_impressions.groupBy("clicks", "impressions").count())
    log_rate = math.log(clicks / impressions)
    log_shape = np.mean(_LOG_SHAPE_BOUNDS)
    radius = np.ptp(_LOG_SHAPE_BOUNDS) / 2
    for _ in range(_MAX_PASSES):
        grid = np.unique(
            np.clip(
                np.linspace(log_shape - radius, log_shape + radius, _SHAPE_GRID_SIZE),
                *_LOG_SHAPE_BOUNDS,
            )
        )
        log_likelihoods, gradients, curvatures = _evaluate_shapes(
            histogram, np.exp(grid), math.exp(log_rate)
        )
        steps = np.clip(gradients / curvatures, -1, 1)
        gains = steps * (gradients - curvatures * steps / 2)
        best_idx = np.argmax(log_likelihoods + gains)
        should_refine = (
            gains[best_idx] < 1e-6 and abs(grid[best_idx] - log_shape) < 0.99 * radius
        )
        log_shape = grid[best_idx]
        log_rate = log_rate + steps[best_idx]
        if (
            should_refine
            and (radius := 2 * radius / (_SHAPE_GRID_SIZE - 1)) < _LOG_SHAPE_TOLERANCE
        ):
            break
    return CtrPrior(math.exp(log_shape), math.exp(log_shape - log_rate))


def smoothed_top_ctr(
    ads: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products by CTR smoothed with a prior fitted to the log, so a single click does not dominate."""
    counts = materialize(count_ad_events(ads, active))
    prior = fit_prior(counts)
    scored = counts.withColumn(
        "score",
        (col("clicks") + prior.clicks) / (col("impressions") + prior.impressions),
    )
    return (
        top_k_products(scored, ADVERTISER_DAY, col("score"), k)
        .select(*RANKED_PRODUCT_COLUMNS, "clicks", "impressions", "score")
        .withColumns(
            {
                "prior_clicks": lit(prior.clicks),
                "prior_impressions": lit(prior.impressions),
            }
        )
    )


def _evaluate_shapes(
    histogram: DataFrame, shapes: np.ndarray, mean_rate: float
) -> np.ndarray:
    """Return each shape's mean log-likelihood (up to a constant) and its gradient and curvature in log mean rate."""
    shape = col("shape")
    clicks = col("clicks")
    expected = col("impressions") * mean_rate
    odds = expected / shape
    terms = (
        _log_gamma(clicks + shape)
        - _log_gamma(shape)
        - shape * log1p(odds)
        - clicks * log1p(1 / odds),
        (clicks - expected) / (1 + odds),
        (clicks + shape) * odds / (1 + odds) ** 2,
    )
    by_shape = histogram.withColumn("shape", explode(lit(shapes))).groupBy("shape")
    means = by_shape.agg(
        *[F.sum(term * col("count")) / F.sum("count") for term in terms]
    )
    return np.array(sorted(means.collect())).T[1:]


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma up to a constant using Stirling's series at ``x + 6``. The error is about 1e-7."""
    z = x + 6
    return (
        (z - 0.5) * log(z)
        - z
        + 1 / (12 * z)
        - 1 / (360 * z**3)
        - log(math.prod(x + n for n in range(6)))
    )
