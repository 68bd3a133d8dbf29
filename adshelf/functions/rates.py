"""Click-through rate (CTR) expressions and confidence bounds. Zero counts never produce NaN or raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, sqrt, try_divide, when

Z_95 = 1.96


def reported_ctr() -> Column:
    """Return the CTR used for reporting: ``clicks / impressions``, or null if there are no impressions."""
    return try_divide("clicks", "impressions")


def ranking_ctr() -> Column:
    """Return the CTR used for ranking: infinity for clicks without impressions, null if both are zero."""
    return coalesce(reported_ctr(), when(col("clicks") > 0, float("inf")))


def wilson_lower_bound(z: float = Z_95) -> Column:
    """Return the lower bound of the CTR's Wilson score interval; exactly 0 if there are no clicks."""
    return when(col("clicks") > 0, _wilson_bound(-z)).otherwise(0.0)


def wilson_upper_bound(z: float = Z_95) -> Column:
    """Return the upper bound of the CTR's Wilson score interval; exactly 1 if ``clicks >= impressions``."""
    return when(col("clicks") < col("impressions"), _wilson_bound(z)).otherwise(1.0)


def _wilson_bound(z: float) -> Column:
    # A click can be logged without its impression, so clamp trials to at least the click count.
    successes = col("clicks").cast("double")
    trials = greatest("clicks", "impressions").cast("double")
    spread = sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 + z * spread) / (trials + z * z)
