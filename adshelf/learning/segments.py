"""Segment advertisers by the weekly seasonality of their views."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit

from adshelf.operators.logs import filter_active, filter_valid_rows
from adshelf.sources.scratch import materialize

_WEEKDAYS = range(7)


def weekly_profiles(views: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Compute each advertiser's total ``views`` and ``profile``, its share of views per weekday starting on Monday."""
    shares = [count_if(col("weekday") == weekday) / count("*") for weekday in _WEEKDAYS]
    by_advertiser = (
        filter_valid_rows(views)
        .withColumn("weekday", F.weekday("date"))
        .groupBy("advertiser_id")
    )
    return filter_active(
        by_advertiser.agg(count("*").alias("views"), array(*shares).alias("profile")),
        active,
    )


def segment_advertisers(
    views: DataFrame,
    active: DataFrame | None = None,
    n_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster the weekly profiles with k-means. ``distance`` is the squared distance to the segment's centroid."""
    profiles = materialize(weekly_profiles(views, active))
    # K-means needs at least two distinct points; with fewer there is only one segment anyway.
    if profiles.select("profile").distinct().limit(2).count() < 2:
        assigned = profiles.withColumn("segment", lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector(col("profile")))
        assigned = (
            KMeans(predictionCol="segment", k=n_segments, seed=seed, maxIter=200)
            .fit(points)
            .transform(points)
        )

    shares = [col("profile")[weekday] for weekday in _WEEKDAYS]
    centroids = assigned.groupBy("segment").agg(array(*map(avg, shares)).alias("mean"))
    distance = sum(
        (share - col("mean")[weekday]) ** 2 for weekday, share in enumerate(shares)
    )
    # The centroids are small enough to broadcast: one row per segment.
    return assigned.join(broadcast(centroids), "segment").select(
        "advertiser_id",
        "views",
        col("segment").cast("long"),
        distance.alias("distance"),
    )
