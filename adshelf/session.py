"""SparkSession setup with recommended settings for these jobs.

The settings only affect performance, so every function also accepts an externally created session.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Event logs compress to a few bytes per row, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # High-cardinality product-day keys quickly overflow the first-level hash map, so probing it only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster config and ``settings`` take precedence over the recommended settings."""
    builder = SparkSession.builder.appName("adshelf").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to improve core utilization.

    All actions finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
