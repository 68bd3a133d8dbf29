"""Joins for skewed data, where one advertiser or product accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from adshelf.schemas import TEXT

_SALTS_PER_PARTITION = 2
_REPLICATION_FACTOR = 64


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join where ``left`` may have skewed string keys.

    No broadcast hint is used, so Spark broadcasts a side only if it is under the size threshold. Otherwise the join
    shuffles and adaptive query execution (AQE) splits the skewed partitions. AQE only does this when no adjacent
    operator shares the join's partitioning, so string keys are cast to binary. The result is the same, but an
    adjacent window or aggregate can no longer share the partitioning on the skewed key.
    """
    aliases = {key: f"_right_{key}" for key in on}

    def to_join_key(key: str, name: str) -> Column:
        return (
            col(name).cast("binary") if left.schema[key].dataType == TEXT else col(name)
        )

    conditions = [
        to_join_key(key, key) == to_join_key(key, alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join that salts every key of ``left``, without relying on AQE settings.

    Rows are salted by a hash of ``salt_by``, and each row of ``right`` is replicated only for the salts that its
    key uses. ``left`` is read twice, so it should be materialized or cheap to scan.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = left.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicas = salted.select(*on, "_salt").distinct().join(right, list(on))
    return salted.join(replicas, [*on, "_salt"], how).drop("_salt")


def replicated_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_by: Column, how: str
) -> DataFrame:
    """Perform an inner or left equi-join with a much smaller ``right``, reading ``left`` only once.

    ``left`` may be a stream. If ``right`` is too large to broadcast, it is replicated across a fixed number of salts,
    and ``left`` is salted by a hash of ``salt_by``.
    """
    if _fits_broadcast(right):
        return skew_safe_join(left, right, on, how)
    replicas = right.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), lit(_REPLICATION_FACTOR - 1)))
    )
    salted = left.withColumn("_salt", pmod(xxhash64(salt_by), lit(_REPLICATION_FACTOR)))
    return skew_safe_join(salted, replicas, [*on, "_salt"], how).drop("_salt")


def flag_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether the row's key exists in ``right``. Duplicate keys do not cause fan-out."""
    right_keys = right.select(*on).distinct().withColumn(flag_col, lit(True))
    return skew_safe_join(left, right_keys, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def latest_date_as_of(
    df: DataFrame, versions: DataFrame, by: Sequence[str], as_of: Column, name: str
) -> DataFrame:
    """Add the latest ``date`` in ``versions`` on or before ``as_of`` for each row's key, or null if there is none.

    A union and a window per key avoid comparing each row with every version. Pass one row per key and day so that
    the number of dates bounds each window partition, regardless of key skew.
    """
    version_dates = (
        versions.select(*by, col("date").alias("_day"))
        .distinct()
        .withColumn(name, col("_day"))
    )
    probe_rows = df.withColumns({"_day": as_of, "_is_probe": lit(True)})
    return (
        probe_rows.unionByName(version_dates, allowMissingColumns=True)
        .withColumn(name, F.max(name).over(Window.partitionBy(*by).orderBy("_day")))
        .filter("_is_probe")
        .drop("_day", "_is_probe")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
