"""Repartition by row count, so that larger tables get more tasks rather than larger tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], rows_per_partition: int
) -> DataFrame:
    """Range-partition by ``keys``, targeting ``rows_per_partition`` rows each, or fewer if cores would be idle.

    Rows with equal keys are co-located, so grouping by them needs no further shuffle. The input should be
    materialized, because it is counted and its keys are sampled first.
    """
    n_partitions = max(
        math.ceil(df.count() / rows_per_partition),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(n_partitions, *keys)
