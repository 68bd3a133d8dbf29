"""Incrementally maintained table of daily counts per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from adshelf.operators.counts import count_traffic, sum_columns
from adshelf.operators.slicing import repartition_by_key_range
from adshelf.schemas import BIGINT, PRODUCT_DAY, TRAFFIC_COUNTS, table_schema
from adshelf.sources.day_tables import BatchLedger, DatePartitionedTable
from adshelf.sources.files import join_path

_BATCH_RANGE_SCHEMA = table_schema(first_batch=BIGINT, last_batch=BIGINT)
_STORAGE_SCHEMA = StructType([*TRAFFIC_COUNTS, *_BATCH_RANGE_SCHEMA])
_ROWS_PER_TASK = 1_000_000


class RunningCounts:
    """Clicks, impressions and views per product-day, stored under ``root/counts``. Raw rows are counted only once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._ledger = BatchLedger(spark, join_path(root, "ledger"), _STORAGE_SCHEMA)
        self._table = DatePartitionedTable(
            spark, join_path(root, "counts"), _STORAGE_SCHEMA
        )

    def merge(self, logs: DataFrame, batch_id: int) -> None:
        """Merge a batch of unioned log rows, rewriting only the affected date partitions.

        Reusing a ``batch_id`` replaces that batch's previous counts, so replays are idempotent and a bad batch
        can be corrected.
        """
        counts = count_traffic(logs).withColumns(
            dict.fromkeys(_BATCH_RANGE_SCHEMA.names, lit(batch_id).cast(BIGINT))
        )
        # Sort by key so repeated IDs compress well, both on disk and in later shuffles.
        self._ledger.merge_into(
            self._table, counts.sortWithinPartitions(*PRODUCT_DAY), batch_id, _add_up
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read().select(TRAFFIC_COUNTS.names)

    def read_with_status(self, since_batch: int) -> DataFrame:
        """Return the counts labeled ``inserted``, ``updated`` or ``unchanged`` since the given batch (inclusive)."""
        status = (
            when(col("first_batch") >= since_batch, "inserted")
            .when(col("last_batch") >= since_batch, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(*TRAFFIC_COUNTS.names, status.alias("status"))


def _add_up(parts: DataFrame) -> DataFrame:
    batch_range = F.min("first_batch").alias("first_batch"), F.max("last_batch").alias(
        "last_batch"
    )
    grouped = repartition_by_key_range(parts, PRODUCT_DAY, _ROWS_PER_TASK).groupBy(
        *PRODUCT_DAY
    )
    return grouped.agg(
        *sum_columns("clicks", "impressions", "views"), *batch_range
    ).sortWithinPartitions(*PRODUCT_DAY)
