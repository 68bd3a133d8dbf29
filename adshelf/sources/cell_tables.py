"""Tables partitioned by date and bucket, so that a batch overwrites only the affected partitions (cells)."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, max_by
from pyspark.sql.types import StructType

from adshelf.schemas import BIGINT, table_schema
from adshelf.sources.day_tables import date_partition_value
from adshelf.sources.files import join_path, glob_paths
from adshelf.sources.formats import (
    PARQUET,
    empty_table,
    build_reader,
    replace_partitions,
)

_PARTITION_PATH_PATTERN = re.compile(r"/date=([^/]+)/bucket=(\d+)\Z")


class BucketPartition(NamedTuple):
    """A (date, bucket) partition key. ``day`` is the raw path value, as Spark's date range exceeds Python's."""

    day: str
    bucket: int


class CellTable:
    """A Parquet table under ``root/date=<date>/bucket=<n>/``, with buckets assigned by a column expression."""

    partition_by: tuple[str, ...] = ("date", "bucket")

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, bucket_expr: Column
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self._bucket = bucket_expr.alias("bucket")

    def cells(self) -> list[BucketPartition]:
        """List the existing partitions."""
        return self._existing(["date=*/bucket=*"])

    def cells_of(self, df: DataFrame) -> list[BucketPartition]:
        """Collect the distinct partition keys in ``df``. The result is bounded by the number of dates and buckets."""
        return [
            BucketPartition(*row)
            for row in df.select(date_partition_value(), self._bucket)
            .distinct()
            .collect()
        ]

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan(glob_paths(self.spark, self.root)).select(self.schema.names)

    def replace_cells(
        self, df: DataFrame, partitions: Collection[BucketPartition]
    ) -> None:
        """Overwrite ``partitions`` with ``df``, clearing any that receive no rows.

        Every row in ``df`` must belong to one of ``partitions``.
        """
        output_df = df.select(*self.schema.names, self._bucket)
        replace_partitions(
            output_df, self.root, PARQUET, self.partition_by, _glob_patterns(partitions)
        )

    def _existing(self, patterns: list[str]) -> list[BucketPartition]:
        paths = [
            path
            for pattern in patterns
            for path in glob_paths(self.spark, join_path(self.root, pattern))
        ]
        return [
            BucketPartition(match[1], int(match[2]))
            for match in map(_PARTITION_PATH_PATTERN.search, paths)
        ]

    def _scan(self, paths: list[str], *extra_columns: str) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *table_schema(**dict.fromkeys(["bucket", *extra_columns], BIGINT)),
            ]
        )
        if not paths:
            return empty_table(self.spark, schema)
        return (
            build_reader(self.spark, schema).option("basePath", self.root).load(paths)
        )


class RunningTotals(CellTable):
    """Running aggregates of a stream, compacted on every micro-batch.

    Each partition is double-buffered across two slots, and each row stores the ID of the batch that wrote it. A batch
    reads the slot written by the latest preceding batch and writes to the other. A replay therefore starts from the
    same totals regardless of where the first attempt stopped, and at most two versions of a partition are retained.
    """

    partition_by = ("date", "bucket", "slot")

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> dict[BucketPartition, int]:
        """Merge ``batch_df`` into the stored totals with ``agg_fn`` and return each affected partition's new slot.

        ``batch_df`` is evaluated twice, and ``agg_fn`` must return at least one row per affected partition.
        """
        if not (partitions := self.cells_of(batch_df)):
            return {}
        previous_slots = self.slots_before(batch_id, partitions)
        slot_0_keys = [
            f"{partition.day}/{partition.bucket}"
            for partition, slot in previous_slots.items()
            if slot == 0
        ]
        totals = agg_fn(self.read_slots(previous_slots).unionByName(batch_df)).select(
            *self.schema.names, self._bucket
        )
        slot = (
            concat_ws("/", date_partition_value(), "bucket")
            .isin(slot_0_keys)
            .cast(BIGINT)
        )
        versioned_df = totals.withColumns(
            {"slot": slot, "batch": lit(batch_id).cast(BIGINT)}
        )
        replace_partitions(versioned_df, self.root, PARQUET, self.partition_by)
        return {
            partition: 1 - previous_slots.get(partition, 1) for partition in partitions
        }

    def slots_before(
        self, batch_id: int, partitions: Collection[BucketPartition]
    ) -> dict[BucketPartition, int]:
        """Return the slot holding each partition's latest totals written before ``batch_id``."""
        stored_df = self._scan(
            [
                self._folder(partition)
                for partition in self._existing(_glob_patterns(partitions))
            ],
            "slot",
            "batch",
        )
        latest_df = (
            stored_df.filter(col("batch") < batch_id)
            .groupBy(date_partition_value(), "bucket")
            .agg(max_by("slot", "batch"))
        )
        return {
            BucketPartition(day, bucket): slot
            for day, bucket, slot in latest_df.collect()
        }

    def read_slots(self, slots: dict[BucketPartition, int]) -> DataFrame:
        """Read the totals from the given slot of each partition."""
        paths = [
            join_path(self._folder(partition), f"slot={slot}")
            for partition, slot in slots.items()
        ]
        return self._scan(paths).select(self.schema.names)

    def read(self) -> DataFrame:
        return self.read_slots(self.slots_before(2**63 - 1, self.cells()))

    def _folder(self, partition: BucketPartition) -> str:
        return join_path(
            self.root, f"date={partition.day}", f"bucket={partition.bucket}"
        )


def _glob_patterns(partitions: Collection[BucketPartition]) -> list[str]:
    """Build one glob pattern per date to match the given partitions."""
    buckets_by_day = defaultdict(list)
    for partition in partitions:
        buckets_by_day[partition.day].append(str(partition.bucket))
    return [
        f"date={day}/bucket={{{','.join(bucket_ids)}}}"
        for day, bucket_ids in buckets_by_day.items()
    ]
