"""Streaming jobs that monitor new products, feed gaps and the recommendation lookup hit rate."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from adshelf.functions.dates import format_iso_date
from adshelf.operators.logs import filter_active, filter_valid_rows
from adshelf.operators.requests import hourly_hit_rate, mark_hits
from adshelf.operators.sessions import (
    SESSION_GAP_HOURS,
    aggregate_event_intervals,
    hours_interval,
    merge_intervals,
    drop_contained_intervals,
)
from adshelf.schemas import (
    ADVERTISER_PRODUCT,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    LIST_KEY,
    TIMESTAMP_NTZ,
    TEXT,
    table_schema,
)
from adshelf.sources.cell_tables import BucketPartition
from adshelf.sources.formats import PARQUET, read_if_present, replace_partitions
from adshelf.sources.scratch import materialize
from adshelf.streaming.base import StreamJob, TotalsJob

_FIRST_SEEN_SCHEMA = table_schema(advertiser_id=TEXT, product_id=TEXT, batch=BIGINT)
_MISSING_TIMESTAMP_SCHEMA = table_schema(
    advertiser_id=TEXT, n_rows=BIGINT, batch=BIGINT
)


class FirstSeenProducts(StreamJob):
    """Emits an active advertiser's product once, when first seen, unless it is already in a published list.

    The emitted pairs are the only state, so inactive advertisers and published products use no storage.
    """

    def __init__(
        self, spark: SparkSession, root: str, active: DataFrame, lists: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.active = active
        self.lists = lists

    def read(self) -> DataFrame:
        return self._announced().drop("batch")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write new (advertiser, product) pairs to a per-batch partition, which is overwritten on replay."""
        batch_pairs = materialize(
            filter_active(
                filter_valid_rows(batch).select(*ADVERTISER_PRODUCT).distinct(),
                self.active,
            )
        )
        known_pairs = (
            self._announced()
            .filter(col("batch") < batch_id)
            .drop("batch")
            .union(self._published)
        )
        # As long as the batch is small enough to broadcast, the known pairs are scanned without a shuffle.
        matched_pairs = known_pairs.join(batch_pairs, ADVERTISER_PRODUCT, "left_semi")
        _write_batch(
            batch_pairs.join(matched_pairs, ADVERTISER_PRODUCT, "left_anti"),
            self._path("announced"),
            batch_id,
        )

    @cached_property
    def _published(self) -> DataFrame:
        return materialize(self.lists.select(*ADVERTISER_PRODUCT).distinct())

    def _announced(self) -> DataFrame:
        return read_if_present(self.spark, self._path("announced"), _FIRST_SEEN_SCHEMA)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_batch)


class RequestHitRate(TotalsJob):
    """Computes the hourly share of recommendation lookups that found a list.

    Duplicate requests share a timestamp, so they land in the same totals partition and are deduplicated across batches.
    """

    table_name = "hit_rates"
    result_schema = table_schema(
        date=DATE,
        hour_start=TIMESTAMP_NTZ,
        n_requests=BIGINT,
        n_hits=BIGINT,
        hit_rate=DOUBLE,
    )
    totals_schema = table_schema(
        date=DATE, hour_start=TIMESTAMP_NTZ, request_id=BIGINT, hit=BOOLEAN
    )
    bucket_key = "hour_start"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lists: DataFrame,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        self.lists = lists

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    @cached_property
    def _list_keys(self) -> DataFrame:
        return materialize(self.lists.select(*LIST_KEY).distinct())

    def _reduce(self, batch: DataFrame) -> DataFrame:
        return _add_partition_date(mark_hits(batch, self._list_keys), "hour_start")

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.distinct()

    def _derive(self, totals: DataFrame) -> DataFrame:
        return _add_partition_date(hourly_hit_rate(totals), "hour_start")


class FeedSessions(TotalsJob):
    """Sessionizes each active advertiser's feed, partitioning sessions by their current end date.

    A batch can only extend or merge sessions that end no earlier than ``gap_hours`` before its oldest row, so older
    partitions are not read. It writes the updated sessions, which supersede any stored intervals they contain.
    """

    table_name = "sessions"
    totals_schema = table_schema(
        date=DATE,
        advertiser_id=TEXT,
        first_at=TIMESTAMP_NTZ,
        last_at=TIMESTAMP_NTZ,
        n_rows=BIGINT,
    )
    result_schema = totals_schema

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        active: DataFrame,
        gap_hours: int = SESSION_GAP_HOURS,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        self.active = active
        self.gap_hours = gap_hours

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def read_unstamped(self) -> DataFrame:
        """Return the number of rows per advertiser and batch that lack ``received_at`` and cannot be sessionized."""
        return read_if_present(
            self.spark, self._path("unstamped"), _MISSING_TIMESTAMP_SCHEMA
        )

    def _reduce(self, batch: DataFrame) -> DataFrame:
        return aggregate_event_intervals(batch, self.active, self.gap_hours)

    def _merge(self, batch_totals: DataFrame, batch_id: int) -> None:
        missing_timestamp_counts = batch_totals.filter(isnull("first_at")).select(
            "advertiser_id", "n_rows"
        )
        _write_batch(missing_timestamp_counts, self._path("unstamped"), batch_id)
        new_intervals = batch_totals.filter(isnotnull("first_at"))
        if not (
            buckets := {
                partition.bucket
                for partition in self.table.cells_of(
                    _add_partition_date(new_intervals, "last_at")
                )
            }
        ):
            return
        min_day = new_intervals.agg(
            format_iso_date(
                (F.min("first_at") - hours_interval(self.gap_hours)).cast("date")
            )
        ).first()[0]

        def get_candidate_slots(before_batch_id: int) -> dict[BucketPartition, int]:
            partitions = [
                partition
                for partition in self.totals.cells()
                if partition.day >= min_day and partition.bucket in buckets
            ]
            return self.totals.slots_before(before_batch_id, partitions)

        existing_sessions = self._derive(
            self.totals.read_slots(get_candidate_slots(batch_id))
        )
        candidate_sessions = existing_sessions.select(*new_intervals.columns).join(
            new_intervals, "advertiser_id", "left_semi"
        )
        sessions = _add_partition_date(
            merge_intervals(
                new_intervals.unionByName(candidate_sessions), self.gap_hours
            ),
            "last_at",
        )
        self.totals.add(materialize(sessions), batch_id, self._add_up)
        slots = get_candidate_slots(batch_id + 1)
        self.table.replace_cells(self._derive(self.totals.read_slots(slots)), slots)

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return drop_contained_intervals(partial_totals)

    def _derive(self, totals: DataFrame) -> DataFrame:
        return drop_contained_intervals(totals)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return super()._sink(stream.select("advertiser_id", "received_at"))


def _add_partition_date(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("date", col(timestamp_column).cast("date"))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    replace_partitions(
        df.withColumn("batch", lit(batch_id)), root, PARQUET, ["batch"], rebalance=False
    )
