"""Shared components for streaming jobs: a file source, checkpointing and exactly-once upserts."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adshelf.sources.cell_tables import CellTable, RunningTotals
from adshelf.sources.files import exists, join_path, read_text, write_text
from adshelf.sources.scratch import materialize

# By default Spark ignores a file that was last modified over a week before the newest one.
_MAX_FILE_AGE = "10000000d"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"([^/]+\.parquet)\Z", r"{\1}", str(path)))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process new files every ``interval`` (e.g. ``"1 hour"``). If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._sink(stream)
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the output table."""

    def _path(self, *segments: str) -> str:
        return join_path(self.root, *segments)


class TotalsJob(StreamJob):
    """A streaming job whose state is a table of running totals on the file system.

    Rows can arrive arbitrarily late, so no watermark could evict entries from a state store. Instead, each batch is
    aggregated and merged into the totals of the affected (day, bucket) partitions, and only those partitions of the
    output table are recomputed. Both writes are idempotent, so a batch replayed after a crash is counted once.
    Partitions that receive no new rows use no memory or processing time.

    The number of ``buckets`` is fixed when the job first starts; the default scales with the cluster size.
    """

    table_name: str
    result_schema: StructType
    totals_schema: StructType
    bucket_key = "advertiser_id"

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root)
        if exists(spark, bucket_count_path := self._path("buckets.txt")):
            buckets = int(read_text(spark, bucket_count_path))
        else:
            buckets = buckets or min(
                max(spark.sparkContext.defaultParallelism // 8, 4), 512
            )
            write_text(spark, bucket_count_path, str(buckets))
        bucket = pmod(xxhash64(self.bucket_key), lit(buckets))
        self.totals = RunningTotals(
            spark, self._path("totals"), self.totals_schema, bucket
        )
        self.table = CellTable(
            spark, self._path(self.table_name), self.result_schema, bucket
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the output table, reading the batch only once."""
        self._merge(materialize(self._reduce(batch)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_totals: DataFrame, batch_id: int) -> None:
        if slots := self.totals.add(batch_totals, batch_id, self._add_up):
            self.table.replace_cells(self._derive(self.totals.read_slots(slots)), slots)

    @abstractmethod
    def _reduce(self, batch: DataFrame) -> DataFrame:
        """Aggregate a single batch into partial totals."""

    @abstractmethod
    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        """Combine the partial totals of multiple batches."""

    @abstractmethod
    def _derive(self, totals: DataFrame) -> DataFrame:
        """Compute the output rows for a set of partitions from their totals."""

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_batch)
