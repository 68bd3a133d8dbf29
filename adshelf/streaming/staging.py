"""Continuous staging of an event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from adshelf.operators.logs import filter_rows_to_stage
from adshelf.schemas import DATE, TIMESTAMP_NTZ, TEXT, table_schema
from adshelf.sources.formats import read_if_present
from adshelf.sources.staged_logs import STATUS_KEPT, STATUS_SET_ASIDE
from adshelf.streaming.base import StreamJob

_EVENT_FIELDS = {
    "advertiser_id": TEXT,
    "product_id": TEXT,
    "type": TEXT,
    "received_at": TIMESTAMP_NTZ,
}
_STORAGE_SCHEMA = table_schema(**_EVENT_FIELDS, date_text=TEXT, status=TEXT, date=DATE)


class ContinuousStaging(StreamJob):
    """Appends active advertisers' ad events to their date partition and quarantines undated events.

    Spark's file sink logs the files of each committed batch and readers see only those, so rows appear exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, active: DataFrame) -> None:
        super().__init__(spark, root)
        self.active = active

    def read(self) -> DataFrame:
        return self._stored(STATUS_KEPT).select("date", *_EVENT_FIELDS)

    def read_set_aside(self) -> DataFrame:
        """Read the rows quarantined for a missing or unparseable date."""
        return self._stored(STATUS_SET_ASIDE).select("date_text", *_EVENT_FIELDS)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        is_undated = col("date").isNull()
        events = filter_rows_to_stage(stream, self.active).withColumns(
            {
                "status": when(is_undated, STATUS_SET_ASIDE).otherwise(STATUS_KEPT),
                "date_text": when(is_undated, col("date_text")),
            }
        )
        return (
            events.writeStream.format("parquet")
            .partitionBy("status", "date")
            .option("path", self._path("staged"))
        )

    def _stored(self, status: str) -> DataFrame:
        return read_if_present(
            self.spark, self._path("staged"), _STORAGE_SCHEMA
        ).filter(col("status") == status)
