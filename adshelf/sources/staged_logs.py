"""Storage for the event logs that staging writes and scoring reads.

Layout: ``root/day=yyyy-MM-dd/status=kept/log_name=<name>/``. Every file is a valid standalone event log. One job
writes both logs, so a single marker file indicates that a day is complete. Undated rows go to ``day=unknown`` when
staging the full history, and to ``_undated`` when staging individual days.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from adshelf.functions.dates import format_iso_date
from adshelf.schemas import TEXT, table_schema
from adshelf.sources.files import exists, join_path, glob_paths, write_text
from adshelf.sources.formats import CSV, build_reader, write_table
from adshelf.sources.rejects import RejectedRows

STATUS_KEPT = "kept"
STATUS_SET_ASIDE = "set_aside"

_SCHEMA = table_schema(
    advertiser_id=TEXT,
    product_id=TEXT,
    type=TEXT,
    date=TEXT,
    day=TEXT,
    status=TEXT,
    log_name=TEXT,
)
_COMPLETE_MARKER = "_STAGED"
_UNKNOWN_DAY = "unknown"


class NotStagedError(FileNotFoundError):
    """Raised when a day was never staged or its staging did not complete."""


class StagedLogs:
    """Filtered event logs partitioned by day. Writers take unioned logs with parsed ``date`` and raw ``date_text``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = CSV) -> None:
        self.spark = spark
        self.root = str(root)
        self.fmt = fmt
        self.rejects = RejectedRows(spark, join_path(root, "_undated", "runs"))

    def replace_day(self, logs: DataFrame, day: date) -> None:
        """Overwrite one day's partition, even if ``logs`` is empty."""
        day_dir = self._folder(day)
        write_table(
            _as_stored(logs).drop("day"), day_dir, self.fmt, ["status", "log_name"]
        )
        self._mark_complete(day_dir)

    def replace_all(self, logs: DataFrame) -> None:
        """Overwrite all days. Undated rows are quarantined under ``day=unknown``."""
        write_table(
            _as_stored(logs), self.root, self.fmt, ["day", "status", "log_name"]
        )
        for day_dir in glob_paths(self.spark, join_path(self.root, "day=*")):
            self._mark_complete(day_dir)

    def has_day(self, day: date) -> bool:
        """Return whether staging completed for ``day``."""
        return exists(self.spark, join_path(self._folder(day), _COMPLETE_MARKER))

    def read(self, day: date | None = None) -> DataFrame:
        """Read the valid rows for one day, or for all days by default."""
        valid_rows = self._scan(day, STATUS_KEPT)
        return valid_rows.select(
            "log_name",
            col("day").cast("date").alias("date"),
            "advertiser_id",
            "product_id",
            "type",
        )

    def read_set_aside(self) -> DataFrame:
        """Read the rows quarantined for an unparseable date while staging the full history."""
        return self._scan(None, STATUS_SET_ASIDE).select(
            "log_name", "date", "advertiser_id", "product_id", "type"
        )

    def _scan(self, day: date | None, status: str) -> DataFrame:
        if day is not None and not self.has_day(day):
            raise NotStagedError(f"{day} is not staged in {self.root}")
        path = self.root if day is None else self._folder(day)
        stored = (
            build_reader(self.spark, _SCHEMA, self.fmt)
            .option("basePath", self.root)
            .load(path)
        )
        return stored.filter(col("status") == status)

    def _folder(self, day: date) -> str:
        return join_path(self.root, f"day={day}")

    def _mark_complete(self, day_dir: str) -> None:
        write_text(self.spark, join_path(day_dir, _COMPLETE_MARKER), "")


def _as_stored(logs: DataFrame) -> DataFrame:
    day = format_iso_date(col("date"))
    return logs.withColumns(
        {
            "date": coalesce(day, "date_text"),
            "day": coalesce(day, lit(_UNKNOWN_DAY)),
            "status": when(col("date").isNull(), STATUS_SET_ASIDE).otherwise(
                STATUS_KEPT
            ),
        }
    ).select(_SCHEMA.names)
