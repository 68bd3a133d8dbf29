"""Event ingestion: write valid rows as typed logs and quarantine invalid rows with a reason.

Layout: ``root/outcome=accepted|quarantined/log=.../``, followed by ``date=.../load=.../`` for uploads. A single job
writes both outcomes, so the input is parsed once and every row lands in exactly one of them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from adshelf.operators.joins import flag_matches, skew_safe_join
from adshelf.operators.logs import with_invalid_reason
from adshelf.operators.uploads import get_latest_uploads, parse_uploads
from adshelf.schemas import BIGINT, DATE, TIMESTAMP_NTZ, TEXT, table_schema
from adshelf.sources.day_tables import date_partition_value, safe_partition_value
from adshelf.sources.files import join_path, next_partition_number
from adshelf.sources.formats import (
    PARQUET,
    publish_table,
    read_if_present,
    replace_partitions,
)
from adshelf.sources.scratch import materialize

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
REPLACED = "replaced"

_EVENT_FIELDS = {
    "file_id": BIGINT,
    "log_name": TEXT,
    "date": DATE,
    "advertiser_id": TEXT,
    "product_id": TEXT,
    "type": TEXT,
}
_RECORD_SCHEMA = table_schema(
    **_EVENT_FIELDS,
    record_no=BIGINT,
    record=TEXT,
    reason=TEXT,
    load=BIGINT,
    outcome=TEXT,
    log=TEXT,
)
_PARTITION_COLUMNS = ["outcome", "log", "date", "load"]
_MANIFEST_SCHEMA = table_schema(
    file_id=BIGINT, file_name=TEXT, received_at=TIMESTAMP_NTZ, load=BIGINT
)


class IntakeResult(NamedTuple):
    """The accepted and quarantined rows of a run, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_logs(logs: DataFrame, root: str) -> IntakeResult:
    """Split the combined logs into valid rows with parsed dates and quarantined rows with their original values."""
    validated = _add_partition_columns(with_invalid_reason(logs))
    # Each task writes one file per outcome directly from its scan, which avoids a shuffle.
    publish_table(validated, root, partition_by=["outcome", "log"], rebalance=False)
    accepted, quarantined = _split_by_outcome(
        read_if_present(logs.sparkSession, root, validated.schema)
    )
    event_columns = ["advertiser_id", "product_id", "type"]
    return IntakeResult(
        accepted.select("log_name", "date", *event_columns, "received_at"),
        quarantined.select(
            "log_name", *event_columns, "date_text", "received_at", "reason"
        ),
    )


class UploadedLogs:
    """Store of all uploaded records, in which the latest upload of each file name is the current version.

    A load writes its records, registers its files in a manifest, and then moves the records of superseded versions
    to ``outcome=replaced``. Reads through this class use the manifest, so they stay correct if a load is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._manifest_root = join_path(root, "_manifest", "loads")

    def load(self, uploads: DataFrame) -> None:
        """Load uploads that are new or supersede an older version. If there are none, no file body is read."""
        loaded_files = self._manifest().drop("load")
        latest_files = get_latest_uploads(
            uploads.select(loaded_files.columns).union(loaded_files)
        )
        new_files = materialize(latest_files.join(loaded_files, "file_id", "left_anti"))
        if new_files.isEmpty():
            return
        load_id = next_partition_number(self.spark, self._manifest_root, "load")
        records = (
            parse_uploads(uploads.join(new_files, "file_id", "left_semi"))
            .withColumn("reason", coalesce("file_fault", "record_fault"))
            .filter(isnotnull("record") | isnotnull("file_fault"))
            .withColumn("record", when(isnotnull("reason"), col("record")))
            .withColumn("date", when(isnull("reason"), col("date")))
            .withColumn("load", lit(load_id))
        )
        prior_attempt_glob = f"outcome=*/log=*/date=*/load={load_id}"
        replace_partitions(
            _add_partition_columns(records).to(_RECORD_SCHEMA),
            self.root,
            PARQUET,
            _PARTITION_COLUMNS,
            [prior_attempt_glob],
        )
        manifest_entries = new_files.withColumn("load", lit(load_id))
        replace_partitions(
            manifest_entries, self._manifest_root, PARQUET, ["load"], rebalance=False
        )
        if load_id > 1:
            superseded = get_latest_uploads(
                self._manifest()
                .filter(col("load") < load_id)
                .join(new_files, "file_name", "semi")
            )
            self._retire(materialize(superseded))

    def read(self) -> IntakeResult:
        """Return current accepted and quarantined rows. A rejected file is quarantined with all its records, if any."""
        current = get_latest_uploads(self._manifest()).select("file_id", "load")
        accepted, quarantined = _split_by_outcome(
            skew_safe_join(self._records(), current, current.columns, "left_semi")
        )
        return IntakeResult(
            accepted.select(*_EVENT_FIELDS),
            quarantined.select("file_id", "log_name", "record_no", "record", "reason"),
        )

    def events_ever_named(self, uploads: DataFrame) -> DataFrame:
        """Return valid events from all loaded versions of the file names in ``uploads``, including superseded ones."""
        versions = (
            self._manifest().join(uploads, "file_name", "left_semi").select("file_id")
        )
        events = self._records().filter(isnull("reason"))
        return skew_safe_join(events, versions, ["file_id"], "left_semi").select(
            *_EVENT_FIELDS
        )

    def _retire(self, superseded: DataFrame) -> None:
        """Mark the records of the given manifest entries as replaced, rewriting only the affected partitions."""
        load_ids = [row.load for row in superseded.select("load").distinct().collect()]
        records = flag_matches(
            self._records().filter(col("load").isin(load_ids)),
            superseded,
            ["file_id"],
            "is_old",
        )
        partition_glob = format_string(
            "outcome=*/log=%s/date=%s/load=%d", "log", date_partition_value(), "load"
        )
        if affected_globs := [
            pattern
            for (pattern,) in records.filter("is_old")
            .select(partition_glob)
            .distinct()
            .collect()
        ]:
            outcome = when(col("is_old"), REPLACED).otherwise(col("outcome"))
            updated = records.filter(partition_glob.isin(affected_globs)).withColumn(
                "outcome", outcome
            )
            replace_partitions(
                updated.to(_RECORD_SCHEMA),
                self.root,
                PARQUET,
                _PARTITION_COLUMNS,
                affected_globs,
            )

    def _manifest(self) -> DataFrame:
        return read_if_present(self.spark, self._manifest_root, _MANIFEST_SCHEMA)

    def _records(self) -> DataFrame:
        return read_if_present(self.spark, self.root, _RECORD_SCHEMA)


def ingest_uploads(uploads: DataFrame, root: str) -> IntakeResult:
    """Load a batch of uploads into ``root`` and return the current accepted and quarantined rows across all loads."""
    store = UploadedLogs(uploads.sparkSession, root)
    store.load(uploads)
    return store.read()


def _add_partition_columns(df: DataFrame) -> DataFrame:
    outcome = when(isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    return df.withColumns(
        {"outcome": outcome, "log": safe_partition_value(col("log_name"))}
    )


def _split_by_outcome(df: DataFrame) -> IntakeResult:
    return IntakeResult(
        *[df.filter(col("outcome") == outcome) for outcome in (ACCEPTED, QUARANTINED)]
    )
