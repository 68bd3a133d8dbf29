"""Quarantine log rows that have no parseable date, once per input file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct
from pyspark.sql.types import StructType

from adshelf.operators.joins import skew_safe_join
from adshelf.operators.logs import with_rejects
from adshelf.schemas import AD_EVENTS, BIGINT, TEXT, table_schema
from adshelf.sources.files import next_partition_number
from adshelf.sources.formats import PARQUET, read_if_present, replace_partitions

_REJECT_SCHEMA = StructType(
    [*table_schema(log_name=TEXT), *AD_EVENTS, *table_schema(record=TEXT, reason=TEXT)]
)
_STORAGE_SCHEMA = table_schema(
    path=TEXT, version=BIGINT, reject=_REJECT_SCHEMA, run=BIGINT
)


class RejectedRows:
    """A quarantine table. Each run adds a ``root/run=<n>/`` partition with its rejects and a row per checked file.

    The partition is moved into place only when complete, so a file is never marked as checked without its rejects.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def check(self, logs: DataFrame, label: str) -> None:
        """Quarantine undated rows from new or modified files in the unioned logs. Other files are not opened.

        Logs without a ``file`` column are always checked and are treated as a single file named ``label``.
        """
        run_id = next_partition_number(self.spark, self.root, "run")
        if "file" not in logs.columns:
            logs = logs.withColumn(
                "file",
                struct(lit(label).alias("path"), lit(0).cast(BIGINT).alias("version")),
            )
        elif run_id > 1:
            # Collects one value per file, like the file listing Spark already keeps on the driver for any read.
            checked_versions = [
                str(row.version)
                for row in self._stored().select("version").distinct().collect()
            ]
            logs = logs.filter(f"file.version NOT IN ({', '.join(checked_versions)})")
        results = (
            with_rejects(logs).select("file.path", "file.version", "reject").distinct()
        )
        replace_partitions(
            results.withColumn("run", lit(run_id)),
            self.root,
            PARQUET,
            ["run"],
            rebalance=False,
        )

    def read(self) -> DataFrame:
        """Return the rejected rows from the latest version of each file."""
        stored = self._stored()
        latest_runs = stored.groupBy("path").agg(F.max("run").alias("run"))
        latest_rejects = skew_safe_join(
            stored.filter(isnotnull("reject")),
            latest_runs,
            ["path", "run"],
            "left_semi",
        )
        return latest_rejects.select("reject.*")

    def _stored(self) -> DataFrame:
        return read_if_present(self.spark, self.root, _STORAGE_SCHEMA)
