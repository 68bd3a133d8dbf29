"""Tables partitioned by date, so that a job reads and overwrites only the partitions it needs."""

import re
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField, StructType

from adshelf.functions.dates import format_iso_date
from adshelf.schemas import BIGINT, RECOMMENDATIONS, TEXT
from adshelf.sources.files import join_path, glob_paths
from adshelf.sources.formats import PARQUET, read_if_present, replace_partitions

_DATE_PARTITION_PATTERN = re.compile(r"/date=(\d{4}-\d\d-\d\d)")


def safe_partition_value(label: Column) -> Column:
    """Return ``label`` as a partition value, mapping labels that are not path-safe to ``other``."""
    return when(label.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), label).otherwise("other")


def date_partition_value() -> Column:
    """Format the ``date`` column as Spark does in partition directory names."""
    return coalesce(format_iso_date(col("date")), lit("__HIVE_DEFAULT_PARTITION__"))


class DatePartitionedTable:
    """A Hive-style partitioned table under ``root/date=yyyy-MM-dd/`` that any Spark reader can open."""

    partition_by: tuple[str, ...] = ("date",)

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, fmt: str = PARQUET
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self.fmt = fmt

    def days(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        return _parse_partition_dates(self._matching("date=*"))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the full table, or only the partitions for ``days`` without listing files in other partitions."""
        return self._scan(None if days is None else self._folders_of(days))

    def put(self, df: DataFrame) -> None:
        """Add or overwrite the partitions present in ``df``. A failed job leaves them unchanged."""
        self._replace(df, [])

    def replace_days(
        self, df: DataFrame, days: Collection[date], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, clearing any that receive no rows.

        Every row's date must be in ``days``. If ``df`` is already partitioned by date, pass ``rebalance=False`` to
        avoid a shuffle.
        """
        self._replace(df, [f"date={day}" for day in set(days)], rebalance)

    def replace_all(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the full table with ``df``. Existing data stays readable until the new data is written."""
        self._replace(df, ["date=*"], rebalance)

    def _replace(
        self, df: DataFrame, partition_globs: list[str], rebalance: bool = True
    ) -> None:
        replace_partitions(
            self._as_stored(df),
            self.root,
            self.fmt,
            self.partition_by,
            partition_globs,
            rebalance,
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names)

    def _scan(self, paths: list[str] | None) -> DataFrame:
        return read_if_present(self.spark, self.root, self.schema, self.fmt, paths)

    def _folders_of(self, days: Collection[date]) -> list[str]:
        return [join_path(self.root, f"date={day}") for day in sorted(set(days))]

    def _matching(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, join_path(self.root, pattern))


class ListStore(DatePartitionedTable):
    """Ranked recommendations partitioned by date and model: ``root/date=<date>/model=<model>/``."""

    partition_by = ("date", "model")

    def __init__(self, spark: SparkSession, root: str, fmt: str = PARQUET) -> None:
        super().__init__(
            spark, root, StructType([*RECOMMENDATIONS, StructField("model", TEXT)]), fmt
        )

    def read(
        self, days: Collection[date] | None = None, model: str | None = None
    ) -> DataFrame:
        """Read the stored recommendations, optionally filtered by date or model."""
        df = super().read(days)
        if model is not None:
            df = df.filter(
                (col("model") == safe_partition_value(lit(model)))
                & (col("modelo") == model)
            )
        return df.drop("model")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(
            *RECOMMENDATIONS.names, safe_partition_value(col("modelo")).alias("model")
        )


class BatchLedger(DatePartitionedTable):
    """Partial aggregates partitioned by date and input batch: ``root/date=<date>/batch=<batch_id>/``.

    Writes are idempotent: a replayed batch overwrites its own partitions, so derived tables count each row exactly
    once, regardless of where an earlier attempt stopped.
    """

    partition_by = ("date", "batch")

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        super().__init__(
            spark, root, StructType([*schema, StructField("batch", BIGINT)])
        )

    def record(
        self, batch_df: DataFrame, batch_id: int, rebalance: bool = True
    ) -> list[date]:
        """Write a batch's aggregates, overwriting any earlier attempt, and return the dates affected by either."""
        df = batch_df.withColumn("batch", lit(batch_id).cast(BIGINT))
        self._replace(df, [f"date=*/batch={batch_id}"], rebalance)
        return _parse_partition_dates(self._batch_folders(batch_id))

    def merge_into(
        self,
        totals: DatePartitionedTable,
        batch_df: DataFrame,
        batch_id: int,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Record a batch and upsert it into ``totals``. ``agg_fn`` must accept both ledger rows and its own output.

        A new batch is merged incrementally, so its cost is independent of the number of earlier batches. A replayed
        batch may already have been applied to ``totals``, so its dates are recomputed from the ledger.

        Both tables are written without rebalancing, so ``agg_fn`` should assign only a few dates to each task.
        """
        is_replay = bool(self._batch_folders(batch_id))
        if not (days := self.record(batch_df, batch_id, False)):
            return
        if is_replay:
            partial_aggs = self.read(days)
        else:
            partial_aggs = self._scan(self._batch_folders(batch_id)).unionByName(
                totals.read(days), allowMissingColumns=True
            )
        totals.replace_days(agg_fn(partial_aggs), days, rebalance=False)

    def _batch_folders(self, batch_id: int) -> list[str]:
        return self._matching(f"date=*/batch={batch_id}")


def _parse_partition_dates(paths: list[str]) -> list[date]:
    return sorted(
        {
            date.fromisoformat(_DATE_PARTITION_PATTERN.findall(path)[-1])
            for path in paths
        }
    )
