"""Read the service's input tables from Parquet or CSV, resolving columns by name."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from adshelf import schemas
from adshelf.operators.logs import union_logs
from adshelf.schemas import (
    ADS_LOG,
    BIGINT,
    DATE,
    LOG_SCHEMAS,
    TEXT,
    VIEWS_LOG,
    table_schema,
)
from adshelf.sources.files import exists, join_path
from adshelf.sources.foreign_csv import (
    FAULT,
    FILE,
    RECORD,
    UNNAMED_FIRST_COLUMN,
    read_csv_by_header,
    source_file,
)
from adshelf.sources.formats import CSV, PARQUET
from adshelf.sources.workspace import Workspace

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
_TRACE_SCHEMA = table_schema(
    **{FILE: table_schema(path=TEXT, version=BIGINT), FAULT: TEXT, RECORD: TEXT}
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class InputReader:
    """Reads an input from any path. Without ``fmt``, paths with a CSV extension are read as CSV, others as Parquet."""

    spark: SparkSession
    fmt: str | None = None
    multiline: bool = False

    def event_log(self, path: str, log_name: str) -> DataFrame:
        """Read the ad or product view log. ``received_at`` is null if the files lack that column.

        A malformed CSV record becomes a row of nulls.
        """
        return _conform_to_schema(
            self._load(path), LOG_SCHEMAS[log_name], path, optional={"received_at"}
        )

    def traced_log(self, path: str, log_name: str) -> DataFrame:
        """Read a log with each row's source ``file`` and, for malformed CSV rows, the ``fault`` and raw ``record``."""
        dfs = [
            df if FILE in df.columns else df.select("*", source_file())
            for df in self._load(path)
        ]
        traced = _conform_to_schema(
            dfs,
            StructType([*LOG_SCHEMAS[log_name], *_TRACE_SCHEMA]),
            path,
            {"received_at", *_TRACE_SCHEMA.names},
        )
        return traced.withColumnsRenamed(
            {FILE: "file", FAULT: "fault", RECORD: "record"}
        )

    def active_advertisers(self, path: str) -> DataFrame:
        """Read the active advertisers, keeping duplicates and nulls. The list is small enough to read unsplit."""
        return replace(self, multiline=True).table(path, schemas.ACTIVE_ADVERTISERS)

    def list_export(self, path: str) -> DataFrame:
        """Read an exported consolidated table, taking the row number from ``row_no`` or an unnamed first column."""
        dfs = [
            (
                df
                if "row_no" in df.columns
                else df.withColumnRenamed(UNNAMED_FIRST_COLUMN, "row_no")
            )
            for df in self._load_strictly(path)
        ]
        return _conform_to_schema(dfs, schemas.LIST_EXPORT, path)

    def table(self, path: str, schema: StructType) -> DataFrame:
        """Read and cast the columns of ``schema`` by name. A malformed CSV record fails the job that reads it."""
        return _conform_to_schema(self._load_strictly(path), schema, path)

    def _load_strictly(self, path: str) -> list[DataFrame]:
        return [
            df.filter(_assert_well_formed(path)) if FAULT in df.columns else df
            for df in self._load(path)
        ]

    def _load(self, path: str) -> list[DataFrame]:
        fmt = self.fmt or (
            CSV if path.rstrip("/").lower().endswith(_CSV_SUFFIXES) else PARQUET
        )
        if fmt == CSV:
            return read_csv_by_header(self.spark, path, self.multiline)
        return [self.spark.read.format(fmt).load(path)]


def _assert_well_formed(path: str) -> Column:
    error = raise_error(
        concat_ws(": ", lit(f"Malformed record in {path}"), FAULT, RECORD)
    )
    return when(isnull(FAULT), True).otherwise(error)


def _conform_to_schema(
    dfs: list[DataFrame], schema: StructType, path: str, optional: Collection[str] = ()
) -> DataFrame:
    common_columns = (
        set.intersection(*[set(df.columns) for df in dfs]) if dfs else set()
    )
    missing_columns = [
        name
        for name in schema.names
        if name not in common_columns and name not in optional
    ]
    if missing_columns:
        raise MissingColumnError(f"{path} has no column {', '.join(missing_columns)}")
    return reduce(
        DataFrame.unionByName,
        [df.select([_cast_field(df, field) for field in schema]) for df in dfs],
    )


def _cast_field(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return lit(None).cast(field.dataType).alias(field.name)
    # Leave date-typed columns uncast so that filters on them still prune partitions.
    if field.name == FILE or df.schema[field.name].dataType in (field.dataType, DATE):
        return col(field.name)
    return col(field.name).cast(field.dataType)


class InputTables:
    """A directory of input tables with standard names, each stored as ``NAME.parquet`` or ``NAME.csv``."""

    def __init__(
        self, spark: SparkSession, folder: str, multiline: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._reader = InputReader(spark, multiline=multiline)

    def path(self, name: str) -> str:
        """Return the path of a table, preferring Parquet if both formats exist."""
        parquet_path, csv_path = (
            join_path(self.folder, f"{name}.{fmt}") for fmt in (PARQUET, CSV)
        )
        return (
            csv_path
            if not exists(self.spark, parquet_path) and exists(self.spark, csv_path)
            else parquet_path
        )

    @cached_property
    def ads(self) -> DataFrame:
        """Ad impressions and clicks."""
        return self._reader.event_log(self.path(ADS_LOG), ADS_LOG)

    @cached_property
    def views(self) -> DataFrame:
        """Product views on the advertisers' sites."""
        return self._reader.event_log(self.path(VIEWS_LOG), VIEWS_LOG)

    @cached_property
    def logs(self) -> DataFrame:
        """The union of both event logs."""
        return union_logs(self.ads, self.views)

    @cached_property
    def traced_logs(self) -> DataFrame:
        """The union of both event logs, plus the trace columns needed to quarantine bad rows once, with a reason."""
        return union_logs(
            *[
                self._reader.traced_log(self.path(name), name)
                for name in (ADS_LOG, VIEWS_LOG)
            ]
        )

    @cached_property
    def active(self) -> DataFrame:
        """The active advertisers."""
        return self._reader.active_advertisers(self.path("active_advertisers"))

    @cached_property
    def export(self) -> DataFrame:
        """The published lists as exported, with ``row_no`` giving their order."""
        return self._reader.list_export(self.path("published_lists"))

    @cached_property
    def lists(self) -> DataFrame:
        """The published lists, using the row number as ``rank``, which orders each list but has gaps.

        If there is no export and this is the jobs' output directory, falls back to the stored recommendations.
        """
        if exists(self.spark, self.path("published_lists")):
            return self.export.withColumnRenamed("row_no", "rank")
        store = Workspace(self.spark, self.folder).store()
        if not exists(self.spark, store.root):
            raise FileNotFoundError(
                f"{self.folder} holds neither published_lists nor stored recommendations"
            )
        return store.read()

    @cached_property
    def requests(self) -> DataFrame:
        """API requests with their raw parameters."""
        return self._reader.table(self.path("api_requests"), schemas.API_REQUESTS)

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded CSV files of events, one file per row."""
        return self._reader.table(self.path("log_files"), schemas.UPLOADS)
