"""Layout of the output directory shared by the jobs."""

from pyspark.sql import SparkSession

from adshelf.sources.day_tables import ListStore
from adshelf.sources.files import exists, join_path
from adshelf.sources.formats import CSV, PARQUET
from adshelf.sources.scratch import create_scratch_folder
from adshelf.sources.staged_logs import StagedLogs


class Workspace:
    """An output directory. Without ``root``, uses a scratch directory that lasts for the application's lifetime."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark, "output")

    def path(self, *segments: str) -> str:
        """Return a path under the workspace root."""
        return join_path(self.root, *segments)

    def staging(self, fmt: str = CSV) -> StagedLogs:
        """Return the staged logs. Each format has its own directory."""
        return StagedLogs(self.spark, self.path(f"staged_{fmt}"), fmt)

    def store(self, fmt: str | None = None) -> ListStore:
        """Return the store of published recommendations. Each format has its own directory.

        ``fmt`` defaults to Parquet unless only a CSV store exists.
        """
        roots = {
            store_fmt: self.path(f"recommendations_{store_fmt}")
            for store_fmt in (PARQUET, CSV)
        }
        fmt = fmt or next(
            (
                store_fmt
                for store_fmt, root in roots.items()
                if exists(self.spark, root)
            ),
            PARQUET,
        )
        return ListStore(self.spark, roots[fmt], fmt)
