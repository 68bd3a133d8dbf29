"""Binary file I/O for Spark tasks on a shared file system, with manifest-based commits.

Each task attempt writes uniquely named files and returns one row per file. Spark commits those rows as the folder's
manifest, and readers open only the files it lists. Output from failed or speculative attempts is therefore never
read, and no rename is needed, which suits object stores.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from adshelf.llm.tasks import eager_shuffle_cleanup
from adshelf.sources.files import join_path, qualified_uri

_MANIFEST = "manifest"


def new_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name for the current task. Names sort by partition id, then by ``file_index``."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"


class SharedFolder:
    """A folder that tasks access through PyArrow. A path without a scheme uses Spark's default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._uri = qualified_uri(spark, path)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        file_system, path = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(path)
        return file_system.open_output_stream(
            join_path(path, name), compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = fs.FileSystem.from_uri(self._uri)
        return file_system.open_input_file(join_path(path, name))


def commit_manifest(manifest: DataFrame, folder: str) -> None:
    """Run the job that writes the files and commit their manifest. Fail if the folder already has one."""
    with eager_shuffle_cleanup(manifest.sparkSession):
        manifest.write.parquet(join_path(folder, _MANIFEST))


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return spark.read.schema(schema).parquet(join_path(folder, _MANIFEST))
