"""Store intermediate tables in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adshelf.sources.files import join_path, make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that all executors can access and that lasts for the application's lifetime."""
    scratch_dir = join_path(
        _get_scratch_root(spark), f"adshelf-{label}-{uuid.uuid4().hex}"
    )
    make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once.

    Parquet is used instead of ``checkpoint()`` because it is far smaller, supports column pruning and gives the
    planner accurate size statistics.
    """
    path = join_path(create_scratch_folder(df.sparkSession, "step"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adshelf-"))
    return sc.getCheckpointDir()
