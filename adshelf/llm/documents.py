"""Shared column expressions for document tables, and helpers for applying operator results to them.

An operator reads only the columns that it names, so other columns never collide with its own. Null text is treated
as empty. ``doc_id`` should be unique; each operator documents how it handles null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id: long, fingerprint: long>"

_REPEATS_PER_RUN = 1024


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def sanitize_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes converted to replacement characters, so it is safe to decode."""
    return make_valid_utf8(text()).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(doc_id(), sanitize_text())


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def row_key(*columns: str) -> Column:
    """Build a join key from the id and a hash of ``columns``, usable even when ids are null or duplicated."""
    fingerprint = xxhash64(*columns, *[isnull(column) for column in columns])
    # Match the exact type the key has when read back from a table, so joins need no cast and preserve partitioning.
    return struct(doc_id(), fingerprint).cast(ROW_KEY_TYPE).alias("row_key")


def explode_repeats(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, with a zero-based index in ``repeat``. ``df`` should be materialized.

    To avoid skew, rows with many repeats are first split into runs that are repartitioned across all tasks.
    """
    n_rows, repeat = col("n_rows"), col("repeat")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_starts = explode(sequence(lit(0), n_rows - 1, lit(_REPEATS_PER_RUN)))
    split_runs = df.filter(n_rows > _REPEATS_PER_RUN).withColumn("repeat", run_starts)
    single_runs = df.filter(n_rows.between(1, _REPEATS_PER_RUN)).withColumn(
        "repeat", lit(0)
    )
    runs = single_runs.union(split_runs.repartition(n_partitions, "row_key", "repeat"))
    repeat_indices = explode(
        sequence(repeat, least(repeat + _REPEATS_PER_RUN, n_rows) - 1)
    )
    return runs.withColumn("repeat", repeat_indices).drop("n_rows")


def replicate_selected_rows(
    docs: DataFrame, key: Column, selections: DataFrame
) -> DataFrame:
    """For each ``row_key`` in ``selections``, repeat the row of ``docs`` with that ``key`` ``sum(copies)`` times.

    The rows keep all their columns and are shuffled only once.
    """
    copy_counts = (
        selections.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    rows = docs.select(key.alias("row_key"), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return (
        rows.join(copy_counts, "row_key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
