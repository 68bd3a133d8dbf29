"""Ranking and row numbering that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from adshelf.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024
_BLOCK_BITS = 16


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. ``order`` must define a total ordering.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, provided ``k`` is
    within a configured threshold. For larger ``k``, this function applies the partial limit to salted subgroups.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def limit_per_group(rows: DataFrame, partition_cols: SortOrder) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn("_place", row_number).filter(col("_place") <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, [*by, pmod(xxhash64(*df.columns), lit(_NUM_SALTS))]
        ).drop("_place")
    return (
        limit_per_group(df, by)
        .withColumn(name, col("_place").cast("long"))
        .drop("_place")
    )


def top_k_products(
    df: DataFrame, by: Sequence[str], score: Column, k: int
) -> DataFrame:
    """Return each group's top ``k`` products by score with their ``rank``, breaking ties by smallest product id."""
    return top_k(df, by, [score.desc(), "product_id"], k)


def add_row_numbers(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), total: str | None = None
) -> DataFrame:
    """Add a one-based ``position`` following a total ``order``, globally or within each of a few large groups.

    Rows are sorted into evenly sized range partitions and numbered within each one. The window that computes the
    partition offsets runs over the partition sizes only. ``total`` names an optional column for the group size.
    """
    group_cols = [*by] or ["_whole"]
    helper_cols = {
        "_whole": lit(0),
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so materialize the rows to keep both reads consistent.
    rows = materialize(df.orderBy(*by, *order).withColumns(helper_cols))
    partitions = rows.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offsets = partitions.select(
        *group_cols,
        "_slice",
        (exclusive_cumsum("_size", group_cols, ["_slice"]) + 1 - col("_first")).alias(
            "_shift"
        ),
        *(
            [F.sum("_size").over(Window.partitionBy(*group_cols)).alias(total)]
            if total
            else []
        ),
    )
    if not by:
        # Safe to broadcast: without groups there is one row per shuffle partition, regardless of table size.
        offsets = broadcast(offsets)
    numbered = rows.join(offsets, [*group_cols, "_slice"]).withColumn(
        "position", col("_serial") + col("_shift")
    )
    return numbered.select(*df.columns, "position", *([total] if total else []))


def renumber_consecutively(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Renumber distinct integers consecutively from 1 within each of many groups, preserving their order.

    Rows are numbered within blocks of adjacent values to bound the window size, then offset by the row count of
    the group's preceding blocks. Most groups fit in one block and need no offset. Keys must not be null.
    """
    # The join implies these filters for one side only. Applying them to both lets Spark reuse the shared input.
    for key in by:
        df = df.filter(isnotnull(key))
    keys = [*by, "_block"]
    rows = df.withColumn("_block", shiftright(column, _BLOCK_BITS))
    sizes = rows.groupBy(*keys).count()
    offsets = sizes.select(
        *keys, exclusive_cumsum("count", by, ["_block"]).alias("_shift")
    ).filter(col("_shift") > 0)
    numbered = rows.withColumn(
        column, F.row_number().over(Window.partitionBy(*keys).orderBy(column))
    )
    renumbered = numbered.join(offsets, keys, "left").withColumn(
        column, col(column) + zeroifnull("_shift")
    )
    return renumbered.select(*df.columns)


def find_first_free_positions(
    groups: DataFrame, occupied: DataFrame, k: int
) -> DataFrame:
    """For each row of ``groups``, return the ``k`` smallest positive ``position`` values not in ``occupied``.

    Only the first ``2k`` boundaries of consecutive runs of occupied positions are needed, so the work per group is
    bounded regardless of how many positions are occupied.
    """
    by, position = groups.columns, col("position")

    def make_delta(pos: Column, change: int) -> Column:
        return struct(pos.cast("long").alias("position"), lit(change).alias("change"))

    deltas = occupied.select(
        *by, inline(array(make_delta(position, 1), make_delta(position + 1, -1)))
    )
    deltas = deltas.unionByName(
        groups.select(*by, inline(array(make_delta(lit(1), -1))))
    )
    boundaries = (
        deltas.groupBy(*by, "position")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    next_boundary = lead(position).over(Window.partitionBy(*by).orderBy(position))
    return (
        top_k(boundaries, by, [position], 2 * k)
        .withColumn("length", least(next_boundary - position, lit(k)))
        .filter(col("change") < 0)
        .withColumn(
            "length", least("length", k - exclusive_cumsum("length", by, [position]))
        )
        .filter(col("length") > 0)
        .select(
            *by,
            explode(sequence(position, position + col("length") - 1)).alias("position"),
        )
    )


def exclusive_cumsum(
    value: Column | str, by: Sequence[str], order: SortOrder
) -> Column:
    """Sum ``value`` over the group's preceding rows (0 for the first row). Intended for histograms, not raw rows."""
    preceding_rows = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
