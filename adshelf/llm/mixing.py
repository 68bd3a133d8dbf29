"""Weighted source mixing using pivotal dependent rounding (Deville and Tillé, 1998).

Every document in a source has the same fractional expected number of copies. Rounding each independently would miss
the source's target by a random amount. Instead, fractional shares are randomly transferred between pairs of
documents until one is fully rounded, preserving both their expected values and their combined word count. Each leaf
of a reduction tree passes one unrounded document to its parent, so the total differs from the target by at most half
the size of the document left at the root.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from adshelf.llm import documents
from adshelf.llm.tasks import map_groups
from adshelf.operators.joins import salted_join
from adshelf.operators.ranking import add_row_numbers
from adshelf.sources.scratch import materialize

# A share within this many words of 0 or the full document size counts as rounded.
_TOLERANCE = 1e-6
_NODE_SCHEMA = (
    f"row_key {documents.ROW_KEY_TYPE}, origin struct<source: string>, size long, repeat long, source_size long, "
    "target double, node long, copies long, share double"
)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame = (3, 1, 2),
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed. ``weights`` is either a DataFrame of ``source`` and
    ``weight``, where missing sources get weight 0, or a sequence cycled over the sources in code point order, nulls
    last.

    Returns, per row, ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``,
    ``copies``, ``source`` and ``row_key``. Null is treated as its own source. Null texts and texts without words have
    size 0 and are never selected. Duplicate rows are separate documents. The result depends only on the rows and
    ``seed``.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    size = regexp_count(documents.text(), lit(documents.WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        _row_key(), struct("source").alias("origin"), size.alias("size")
    )
    deduplicated = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    source_aggs = F.sum(col("size") * col("n_rows")).alias("source_size"), F.sum(
        "n_rows"
    ).alias("n_docs")
    sources = materialize(deduplicated.groupBy("origin").agg(*source_aggs))
    targets = _allocate_word_budget(_with_weights(sources, weights), budget, max_copies)

    # Number duplicate rows so that they are hashed across the leaves like distinct rows.
    rows = documents.explode_repeats(deduplicated)
    unique_key = struct("row_key", "repeat")
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    pending = salted_join(rows, targets, ["origin"], unique_key).select(
        *rows.columns,
        "source_size",
        "target",
        pmod(xxhash64(lit(seed), unique_key), ceil(col("n_docs") / fan_in)).alias(
            "node"
        ),
        floor(expected_copies).alias("copies"),
        (expected_copies % 1 * col("size")).alias("share"),
    )
    rounded_dfs = []
    level_width = sources.agg(F.max("n_docs")).first()[0] or 1
    while level_width > fan_in:
        level_df = materialize(
            _round_nodes(pending, seed, len(rounded_dfs), is_root=False)
        )
        rounded_dfs.append(level_df.filter(col("share") == 0))
        pending = level_df.filter(col("share") > 0).withColumn(
            "node", floor(col("node") / fan_in)
        )
        level_width = -(-level_width // fan_in)
    return reduce(
        DataFrame.union,
        rounded_dfs,
        _round_nodes(pending, seed, len(rounded_dfs), is_root=True),
    ).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "origin.source",
        "row_key",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its ``copies`` in ``mix``. Copies keep the original id."""
    return documents.replicate_selected_rows(docs, _row_key(), mix)


def pivotal_round(
    shares: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Transfer words between ``shares`` until all but one are 0 or their full size, using uniform ``draws``."""
    shares, pivot = list(shares), None
    for i, draw in enumerate(draws):
        if not _is_fractional(shares[i], sizes[i]):
            continue
        if pivot is not None:
            max_increase = min(sizes[pivot] - shares[pivot], shares[i])
            max_decrease = min(shares[pivot], sizes[i] - shares[i])
            delta = (
                max_increase
                if draw * (max_increase + max_decrease) < max_decrease
                else -max_decrease
            )
            shares[pivot] += delta
            shares[i] -= delta
            if _is_fractional(shares[pivot], sizes[pivot]):
                continue
        pivot = i if _is_fractional(shares[i], sizes[i]) else None
    return shares


def _is_fractional(
    share: float | np.ndarray, size: int | np.ndarray
) -> bool | np.ndarray:
    return (share > _TOLERANCE) & (share < size - _TOLERANCE)


def _row_key() -> Column:
    return documents.row_key("text", "source")


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return materialize(
            sources.join(source_weights, "origin", "left").fillna({"weight": 0.0})
        )
    numbered = add_row_numbers(sources, [col("origin.source").asc_nulls_last()])
    weight = get(
        lit([float(value) for value in weights]),
        ((col("position") - 1) % len(weights)).cast("int"),
    )
    return materialize(numbered.withColumn("weight", weight))


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Each iteration raises the words per unit of weight and caps more sources, until the budget is allocated.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                "n_docs",
                least(cap, weight * level).alias("target"),
            )
        level = next_level


def _round_nodes(pending: DataFrame, seed: int, depth: int, is_root: bool) -> DataFrame:
    hashed = pending.withColumn(
        "ticket", xxhash64("row_key", "repeat", lit(seed), lit(depth))
    )
    return map_groups(
        hashed, ["origin", "node"], partial(_round_node, is_root=is_root), _NODE_SCHEMA
    )


def _round_node(node: pa.Table, is_root: bool) -> pa.Table:
    # Process long documents first so that the one left unrounded tends to be short.
    node = node.sort_by([("size", "descending"), ("ticket", "ascending")])
    sizes = node["size"].to_numpy()
    draws = np.random.default_rng(node["ticket"].to_numpy().view(np.uint64)[0]).random(
        len(node)
    )
    shares = np.array(
        pivotal_round(node["share"].to_numpy().tolist(), sizes.tolist(), draws.tolist())
    )
    is_pending = _is_fractional(shares, sizes) & (not is_root)
    copies = node["copies"].to_numpy() + (~is_pending & (shares > sizes / 2))
    passthrough = node.drop_columns(["copies", "share", "ticket"])
    return passthrough.append_column("copies", [copies]).append_column(
        "share", [shares * is_pending]
    )
