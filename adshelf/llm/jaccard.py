"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Identical sets are deduplicated to one representative. Representatives are grouped into blocks (``shingle_blocks``),
each block is partitioned into tiles of bounded size, and a count-vector R-tree (``count_tree``) finds and verifies the
pairs within one tile or between two. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from adshelf.llm import documents
from adshelf.llm.count_tree import CountTree
from adshelf.llm.shingle_blocks import build_blocked_sets
from adshelf.llm.tasks import Batches, map_batches, eager_shuffle_cleanup
from adshelf.operators.joins import salted_join
from adshelf.operators.network import connected_components
from adshelf.sources.scratch import materialize

_TASK_KEY = ["block", "low", "high"]
_LINKS_PER_BATCH = 1 << 16
# Fixed overhead per set, in shingles, which bounds the number of sets in a tile.
_SET_OVERHEAD = 256
_MIN_SETTLED_SHARE = 0.2


class JaccardJoin:
    """Links the pairs of ``docs`` whose sets of ``width``-word shingles have a similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms a single
    shingle. A null text or one without words has an empty set and no links, and a row with a null id has no links
    either. Rows with the same id form one node, which has the links of all their texts.

    ``shard_bytes`` and ``tile_shingles`` bound per-task memory. They do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        shard_bytes: int = 8 << 20,
        tile_shingles: int = 1 << 20,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        sets = build_blocked_sets(docs, width, self._threshold, shard_bytes)
        with eager_shuffle_cleanup(docs.sparkSession):
            self._rows = materialize(sets.withColumn("doc_id", col("row_key.doc_id")))
        self._candidates = self._rows.dropna(subset=["doc_id", "set_key"])
        set_aggs = [
            first(column).alias(column)
            for column in ("n_shingles", "blocks", "shingles")
        ]
        self._sets = materialize(
            self._candidates.groupBy("set_key").agg(
                F.min("doc_id").alias("node"), *set_aggs
            )
        )
        tile_share = ((col("n_shingles") + _SET_OVERHEAD) / tile_shingles).alias(
            "tile_share"
        )
        self._members = self._sets.select(
            explode("blocks").alias("block"), "set_key", "node", tile_share
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same set, omitting self-pairs."""
        set_nodes = self._sets.select("set_key", col("node").alias("representative"))
        mapping = salted_join(
            self._candidates.select("set_key", "doc_id"),
            set_nodes,
            ["set_key"],
            col("doc_id"),
        )
        return (
            mapping.filter(col("doc_id") != col("representative"))
            .select("doc_id", "representative")
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return every link between representatives: ``doc_a`` < ``doc_b`` and their ``similarity``.

        A cluster of near-duplicates produces quadratically many pairs. ``components`` avoids enumerating them.
        """
        singletons = self._members.withColumns(
            {"label": col("node"), "is_settled": lit(False)}
        )
        return self._links(
            _replicate_to_tile_pairs(_with_tile_counts(singletons), lit(True)),
            spanning=False,
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``row_key`` per row.

        Each set is first compared within two random tiles of its block, which fully covers a small block and connects
        a large cluster of near-duplicates in linear time. The main component of each large block is then compared with
        the remaining members and removed. This repeats while the block shrinks quickly, followed by an all-pairs pass
        over the remainder. No link between components is missed, and comparisons within a large component are skipped.
        """
        sizes = self._members.groupBy("block").agg(
            _n_tiles(lit(True)).alias("n_tiles"), count("*").alias("n")
        )
        members = materialize(
            salted_join(
                self._members, sizes.filter(col("n") > 1), ["block"], col("set_key")
            )
        )
        tiled = members.withColumn(
            "tile", explode(array_distinct(array(_assign_tile(0), _assign_tile(1))))
        )
        tiled = tiled.withColumns(
            {"low": col("tile"), "high": col("tile"), "label": col("node")}
        )
        labels = _connected_components(
            self._links(tiled, spanning=True)
            .drop("similarity")
            .union(self.representatives())
        )

        remaining = members.filter(col("n_tiles") > 1)
        is_last_pass = col("n_open") == 1
        while not remaining.isEmpty():
            labelled = remaining.select(self._members.columns).join(
                labels, "node", "left"
            )
            sized_members = materialize(
                _with_tile_counts(_mark_main_component(labelled))
            )
            new_links = materialize(
                self._links(
                    _replicate_to_tile_pairs(sized_members, is_last_pass), spanning=True
                )
            )
            labels = (
                labels
                if new_links.isEmpty()
                else _connected_components(
                    labels.union(new_links.select("doc_a", "doc_b"))
                )
            )
            remaining = sized_members.filter(~col("is_settled") & ~is_last_pass)
            is_last_pass = (col("n_open") == 1) | (
                col("settled_share") < _MIN_SETTLED_SHARE
            )
        labelled = self._rows.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_id = coalesce("label", "doc_id").alias("component_id")
        counted_rows = materialize(
            labelled.select("doc_id", "n_shingles", component_id, "row_key", "n_rows")
        )
        return documents.explode_repeats(counted_rows).drop("repeat")

    def drop_near_copies(self) -> DataFrame:
        """Return the document with the smallest id in each component, with all its columns and no duplicate rows."""
        canonical_docs = self.components().filter(
            col("doc_id").eqNullSafe(col("component_id"))
        )
        retained_keys = (
            canonical_docs.select("row_key").distinct().withColumn("copies", lit(1))
        )
        return documents.replicate_selected_rows(
            self._docs, documents.row_key("text"), retained_keys
        )

    def _links(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        with_shingles = tiled.join(self._sets.select("set_key", "shingles"), "set_key")
        rows = with_shingles.select(*_TASK_KEY, "tile", "node", "label", "shingles")
        sorted_rows = rows.repartition(*_TASK_KEY).sortWithinPartitions(
            *_TASK_KEY, "tile", "node"
        )
        join_fn = partial(_join_tiles, threshold=self._threshold, spanning=spanning)
        return map_batches(
            sorted_rows, join_fn, "doc_a long, doc_b long, similarity double"
        )


def _n_tiles(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("tile_share")).otherwise(0)))


def _with_tile_counts(members: DataFrame) -> DataFrame:
    """Add per-block tile counts for open (unsettled) and settled members, dropping blocks with no open members."""
    is_settled = col("is_settled")
    sizes = members.groupBy("block").agg(
        _n_tiles(~is_settled).alias("n_open"),
        _n_tiles(is_settled).alias("n_settled"),
        avg(is_settled.cast("int")).alias("settled_share"),
    )
    return salted_join(
        members, sizes.filter(col("n_open") > 0), ["block"], col("set_key")
    )


def _replicate_to_tile_pairs(
    sized_members: DataFrame, include_open_pairs: Column
) -> DataFrame:
    """Replicate each member to its open-settled tile pairs, plus open-open pairs where ``include_open_pairs`` holds."""
    is_settled = col("is_settled")
    n_open = col("n_open")
    tile = when(is_settled, n_open + _assign_tile(2, "n_settled")).otherwise(
        _assign_tile(2, "n_open")
    )
    start = when(is_settled | include_open_pairs, 0).otherwise(n_open)
    partner = explode(
        sequence(
            start, when(is_settled, n_open).otherwise(n_open + col("n_settled")) - 1
        )
    )
    paired = sized_members.withColumn("tile", tile).withColumn("partner", partner)
    return paired.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )


def _assign_tile(seed: int, n_tiles_column: str = "n_tiles") -> Column:
    return pmod(xxhash64(lit(seed), "block", "set_key"), col(n_tiles_column))


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the smallest node of its connected component as its ``label``."""
    components = materialize(connected_components(links))
    labels = components.groupBy("component").agg(F.min("node").alias("label"))
    return materialize(
        salted_join(components, labels, ["component"], col("node")).select(
            "node", "label"
        )
    )


def _mark_main_component(members: DataFrame) -> DataFrame:
    """Add ``is_settled``: whether a member has its block's most frequent label. Null labels default to ``node``."""
    members = materialize(members.withColumn("label", coalesce("label", "node")))
    label_counts = members.groupBy("block", "label").count()
    main_labels = label_counts.groupBy("block").agg(
        F.max(struct("count", "label"))["label"].alias("main")
    )
    joined = salted_join(members, main_labels, ["block"], col("set_key"))
    return joined.withColumn("is_settled", col("label") == col("main"))


def _join_tiles(batches: Batches, threshold: Fraction, spanning: bool) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    links = []
    for _, group in groupby(rows, itemgetter(0, 1, 2)):
        links += _find_tile_links(list(group), threshold, spanning)
        if len(links) >= _LINKS_PER_BATCH:
            yield _links_to_batch(links)
            links = []
    if links:
        yield _links_to_batch(links)


def _links_to_batch(links: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.array(column) for column in zip(*links)], ["doc_a", "doc_b", "similarity"]
    )


def _find_tile_links(
    rows: list[tuple], threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the links within one tile or between two; if ``spanning``, only enough to preserve connectivity."""
    _, lows, highs, tiles, nodes, labels, shingles = zip(*rows)
    probes = np.flatnonzero(np.equal(tiles, lows))
    indexed = np.flatnonzero(np.equal(tiles, highs))
    if not len(probes) or not len(indexed):
        return
    sets = [np.frombuffer(hashes, np.uint64) for hashes in shingles]
    labels = np.array(labels)
    for member, neighbors, overlaps in CountTree(sets, threshold).links(
        probes, indexed, labels
    ):
        if spanning:
            labels[np.isin(labels, labels[neighbors])] = labels[member]
        for neighbor, overlap in zip(neighbors, overlaps):
            similarity = overlap / (len(sets[member]) + len(sets[neighbor]) - overlap)
            yield *sorted((nodes[member], nodes[neighbor])), similarity
