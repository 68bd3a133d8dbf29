"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

A router (``routing``) assigns each vector to its most probable partition and each query to several. Within a
partition, queries and vectors are cogrouped into bounded-size blocks, where exact distances are computed. The number
of partitions to probe depends on the data, so it is calibrated against brute-force search.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from adshelf.llm.routing import Router, fit_router
from adshelf.llm.tasks import Batches, map_batches, map_cogroups
from adshelf.operators.ranking import top_k
from adshelf.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_PARTITION = 16
_MATRIX_CELLS = 1 << 21


class PartitionIndex:
    """A vector index over ``vec_id`` and ``embedding``. The router is fitted on a sample of ``sample_size`` rows.

    ``n_parts`` defaults to twice the square root of the row count, capped to leave 16 sampled rows per partition, so
    larger tables need a larger sample to get more. There are never more partitions than distinct sampled vectors.

    A row is excluded from both the index and the queries if its id is null or its vector is null, is all zeros, has a
    null or non-finite component, or differs from the most common dimension. Rows are deduplicated by id, keeping the
    smallest vector. Each task holds about ``block_rows`` vectors and as many queries, regardless of partition skew.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        sample_size: int = 8192,
        n_parts: int | None = None,
        block_rows: int = 8192,
    ) -> None:
        self._block_rows = block_rows
        vectors = materialize(_clean_embeddings(embeddings))
        dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        self._length, n_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == self._length)

        sample = (
            _to_matrix(_sample_vectors(vectors, sample_size, seed=0)["vector"])
            if n_rows
            else np.zeros((1, 1))
        )
        n_parts = n_parts or min(
            2 * math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_PARTITION
        )
        self.router = fit_router(sample, max(n_parts, 1))
        self.rows = materialize(
            _explode_partitions(_route_vectors(vectors, self.router, 1))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        recall: float = 0.97,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours, excluding rows with the query's own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and the distance as ``score``. Ties resolve to the smaller id.

        Each query searches its ``probes`` most probable partitions; by default, as many as ``recall_curve`` estimates
        are needed to reach ``recall``. It always probes enough partitions to find ``k`` rows.
        """
        queries = self._as_queries(queries)
        if probes is None:
            probes = int(np.searchsorted(self._recall_curve(queries, k), recall)) + 1
        partition_sizes = self._count_by_part(self.rows)
        routed_queries = _explode_partitions(
            materialize(
                _route_vectors(queries, self.router, probes, partition_sizes, k + 1)
            )
        )

        n_row_blocks = self._n_blocks(partition_sizes)
        n_query_blocks = self._n_blocks(self._count_by_part(routed_queries))
        keys = ["part", "row_block", "query_block"]
        query_blocks = _replicate_to_blocks(
            routed_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        row_blocks = _replicate_to_blocks(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        return _rank_matches(
            map_cogroups(
                query_blocks,
                row_blocks,
                keys,
                partial(_find_nearest, k=k),
                _MATCH_SCHEMA,
            ),
            k,
        )

    def recall_curve(
        self, queries: DataFrame, k: int = 10, n_queries: int = 256
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes from a sample of ``n_queries`` queries.

        Recall is the fraction of true neighbours in the probed partitions. The ground truth comes from one
        brute-force scan of all rows.
        """
        return self._recall_curve(self._as_queries(queries), k, n_queries)

    def _count_by_part(self, rows: DataFrame) -> np.ndarray:
        counts = dict(rows.groupBy("part").count().collect())
        return np.array([counts.get(part, 0) for part in range(self.router.n_parts)])

    def _n_blocks(self, counts: np.ndarray) -> Column:
        return get(lit(-(-counts // self._block_rows)), col("part").cast("int"))

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _clean_embeddings(queries).filter(F.size("vector") == self._length)
        )

    def _recall_curve(
        self, queries: DataFrame, k: int, n_queries: int = 256
    ) -> np.ndarray:
        sample = _sample_vectors(queries, n_queries, seed=1).sort_by("vec_id")
        ground_truth = _rank_matches(
            map_batches(
                self.rows,
                partial(_brute_force_search, queries=sample, k=k),
                _MATCH_SCHEMA,
            ),
            k,
        )
        matches = (
            self.rows.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "part")
            .toArrow()
        )
        if not len(matches):
            return np.ones(self.router.n_parts)
        probe_ranks = np.argsort(
            self.router.best_parts(_to_matrix(sample["vector"]), self.router.n_parts),
            axis=1,
        )
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), matches["query_id"].to_numpy()
        )
        return np.bincount(
            probe_ranks[query_idx, matches["part"].to_numpy()],
            minlength=self.router.n_parts,
        ).cumsum() / len(matches)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    valid = rows.filter(
        isnotnull("vec_id") & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(size).toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _route_vectors(
    vectors: DataFrame,
    router: Router,
    probes: int,
    partition_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add a ``parts`` column with each vector's top ``probes`` partitions, extended until they hold ``min_rows``."""

    def route_batches(batches: Batches) -> Batches:
        step = _MATRIX_CELLS // router.n_parts
        for batch in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            parts = router.best_parts(
                _to_matrix(batch["vector"]), router.n_parts if min_rows else probes
            )
            is_probed = np.broadcast_to(np.arange(parts.shape[1]) < probes, parts.shape)
            if min_rows:
                is_probed = is_probed | (
                    partition_sizes[parts].cumsum(axis=1) - partition_sizes[parts]
                    < min_rows
                )
            offsets = np.append(0, is_probed.sum(axis=1).cumsum())
            yield batch.append_column(
                "parts", pa.ListArray.from_arrays(offsets, parts[is_probed])
            )

    return map_batches(
        vectors, route_batches, "vec_id long, vector array<double>, parts array<long>"
    )


def _explode_partitions(routed: DataFrame) -> DataFrame:
    return routed.select("vec_id", "vector", explode("parts").alias("part"))


def _replicate_to_blocks(
    rows: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block on this side of the cogroup, and replicate it for every block on the other side."""
    bucketed = rows.filter(n_other_blocks > 0).withColumn(
        block_col, pmod(xxhash64("vec_id"), n_blocks)
    )
    return bucketed.withColumn(
        other_block_col, explode(sequence(lit(0), n_other_blocks - 1))
    )


def _brute_force_search(batches: Batches, queries: pa.Table, k: int) -> Batches:
    for batch in batches:
        yield from _find_nearest(queries, pa.table(batch), k).to_batches()


def _find_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in ``rows``.

    Candidates are selected with a matrix product, allowing for rounding error, then reranked by exact distance.
    """
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        squared_norms = (vectors**2).sum(axis=1)
        kth = min(k, len(rows)) - 1
        for block in queries.to_batches(max(_MATRIX_CELLS // vectors.size, 1)):
            query_ids = block["vec_id"].to_numpy()
            query_vectors = _to_matrix(block["vector"])
            is_not_self = query_ids[:, None] != ids
            estimates = np.where(
                is_not_self, squared_norms - 2 * query_vectors @ vectors.T, np.inf
            )
            error_bounds = 1e-12 * (
                squared_norms + (query_vectors**2).sum(axis=1, keepdims=True)
            )
            thresholds = np.partition(estimates + error_bounds, kth)[:, kth, None]
            query_idx, candidate_idx = np.nonzero(
                is_not_self & ~(estimates - error_bounds > thresholds)
            )
            distances = np.sqrt(
                ((query_vectors[query_idx] - vectors[candidate_idx]) ** 2).sum(axis=1)
            )
            order = np.lexsort((ids[candidate_idx], distances, query_idx))
            top_k_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            matches.append(
                (
                    query_ids[query_idx[top_k_idx]],
                    ids[candidate_idx[top_k_idx]],
                    distances[top_k_idx],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_k(matches, ["query_id"], ["score", "vec_id"], k)
    return top_matches.select("query_id", col("rank").cast("int"), "vec_id", "score")
