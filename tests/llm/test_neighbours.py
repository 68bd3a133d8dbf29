"""Tests for learned partitioning and nearest-neighbour search, with brute force as the reference."""

import math

import numpy as np
import pytest

from adshelf.llm import routing
from adshelf.llm.neighbours import PartitionIndex
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import add_conflicting_columns


def make_embeddings_df(spark, records):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", records)
    )


def generate_clustered_vectors(n_rows, spread):
    rng = np.random.default_rng(0)
    return rng.standard_normal((16, 12))[
        rng.integers(16, size=n_rows)
    ] + spread * rng.standard_normal((n_rows, 12))


def brute_force_knn(vectors, query_ids, k=10):
    results = []
    for query_id in sorted(query_ids):
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )[:k]
        results += [
            (query_id, rank, n, pytest.approx(dist, rel=1e-12))
            for rank, (dist, n) in enumerate(nearest, 1)
        ]
    return results


def test_graph_and_router_partitions_are_balanced_with_low_edge_cut():
    vectors = generate_clustered_vectors(1600, 0.3)
    graph = routing.build_knn_graph(vectors, 10)
    partition_ids = routing.partition_graph(graph, 7, np.random.default_rng(0))
    assert np.ptp(np.bincount(partition_ids)) <= 2
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85
    predicted = routing.fit_router(vectors, 7).best_parts(vectors, 1)
    assert (predicted[graph, 0] == predicted).mean() > 0.85
    assert np.bincount(predicted[:, 0]).max() < 1.5 * 1600 / 7


@pytest.mark.parametrize(
    ("spread", "most_probed"), [(0.3, 0.1), (30, 0.5)], ids=["clustered", "shapeless"]
)
def test_recall_generalizes_beyond_probe_calibration_queries(
    spark, spread, most_probed
):
    vectors = dict(enumerate(generate_clustered_vectors(2400, spread).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = PartitionIndex(embeddings_df, sample_size=1200)
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    assert index.rows.count() == len(vectors)
    assert (
        index.recall_curve(queries_df)[int(most_probed * index.router.n_parts)] >= 0.97
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 2400, 4))
    }
    actual = rows(index.search(queries_df), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.94 * len(expected)


def test_probing_all_partitions_is_exact_with_duplicate_vectors_and_invalid_rows(spark):
    vectors = dict(enumerate((generate_clustered_vectors(120, 1) + 1e7).tolist()))
    vectors |= {n: vectors[0] for n in range(200, 260)}
    invalid = [
        None,
        [],
        [0.0] * 12,
        [1.0] * 5,
        *[[1.0] * 11 + [x] for x in (None, math.nan, math.inf, -math.inf)],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *vectors.items(),
            *enumerate(invalid, 300),
            (None, vectors[1]),
            (1, vectors[1]),
        ],
    )
    index = PartitionIndex(embeddings_df, block_rows=40)
    assert rows(
        index.search(embeddings_df, probes=index.router.n_parts)
    ) == brute_force_knn(vectors, vectors)


def test_search_probes_enough_partitions_to_return_k_neighbours(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(generate_clustered_vectors(60, 1).tolist())
    )
    assert (
        PartitionIndex(embeddings_df, n_parts=20)
        .search(embeddings_df, probes=1)
        .count()
        == 600
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_returns_all_other_vectors_when_fewer_than_k(spark, n_rows):
    vectors = {n: [1.0, float(n)] for n in range(n_rows)}
    embeddings_df = make_embeddings_df(spark, vectors.items())
    assert rows(PartitionIndex(embeddings_df).search(embeddings_df)) == brute_force_knn(
        vectors, vectors
    )
