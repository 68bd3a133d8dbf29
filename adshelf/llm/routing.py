"""Learned space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural
classifier is then trained to predict the partitions of each vector's neighbours, so unseen vectors can be routed too.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_BLOCK = 512
_SMOOTHING_STEPS = 30
_REFINEMENT_PASSES = 6
_HIDDEN_UNITS = 16
_BATCH_SIZE = 256
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Router:
    """A softmax classifier with one hidden layer that maps standardised vectors to partitions."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return self.output.shape[1]

    def best_parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the top ``n`` partitions for each vector, in descending order of probability."""
        logits = self.layers(vectors)[1] @ self.output
        return (
            logits.argmax(axis=1)[:, None]
            if n == 1
            else np.argsort(-logits, axis=1, kind="stable")[:, :n]
        )

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised inputs with a bias column, and the features for the output layer.

        The features are the hidden activations followed by the inputs (a skip connection).
        """
        inputs = np.column_stack(
            [(vectors - self.centre) / self.scale, np.ones(len(vectors))]
        )
        return inputs, np.hstack([np.maximum(inputs @ self.hidden, 0), inputs])


def fit_router(
    sample: np.ndarray, n_partitions: int, n_neighbours: int = 10, seed: int = 0
) -> Router:
    """Partition the k-NN graph of the deduplicated sample and train a router on the result."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    graph = build_knn_graph(sample, n_neighbours)
    labels = partition_graph(graph, min(n_partitions, len(sample)), rng)
    return _train_router(sample, labels[graph], rng)


def build_knn_graph(vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return each vector's own index and the indices of its nearest neighbours, in no particular order."""
    k = min(n_neighbours + 1, len(vectors))
    centred = vectors - np.median(vectors, axis=0)
    half_sq_norms = (centred**2).sum(axis=1) / 2
    blocks = np.split(centred, range(_GRAPH_BLOCK, len(centred), _GRAPH_BLOCK))
    return np.vstack(
        [
            np.argpartition(half_sq_norms - block @ centred.T, k - 1)[:, :k].copy()
            for block in blocks
        ]
    )


def partition_graph(
    graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition label by recursive bisection. Partitions are nearly equal in size."""
    labels = np.zeros(len(graph), np.int64)
    stack = [(np.arange(len(graph)), 0, n_partitions)]
    while stack:
        nodes, first_label, n_labels = stack.pop()
        labels[nodes] = first_label
        if n_labels > 1:
            half = n_labels // 2
            is_left = _bisect(graph, nodes, len(nodes) * half // n_labels, rng)
            stack += [
                (nodes[is_left], first_label, half),
                (nodes[~is_left], first_label + half, n_labels - half),
            ]
    return labels


def _bisect(
    graph: np.ndarray, nodes: np.ndarray, n_left: int, rng: np.random.Generator
) -> np.ndarray:
    """Split ``nodes`` by random scores smoothed over the graph, then swap pairs of nodes to reduce the edge cut."""
    local_ids = np.full(len(graph), -1)
    local_ids[nodes] = np.arange(len(nodes))
    src, dst = (
        np.repeat(local_ids[nodes], graph.shape[1]),
        local_ids[graph[nodes]].ravel(),
    )
    is_internal = (dst >= 0) & (dst != src)
    src, dst = (
        np.r_[src[is_internal], dst[is_internal]],
        np.r_[dst[is_internal], src[is_internal]],
    )

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(src, values[dst], len(nodes))

    scores = rng.standard_normal(len(nodes))
    weights = sum_neighbours(np.ones(len(nodes))) + 1
    for _ in range(_SMOOTHING_STEPS):
        scores = (scores + sum_neighbours(scores)) / weights
        scores -= np.average(scores, weights=weights)
    sides = np.ones(len(nodes))
    sides[np.argsort(scores)[:n_left]] = -1
    for _ in range(_REFINEMENT_PASSES):
        gains = -sides * sum_neighbours(sides)
        order = np.argsort(-gains, kind="stable")
        left = order[sides[order] < 0]
        right = order[sides[order] > 0][:n_left]
        # Moving adjacent nodes at the same time invalidates their gains, so apply only the top half of the swaps.
        n_swaps = (np.count_nonzero(gains[left] + gains[right] > 0) + 1) // 2
        sides[np.r_[left[:n_swaps], right[:n_swaps]]] *= -1
    return sides < 0


def _train_router(
    sample: np.ndarray, neighbour_labels: np.ndarray, rng: np.random.Generator
) -> Router:
    """Train with Adam, minimising cross-entropy against the partition distribution of each vector's neighbours."""
    centre = np.median(sample, axis=0)
    n_inputs = sample.shape[1] + 1
    router = Router(
        centre,
        float(np.median(np.sqrt(((sample - centre) ** 2).mean(axis=1)))) or 1.0,
        rng.standard_normal((n_inputs, _HIDDEN_UNITS)) / np.sqrt(n_inputs),
        np.zeros((_HIDDEN_UNITS + n_inputs, neighbour_labels.max() + 1)),
    )
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in (router.hidden, router.output)
    ]
    for step in range(1, _TRAINING_STEPS + 1):
        rows = rng.integers(len(sample), size=min(_BATCH_SIZE, len(sample)))
        inputs, features = router.layers(sample[rows])
        logits = features @ router.output
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(len(rows))[:, None], neighbour_labels[rows]),
            1 / neighbour_labels.shape[1],
        )
        hidden_errors = (
            errors @ router.output[:_HIDDEN_UNITS].T * (features[:, :_HIDDEN_UNITS] > 0)
        )
        gradients = inputs.T @ hidden_errors, features.T @ errors
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            (router.hidden, router.output), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router
