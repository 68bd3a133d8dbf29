"""An R-tree over count vectors for finding similar pairs of sets within a tile (Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two sets is
at most the sum of their element-wise minima. The upper corner of a node's bounding box gives a bound for its subtree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from adshelf.llm.tasks import lengths_to_offsets

_LEAF_SIZE = 16
_MIN_GROUPS, _MAX_GROUPS = 16, 2048


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: tuple["_Node", ...]


class CountTree:
    """A bulk-loaded R-tree over sets, each a non-empty sorted array of distinct hashes."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction) -> None:
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array(list(map(len, sets)))
        # The overlap bound is tight when a set has about one token per bucket.
        n_buckets = int(np.clip(self._sizes.mean(), _MIN_GROUPS, _MAX_GROUPS))
        flat_indices = np.repeat(np.arange(len(sets)) * n_buckets, self._sizes)
        flat_indices += (np.concatenate(sets) % np.uint64(n_buckets)).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(sets) * n_buckets).reshape(
            -1, n_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))

    def links(
        self, probes: np.ndarray, indexed: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched indexed set, the similar ``probes`` with a lower index, and their overlap sizes.

        Sets with equal ``labels`` are not compared. The caller may merge labels between yields, so that a cluster of
        near-duplicates takes a linear rather than quadratic number of comparisons.
        """
        stack = [(self._build(indexed), probes)]
        while stack:
            node, active = stack.pop()
            active = active[active < node.members.max()]
            if (labels[node.members] == labels[node.members[0]]).all():
                active = active[labels[active] != labels[node.members[0]]]
            bound = np.minimum(
                self._summed_minima(active, node.upper_corner), node.largest
            )
            active = active[
                self._is_similar(
                    bound, self._sizes[active] + np.maximum(bound, node.smallest)
                )
            ]
            if node.children and len(active):
                stack += [(child, active) for child in node.children]
            elif len(active):
                for member in node.members:
                    yield from self._verify(
                        member,
                        active[(active < member) & (labels[active] != labels[member])],
                    )

    def _build(self, members: np.ndarray) -> _Node:
        """Build a subtree, splitting by set size while size alone can prune pairs, then along the widest dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        upper, children = points.max(axis=0), ()
        if len(members) > _LEAF_SIZE:
            by_size = int(sizes.min()) < self._threshold * int(sizes.max())
            order = np.argsort(
                sizes if by_size else points[:, np.argmax(upper - points.min(axis=0))],
                kind="stable",
            )
            children = tuple(map(self._build, np.array_split(members[order], 2)))
        return _Node(members, upper, sizes.min(), sizes.max(), children)

    def _verify(
        self, member: int, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        member_tokens = self._sets[member]
        bounds = self._summed_minima(probes, self._points[member])
        if not len(
            probes := probes[
                self._is_similar(bounds, self._sizes[probes] + len(member_tokens))
            ]
        ):
            return
        probe_tokens = np.concatenate([self._sets[probe] for probe in probes])
        is_shared = (
            member_tokens.take(
                np.searchsorted(member_tokens, probe_tokens), mode="clip"
            )
            == probe_tokens
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[probes])[:-1], dtype=np.int64
        )
        if (
            is_similar := self._is_similar(
                overlaps, self._sizes[probes] + len(member_tokens)
            )
        ).any():
            yield member, probes[is_similar], overlaps[is_similar]

    def _summed_minima(self, probes: np.ndarray, point: np.ndarray) -> np.ndarray:
        return (
            np.minimum(self._points[probes], point)
            .sum(axis=1, dtype=np.uint32)
            .astype(np.int64)
        )

    def _is_similar(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return (
            overlaps * self._threshold.denominator
            >= (summed_sizes - overlaps) * self._threshold.numerator
        )
