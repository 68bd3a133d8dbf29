"""Rank hashed keys by corpus-wide frequency while shuffling only a few bytes per key.

Shuffling one row per key would cost several times the corpus size. Instead, each shard sends its distinct keys as
compressed arrays to the nodes that own their hash ranges, and receives their ranks in the same order. With very many
shards those arrays would shrink to single keys, so they are routed through a butterfly network: at each level a node
merges its input and partitions it with a bounded fan-out. Every node holds about one shard's worth of data, and even
a hot key present in all documents arrives only once per sender.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from adshelf.llm.tasks import map_cogroups, map_groups, lengths_to_offsets, run_starts

MESSAGE_SCHEMA = "node long, sender long, content binary"

# A rank packs a key's log frequency (high bits) and minimum holder id (low bits). It is 0 for a key that occurs once.
HOLDER_BITS = 48
_STEPS_PER_DOUBLING = 1024


class DistinctKeyIndex(NamedTuple):
    """The sort permutation of a key array (``order``) and the offset of each distinct key in it (``starts``)."""

    order: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by key with ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key back to the original key positions."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(
            values, np.diff(self.starts, append=len(self.order))
        )
        return expanded


def distinct(keys: np.ndarray) -> DistinctKeyIndex:
    """Build an index that groups equal keys."""
    order = np.argsort(keys)
    return DistinctKeyIndex(order, run_starts(keys[order]))


def decode_reply_ranks(replies: pa.Table) -> np.ndarray:
    """Decode all replies to a node into the ranks of its distinct keys, in ascending key order."""
    parts = [
        _decompress_columns(content, 1)[0]
        for content in replies.sort_by("sender")["content"].to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


@dataclass(frozen=True)
class FrequencyExchange:
    """A butterfly network for ``key_bits``-bit keys, with ``depth`` levels of ``fan_out ** depth`` nodes.

    The shards are the nodes of level 0.
    """

    fan_out: int
    depth: int
    key_bits: int

    @classmethod
    def among(
        cls, n_shards: int, key_bits: int, max_fan_out: int
    ) -> "FrequencyExchange":
        """Create the shallowest network that supports at least ``n_shards`` shards."""
        depth = next(depth for depth in count(1) if max_fan_out**depth >= n_shards)
        return cls(math.ceil(n_shards ** (1 / depth)), depth, key_bits)

    @property
    def n_nodes(self) -> int:
        """The number of nodes in each level."""
        return self.fan_out**self.depth

    def messages(
        self,
        node: int,
        keys: np.ndarray,
        counts: np.ndarray,
        holders: np.ndarray,
        to_level: int = 1,
    ) -> pa.Table:
        """Aggregate a node's entries by key and partition them into messages for the next level."""
        groups = distinct(keys)
        counts, holders = groups.reduce(np.add, counts), groups.reduce(
            np.minimum, holders
        )
        keys = keys[groups.order[groups.starts]]
        # Each level replaces one more leading digit (base fan_out) of the sender's id with that of the key's owner.
        owners = (keys // np.uint64(-(-(1 << self.key_bits) // self.n_nodes))).astype(
            np.int64
        )
        stride = self.fan_out ** (self.depth - to_level)
        starts = run_starts(owners // stride)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        payloads = [
            _compress_columns(deltas[a:b], counts[a:b], holders[a:b])
            for a, b in pairwise([*starts, len(keys)])
        ]
        return pa.table(
            {
                "node": owners[starts] // stride * stride + node % stride,
                "sender": np.full(len(starts), node),
                "content": pa.array(payloads, pa.binary()),
            }
        )

    def replies_to(self, messages: DataFrame, level: int = 1) -> DataFrame:
        """Return one reply per message sent to ``level``, addressed to its sender, with the ranks of its keys."""
        if level == self.depth:
            return map_groups(messages, ["node"], _build_replies, MESSAGE_SCHEMA)
        forwarded = map_groups(
            messages,
            ["node"],
            partial(self._forward, to_level=level + 1),
            MESSAGE_SCHEMA,
        )
        return map_cogroups(
            messages,
            self.replies_to(forwarded, level + 1),
            ["node"],
            _build_replies,
            MESSAGE_SCHEMA,
        )

    def _forward(self, received: pa.Table, to_level: int) -> pa.Table:
        return self.messages(
            received["node"][0].as_py(),
            *np.hstack(_decode_messages(received)),
            to_level
        )


def _build_replies(received: pa.Table, replies: pa.Table | None = None) -> pa.Table:
    """Reply with the ranks from the next level's ``replies``. The last level computes them from the global counts."""
    parts = _decode_messages(received)
    keys, counts, holders = np.hstack(parts)
    groups = distinct(keys)
    if replies is None:
        log_counts = (
            np.log2(groups.reduce(np.add, counts)) * _STEPS_PER_DOUBLING
        ).astype(np.uint64)
        ranks = (
            log_counts << np.uint64(HOLDER_BITS) | groups.reduce(np.minimum, holders)
        ) * (log_counts > 0)
    else:
        ranks = decode_reply_ranks(replies)
    reply_ranks = np.split(
        groups.spread(ranks),
        lengths_to_offsets([part.shape[1] for part in parts])[1:-1],
    )
    return pa.table(
        {
            "node": received["sender"],
            "sender": received["node"],
            "content": list(map(_compress_columns, reply_ranks)),
        }
    )


def _decode_messages(received: pa.Table) -> list[np.ndarray]:
    """Decode each message into its keys, counts and holders, reversing the delta encoding of the keys."""
    parts = [
        _decompress_columns(content, 3) for content in received["content"].to_pylist()
    ]
    for part in parts:
        np.cumsum(part[0], out=part[0])
    return parts


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Split integer columns into byte planes and compress them, which works well for small or repeated values."""
    matrix = np.array(columns, "<u8")
    return zstandard.compress(
        matrix.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(),
        1,
    )


def _decompress_columns(compressed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        n_columns, 8, -1
    )
    return byte_planes.transpose(0, 2, 1).copy().view("<u8")[..., 0]
