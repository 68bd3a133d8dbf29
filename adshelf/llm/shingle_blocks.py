"""Shingling and blocking for the Jaccard join: any two similar documents share at least one block.

Shingles are ordered by ascending corpus frequency. Two sets with Jaccard similarity t share a shingle among the first
``n - ceil(t * n) + 1`` of each (prefix filtering). Shingles unique to one document cannot produce a match, so most
documents get no block. Common boilerplate sorts last and only makes candidates of documents that contain little else.
A shingle's blocking key identifies one fixed document that contains it, so a cluster of near-duplicates shares a few
blocks instead of one per shingle.

Frequencies are counted over the whole corpus. Documents are hash-partitioned into shards of bounded size, and a
``FrequencyExchange`` ranks the distinct shingles of each shard.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from adshelf.llm import documents
from adshelf.llm.frequencies import (
    HOLDER_BITS,
    MESSAGE_SCHEMA,
    FrequencyExchange,
    distinct,
    decode_reply_ranks,
)
from adshelf.llm.tasks import (
    map_cogroups,
    map_groups,
    lengths_to_offsets,
    sorted_unique,
    slice_text_batches,
)
from adshelf.llm.words import hash_strings, ngram_hashes, split_words

_SETS_SCHEMA = (
    f"row_key {documents.ROW_KEY_TYPE}, n_rows long, n_shingles long, "
    "set_key binary, blocks array<long>, shingles binary"
)
# Shingles are counted by truncated hash. About one in a thousand collides, which only adds candidates.
_SPARE_BITS = 7
_ROW_OVERHEAD_BYTES = 100


def shingle_sets(texts: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles in each ASCII-lowercased ``text``."""
    sets = []
    for batch in slice_text_batches(texts.to_batches(), 2 << 20):
        words = split_words(batch["text"])
        word_hashes = hash_strings(pc.ascii_lower(words.vocabulary.view(pa.string())))[
            words.indices
        ]
        shingle_hashes, offsets = ngram_hashes(word_hashes, words.offsets, width)
        sets += [
            sorted_unique(shingle_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
    return sets


def build_blocked_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    shard_bytes: int,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Compute the shingle set and blocking keys of each document.

    Each output row has ``row_key`` and ``n_shingles``, and represents ``n_rows`` identical rows of ``docs``.
    ``set_key``, ``blocks`` and ``shingles`` are null unless the document is a near-duplicate candidate.
    """
    rows, total_bytes = _prepare_for_sharding(docs, shard_bytes)
    n_shards = math.ceil(total_bytes / shard_bytes)
    exchange = FrequencyExchange.among(
        n_shards, min(total_bytes.bit_length() + _SPARE_BITS, 62), max_fan_out
    )
    plan = _BlockingPlan(width, threshold, exchange)
    shards = rows.withColumn("node", pmod(xxhash64("row_key"), lit(exchange.n_nodes)))
    replies = exchange.replies_to(
        map_groups(shards, ["node"], plan.tally, MESSAGE_SCHEMA)
    )
    return map_cogroups(shards, replies, ["node"], plan.assign, _SETS_SCHEMA)


def _prepare_for_sharding(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return rows that can be hash-partitioned by key without skew, and their total size in bytes.

    Rows with the same id and text hash to the same shard. Deduplicating them requires shuffling the texts, so it is
    done only if the duplicates of a single row exceed ``shard_bytes``. The resulting matches are the same either way.
    """
    rows = docs.select(documents.row_key("text"), documents.text())
    n_rows = count("*").alias("n_rows")
    size = F.max(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    stats = rows.groupBy("row_key").agg(n_rows, size)
    total_bytes, unique_bytes, max_dup_bytes = stats.selectExpr(
        "sum(n_rows * size)", "sum(size)", "max((n_rows - 1) * size)"
    ).first()
    if total_bytes and max_dup_bytes > shard_bytes:
        return rows.groupBy("row_key", "text").agg(n_rows), unique_bytes
    return rows.withColumn("n_rows", lit(1).cast("long")), total_bytes or 1


@dataclass(frozen=True)
class _BlockingPlan:
    width: int
    threshold: Fraction
    exchange: FrequencyExchange

    def tally(self, shard: pa.Table) -> pa.Table:
        """Build the messages that request frequency ranks for a shard's shingles."""
        sets = shingle_sets(shard, self.width)
        node = shard["node"][0].as_py()
        # A holder id packs 16 bits of the document's hash above its shard number. Collisions only merge blocks.
        short_hashes = (
            pc.struct_field(shard["row_key"], "fingerprint")
            .to_numpy()
            .astype(np.uint16)
        )
        holder_ids = np.repeat(
            short_hashes.astype(np.uint64) << np.uint64(32) | np.uint64(node),
            list(map(len, sets)),
        )
        return self.exchange.messages(
            node, self._keys(sets), np.ones(len(holder_ids), np.uint64), holder_ids
        )

    def assign(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Assign each document to the blocks of its prefix shingles."""
        sets = shingle_sets(shard, self.width)
        ranks = distinct(self._keys(sets)).spread(decode_reply_ranks(replies))
        sizes = np.array(list(map(len, sets)))
        offsets = lengths_to_offsets(sizes)
        prefix_lengths = (
            sizes
            + (-sizes * self.threshold.numerator // self.threshold.denominator)
            + 1
        )
        n_unique = np.diff(lengths_to_offsets(ranks == 0)[offsets])
        set_keys, blocks, shingles = ([None] * len(sets) for _ in range(3))
        for row in np.flatnonzero((n_unique < prefix_lengths) & (sizes > 0)):
            prefix = np.sort(ranks[offsets[row] : offsets[row + 1]])[
                n_unique[row] : prefix_lengths[row]
            ]
            blocks[row] = sorted_unique(
                prefix & np.uint64((1 << HOLDER_BITS) - 1)
            ).astype(np.int64)
            shingles[row] = sets[row].tobytes()
            set_keys[row] = xxhash.xxh3_128_digest(shingles[row])
        return pa.table(
            {
                "row_key": shard["row_key"],
                "n_rows": shard["n_rows"],
                "n_shingles": sizes,
                "set_key": pa.array(set_keys, pa.binary()),
                "blocks": pa.array(blocks, pa.list_(pa.int64())),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    def _keys(self, sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(sets) >> np.uint64(64 - self.exchange.key_bits)
