"""Packing documents into fixed-length training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan is computed from a histogram of chunk lengths, whose size is bounded by the sequence length regardless
of corpus size. The plan gives the number of sequences for each pattern of lengths. Chunks are assigned to slots by
their rank among chunks of the same length.
"""

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    transform,
    when,
    xxhash64,
)

from adshelf.llm import documents
from adshelf.llm.encoding import SLICE_BYTES, broadcast_tokenizer, load_encoder
from adshelf.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    range_indices,
    slice_text_batches,
)
from adshelf.operators.ranking import exclusive_cumsum
from adshelf.sources.scratch import materialize

# A sequence's chunk lengths in order, run-length encoded as (length, repeats) pairs.
Pattern = tuple[tuple[int, int], ...]

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_id: int = 1,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the ids into chunks of ``max_length`` plus a shorter remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and ``ids``, encoded as little-endian
    unsigned integers of ``id_bytes`` bytes. The checksum is always computed over the 32-bit ids. A null or empty text
    yields one chunk containing only the EOS id. Rows are chunked independently, so duplicate rows yield duplicate
    chunks and a null ``doc_id`` stays null.
    """
    tokenizer_definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = load_encoder(tokenizer_definition.value).encode(
                batch["text"], eos_id
            )
            if int(ids.max()) >= 256**id_bytes:
                raise ValueError(
                    f"the id {ids.max()} does not fit into {id_bytes} bytes"
                )
            token_counts = np.diff(offsets)
            n_chunks = -(-token_counts // max_length)
            doc_idx = np.repeat(np.arange(len(token_counts)), n_chunks)
            starts = range_indices(np.zeros_like(token_counts), n_chunks) * max_length
            chunk_offsets = np.append(offsets[doc_idx] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(chunk_offsets)
                    ],
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary_array(
                        ids.astype(f"<u{id_bytes}", copy=False), chunk_offsets
                    ),
                }
            )

    return map_batches(documents.select_texts(docs), chunk_batches, _PIECE_SCHEMA)


def pack_chunks(chunks: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Rows of equal length are ordered only by their values, so the result is deterministic for a given number of shuffle
    partitions. Duplicate rows get different slots. Raises ``ValueError`` if a length is outside 1 to ``max_length``.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk = struct("*")
    salted = materialized.select(
        "length",
        pmod(xxhash64(chunk), lit(n_salts)).alias("salt"),
        chunk.alias("piece"),
    )
    counts = materialize(salted.groupBy("length", "salt").count())

    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {max_length}"
        )
    slots = np.array(
        list(_iter_slots(shortest_pack_first(histogram, max_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))

    # To avoid skew on frequent lengths, number rows per salt bucket and add the row count of the preceding buckets.
    salt_offsets = counts.select(
        "length", "salt", exclusive_cumsum("count", ["length"], ["salt"]).alias("shift")
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    )
    ranked = salted.withColumn("place", local_rank).join(
        salt_offsets.hint("merge"), ["length", "salt"]
    )
    rank = col("shift") + col("place")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    return assigned.withColumn("turn", rank - col("first_rank")).select(
        "piece.*",
        expr("first_sequence + turn div repeats").alias("sequence_id"),
        expr("first_offset + turn % repeats * length").alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the ordered ``pieces`` and ``ids``. The ids are padded to ``max_length``
    unless the token count is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padding = lit(pad_id.to_bytes(id_bytes, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        rpad(ids, (padded_length * id_bytes).cast("int"), padding).alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs, assigning each length, longest first, to the shortest packs with room.

    Packs with the same pattern are processed as a group. Each length splits at most one group and creates at most
    two, so there are never more than ``2 * max_length`` patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, count = heapq.heappop(packs)
            if count > remaining:
                heapq.heappush(packs, (pack_length, pattern, count - remaining))
            heapq.heappush(
                packs,
                (
                    pack_length + length,
                    _extend_pattern(pattern, length),
                    min(count, remaining),
                ),
            )
            remaining -= min(count, remaining)
        # No existing pack has room, so fill each new pack before starting the next.
        full_packs, remainder = divmod(remaining, max_length // length)
        for repeats, count in ((max_length // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` tuple for each run of each pattern, with its rank range and starting position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count
