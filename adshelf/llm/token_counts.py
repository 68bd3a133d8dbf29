"""Exact token counting without tokenizing, using a prefix scan over per-chunk transducer state maps.

All chunks in a batch are processed in parallel, before their entry states are known. This works because the transducer
resets its state at every restart point. A chunk's map from entry state to exit state and token count therefore has two
parts: the head, up to the first restart point, which must be run from the entry state, and the remainder, whose count
and exit state are independent of the entry state. These maps compose associatively.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adshelf.llm import documents
from adshelf.llm.encoding import broadcast_tokenizer
from adshelf.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    range_indices,
    string_buffers,
    slice_text_batches,
)
from adshelf.llm.transducer import (
    START,
    CountingTransducer,
    code_points,
    load_transducer,
)

# State map for a span of the input tape. Without a restart point, the head covers the span and count/exit are undefined.
_STATE_MAP_DTYPE = np.dtype(
    [(field, np.int64) for field in ("start", "head_end", "end", "count", "exit")]
)
_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, chunk_length: int = 256
) -> DataFrame:
    """Count SentencePiece tokens per row, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    The model must be a BPE model with byte fallback. BOS and EOS tokens are not counted, and their literal strings are
    treated as ordinary text. Null or empty texts have zero bytes and tokens. Rows are counted independently, regardless
    of id, and no shuffle is needed.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_path)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            n_bytes = np.diff(string_buffers(batch["text"])[1])
            n_tokens = count_tokens_per_text(
                load_transducer(model.value), batch["text"].to_pylist(), chunk_length
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    counts = map_batches(
        documents.select_texts(docs),
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    transducer.trim()
    normalized = list(map(transducer.normalize, texts))
    tape = code_points("".join(normalized))
    offsets = lengths_to_offsets(list(map(len, normalized)))
    n_chunks = -(-np.diff(offsets) // chunk_length)
    restarts = np.append(transducer.restarts(tape), True)
    restarts[offsets] = True
    restarts = np.flatnonzero(restarts)

    chunks = np.zeros(n_chunks.sum(), _STATE_MAP_DTYPE)
    chunks["start"] = (
        np.repeat(offsets[:-1], n_chunks)
        + range_indices(np.zeros_like(n_chunks), n_chunks) * chunk_length
    )
    chunks["end"] = np.append(chunks["start"], len(tape))[1:]
    chunks["head_end"] = np.minimum(
        restarts[np.searchsorted(restarts, chunks["start"])], chunks["end"]
    )
    initial_states = np.full(len(chunks), START)
    chunks["exit"], chunks["count"] = transducer.run(
        tape, initial_states, chunks["head_end"], chunks["end"]
    )

    # The input starts at a restart point, so every prefix has a defined count and exit state.
    prefixes = _prefix_scan(transducer, tape, chunks)
    cumulative_counts = np.append(
        0, prefixes["count"] + transducer.flush(prefixes["exit"])
    )
    return np.diff(cumulative_counts[lengths_to_offsets(n_chunks)])


def _prefix_scan(
    transducer: CountingTransducer, tape: np.ndarray, state_maps: np.ndarray
) -> np.ndarray:
    """Compose state maps with an inclusive prefix scan, in logarithmic depth and linear work (Brent and Kung, 1982)."""
    if len(state_maps) < 2:
        return state_maps
    prefixes = state_maps.copy()
    prefixes[1::2] = _prefix_scan(
        transducer,
        tape,
        _compose(transducer, tape, state_maps[:-1:2], state_maps[1::2]),
    )
    prefixes[2::2] = _compose(transducer, tape, prefixes[1:-1:2], state_maps[2::2])
    return prefixes


def _compose(
    transducer: CountingTransducer,
    tape: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compose the state maps of adjacent spans element-wise, applying ``left`` and then ``right``."""
    composed = right.copy()
    composed["start"] = left["start"]
    resolved = np.flatnonzero(left["head_end"] < left["end"])
    left, right = left[resolved], right[resolved]
    states, counts = transducer.run(
        tape, left["exit"], right["start"], right["head_end"]
    )
    has_restart = right["head_end"] < right["end"]
    composed["head_end"][resolved] = left["head_end"]
    composed["count"][resolved] = (
        left["count"]
        + counts
        + has_restart * (transducer.flush(states) + right["count"])
    )
    composed["exit"][resolved] = np.where(has_restart, right["exit"], states)
    return composed
