"""Batch word tokenization and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adshelf.llm.tasks import to_binary_array, lengths_to_offsets, string_buffers

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words encoded as indices into a UTF-8 ``vocabulary``. Text i spans ``indices[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    data, offsets = string_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = pc.dictionary_encode(
        to_binary_array(data[in_word], lengths_to_offsets(ends + 1 - starts))
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram within each text, and the per-text offsets into those hashes.

    A text with fewer than ``n`` tokens produces one hash of its whole sequence. A text with no tokens produces none.
    """
    lengths = np.diff(offsets)
    n_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(token_hashes))
    hashes = token_hashes.copy()
    for step in range(1, n):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * GOLDEN_RATIO_64
        hashes[:-step] += token_hashes[step:] * (n_remaining[:-step] > step)
    is_start = n_remaining >= n
    is_start[offsets[:-1][lengths > 0]] = True
    return mix64(hashes[is_start]), lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    )
