"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from adshelf.llm.tasks import to_binary_array, lengths_to_offsets, string_buffers

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 40 << 20
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size does not depend on the data."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> "Encoder":
    """Return the worker's encoder for the contents of a ``tokenizers`` file. Its cache is reused across tasks."""
    return (WordEncoder if _splits_at_spaces(json.loads(definition)) else Encoder)(
        definition
    )


class Encoder:
    """Encodes whole texts with ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        ids, offsets = self._ids(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.zeros(0, ID_TYPE)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = (
                texts.slice(start, _STRINGS_PER_CALL).cast(pa.string()).to_pylist()
            )
            ids = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            parts.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths += map(len, ids)
        return np.concatenate(parts), lengths_to_offsets(lengths)


class WordEncoder(Encoder):
    """A caching encoder for byte-level tokenizers that produces the same ids as ``Encoder`` several times faster.

    These tokenizers start a new pre-token at every space followed by a visible character. Texts are split at those
    boundaries, and only words missing from the cache are passed to the tokenizer.
    """

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        added_tokens = {
            i: token.content.encode()
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            i: token for token, i in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._widths = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        # In UTF-8, no whitespace character starts with one of these bytes.
        self._opens_word = np.zeros(256, bool)
        self._opens_word[np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0x100]] = True
        self._opens_word[[content[0] for content in added_tokens.values()]] = False
        self._cache = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = string_buffers(texts)
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        id_bytes, word_offsets = string_buffers(
            self._cached_ids(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        return is_boundary

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._cache["word"], words).fill_null(-1).to_numpy()
        if self._cache.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half, except for words in this batch.
            keep_mask = (matches >= 0) | (np.arange(len(matches)) < len(matches) // 2)
            self._cache, matches = (
                self._cache.filter(keep_mask).combine_chunks(),
                matches[keep_mask],
            )
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        missing = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(missing))
        self._cache = pa.concat_tables(
            [self._cache, pa.table({"word": missing, "ids": self._fresh_ids(missing)})]
        )
        return self._cache["ids"].take(cache_indices).combine_chunks()

    def _fresh_ids(self, words: pa.Array) -> pa.Array:
        """Concatenate words at pre-token boundaries, encode them, and split the ids per word by token byte length."""
        data, offsets = string_buffers(words)
        is_string_start = ~self._cuts(data)[offsets]
        is_string_start[:-1] |= np.diff(offsets) < 2
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = super()._ids(to_binary_array(data, offsets[is_string_start]))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
