"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with one bit per language
in every cell, so the AND of an n-gram's cells is a bitmask of the languages that contain it. The predicted language
is the one with the most hits, after correcting for its filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from adshelf.llm import documents
from adshelf.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
)
from adshelf.operators.ranking import top_k
from adshelf.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_CELL_BITS = 19
# Odd multipliers: one for the rolling n-gram hash, and one for each Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_SLICE_BYTES = 1 << 20
_ROWS_PER_SLICE = 2048
_WINDOW = 1 << 19
_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, with languages ordered by descending training data size.

    Byte ``planes[p, cell]`` holds the bits of languages ``8p`` to ``8p + 7``.
    """

    languages: list[str]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and that language's share of all corrected hits."""
        symbols, offsets, has_letter = _encode_symbols(texts)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        bin_offsets = np.repeat(
            np.arange(len(texts), dtype=np.int32) * 256, np.diff(offsets)
        )
        histograms = np.zeros((len(self.planes), len(texts) * 256), np.int32)
        for hashes, positions in _iter_ngram_hashes(symbols, self.orders):
            cells = _bloom_indices(hashes)
            bins = bin_offsets[positions]
            for plane, histogram in zip(self.planes, histograms):
                histogram += np.bincount(
                    bins + np.bitwise_and.reduce(plane[cells]), minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.planes), len(texts), 256)
        popcounts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])[
            :, : len(self.languages)
        ]
        expected_false_positives = (
            histograms[0].sum(axis=1, keepdims=True) * self.false_positive_rates
        )
        hits = np.maximum(popcounts - expected_false_positives, 0) / (
            1 - self.false_positive_rates
        )
        scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), np.finfo(float).tiny)
        predictions = np.array(self.languages, object)[hits.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter


def fit_language_model(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    profile_size: int = 30_000,
    min_share: float = 0.25,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    An n-gram is characteristic of a language if its relative frequency there is at least ``min_share`` of its maximum
    across languages, which filters out occasional foreign passages. Each Bloom filter holds the language's
    ``profile_size`` most frequent characteristic n-grams. Languages whose texts have no letters are skipped.
    """
    orders = tuple(orders)
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), documents.sanitize_text()
    )
    partial_counts = map_batches(
        labelled,
        lambda batches: _count_partition_ngrams(batches, orders),
        "lang string, gram long, n long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    freq = col("n") / col("total")
    stats = counts.join(broadcast(totals), "lang").withColumn(
        "peak", F.max(freq).over(Window.partitionBy("gram"))
    )
    profiles = top_k(
        stats.filter(freq >= min_share * col("peak")),
        ["lang"],
        [desc("n"), "gram"],
        profile_size,
    )
    filters = dict(
        map_groups(
            profiles.select("lang", "gram"),
            ["lang"],
            _build_bloom_filter,
            "lang string, bits binary",
        ).collect()
    )

    planes = np.zeros((-(-len(languages) // 8), 1 << _CELL_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, language in enumerate(languages):
        bits = np.unpackbits(
            np.frombuffer(filters.get(language, b"\0"), np.uint8), count=1 << _CELL_BITS
        )
        planes[lang_idx // 8] |= bits << (lang_idx % 8)
        fill_ratios[lang_idx] = bits.mean()
    return LanguageModel(
        languages, orders, planes, fill_ratios ** len(_PROBE_MULTIPLIERS)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties,
    such as for unseen letters, resolve to the language with the most training text.
    """
    # The broadcast is at most 32 MiB: one bit per cell for each of up to MAX_LANGUAGES languages.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES, _ROWS_PER_SLICE):
            predictions, scores = broadcast_model.value.classify(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions.tolist(),
                    "score": scores,
                }
            )

    return map_batches(
        documents.select_texts(docs),
        classify_batches,
        "doc_id long, lang_pred string, score double",
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lower-case form (0 unless a letter or mark) and an is-letter flag."""
    symbols = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbols[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return symbols, is_letter


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as symbols with 0 at word boundaries, the text offsets, and a per-text has-letter mask."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded)))
    symbols, is_letter = _build_char_tables()
    return (
        symbols.take(code_points),
        offsets,
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
    )


def _iter_ngram_hashes(
    symbols: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and positions per window. An n-gram may include word boundaries but never crosses one."""
    for start, order in product(range(0, len(symbols), _WINDOW), orders):
        window = symbols[start : start + _WINDOW + order - 1]
        columns = [
            window[shift : max(len(window) - order + 1, 0) + shift]
            for shift in range(order)
        ]
        hashes = np.full(len(columns[0]), order, np.uint32)
        for column in columns:
            hashes = (hashes + column) * _ROLLING_HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
        in_word_masks = [column != 0 for column in columns[1:-1]] or [
            (columns[0] | columns[-1]) != 0
        ]
        positions = np.flatnonzero(np.logical_and.reduce(in_word_masks))
        yield hashes[positions], positions + start


def _bloom_indices(hashes: np.ndarray) -> np.ndarray:
    return (_PROBE_MULTIPLIERS[:, None] * hashes) >> np.uint32(32 - _CELL_BITS)


def _count_partition_ngrams(batches: Batches, orders: tuple[int, ...]) -> Batches:
    """Yield a partition's n-gram counts by language, pre-aggregated in a bounded buffer."""
    pending: list[pa.Table] = []
    for counts in _count_window_ngrams(batches, orders):
        pending.append(counts)
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from _merge_counts(pending)
            pending = []
    if pending:
        yield from _merge_counts(pending)


def _count_window_ngrams(
    batches: Batches, orders: tuple[int, ...]
) -> Iterator[pa.Table]:
    for batch in slice_text_batches(batches, 2 * _SLICE_BYTES):
        for language in pc.unique(batch["lang"]):
            symbols, _, _ = _encode_symbols(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for hashes, _ in _iter_ngram_hashes(symbols, orders):
                hashes.sort()
                starts = run_starts(hashes)
                counts = {
                    "gram": hashes[starts].astype(np.int64),
                    "n": np.diff(starts, append=len(hashes)),
                }
                yield pa.table(
                    {"lang": pa.repeat(language.as_py(), len(starts)), **counts}
                )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        sums.select(["lang", "gram", "n_sum"])
        .rename_columns(["lang", "gram", "n"])
        .to_batches()
    )


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _CELL_BITS, bool)
    bits[_bloom_indices(profile["gram"].to_numpy().astype(np.uint32))] = True
    return pa.table(
        {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )
