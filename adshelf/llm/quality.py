"""Text quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its log-count
ratio between high- and low-quality texts, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008). Margins are calibrated into scores by a sigmoid fitted on out-of-fold margins.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, isnotnull, xxhash64

from adshelf.llm import documents
from adshelf.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    sorted_unique,
    slice_text_batches,
)
from adshelf.llm.words import GOLDEN_RATIO_64, hash_strings, ngram_hashes, split_words

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)
# These replacements map a word to its shape: "Hello!!" becomes "Aa!!" and "3.14" becomes "0.0".
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_SLICE_BYTES = 1 << 20
_ROWS_PER_SLICE = 1 << (31 - _FEATURE_BITS)
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams that predicts the log odds that a text is high quality."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        log_odds = [np.zeros(0)]
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], _SLICE_BYTES, _ROWS_PER_SLICE
        ):
            features, offsets = extract_features(batch["text"])
            log_odds.append(
                np.add.reduceat(self.weights[features], offsets[:-1]) + self.bias
            )
        return _sigmoid(np.concatenate(log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 40_000_000,
    cost: float = 0.01,
) -> QualityModel:
    """Fit a model on the full text of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Training runs in a single task on a random sample of up to ``max_examples`` whole documents, or fewer once the
    sample reaches ``max_features`` n-grams (four bytes each). No text is shuffled. ``cost`` is the SVM's C parameter,
    which trades off hinge loss against regularization.

    Null labels, null ids and ids with conflicting labels are ignored, and rows are deduplicated. With no examples
    every score is 0.5; with a single class, every score is the smoothed positive rate.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & isnotnull("doc_id")
    ).select(documents.doc_id(), "quality")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        docs.select(documents.doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        xxhash64("doc_id", "text").alias("ticket"), "label", "text"
    )
    featurized = map_batches(
        examples, _with_features, "ticket long, label double, features array<int>"
    )
    sorted_examples = featurized.repartition(1).sortWithinPartitions("ticket")
    fit = partial(_fit_partition, max_features=max_features, cost=cost)
    if model_row := map_batches(
        sorted_examples, fit, "weights binary, bias double"
    ).first():
        return QualityModel(np.frombuffer(model_row.weights), model_row.bias)
    return QualityModel(np.zeros(_N_FEATURES), 0.0)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, based only on its text.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. A null text is scored as an empty text, whose
    only feature is its zero word count.
    """
    scored = docs.select(documents.doc_id(), _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Does not trigger a shuffle."""
    return docs.filter(_score_column(docs, model) >= threshold)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices and the offsets that delimit them, for up to 2,048 texts.

    Shape features generalize to unseen words and also encode whether a word repeats the previous one. A log-scale
    word count feature ensures that every text has at least one feature.
    """
    words = split_words(texts)
    shapes = vocabulary = words.vocabulary.cast(pa.string())
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[words.indices]
    is_repeat = np.zeros(len(word_hashes) + 1, bool)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.offsets] = False
    shape_hashes = (
        hash_strings(shapes)[words.indices] + is_repeat[:-1]
    ) * GOLDEN_RATIO_64

    length_buckets = np.log2(np.diff(words.offsets) + 1).astype(np.uint64) + np.uint64(
        1
    )
    ngrams = [ngram_hashes(length_buckets, np.arange(len(texts) + 1), 1)]
    ngrams += [
        ngram_hashes(word_hashes, words.offsets, order) for order in _WORD_ORDERS
    ]
    ngrams += [
        ngram_hashes(shape_hashes, words.offsets, order) for order in _SHAPE_ORDERS
    ]
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    buckets = [
        (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.uint32)
        for hashes, _ in ngrams
    ]
    ngram_row_prefixes = [
        np.repeat(row_prefixes[:-1], np.diff(offsets)) for _, offsets in ngrams
    ]
    packed_keys = sorted_unique(
        np.concatenate(ngram_row_prefixes) | np.concatenate(buckets)
    )
    return (packed_keys & (_N_FEATURES - 1)).astype(np.int32), np.searchsorted(
        packed_keys, row_prefixes
    )


def log_count_ratios(examples: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = np.ones((2, _N_FEATURES))
    for features, sign in zip(examples, signs):
        counts[int(sign > 0)][features] += 1
    log_freq_neg, log_freq_pos = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_freq_pos - log_freq_neg


def fit_dual_svm(
    examples: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: float
) -> QualityModel:
    """Fit a hinge-loss SVM on binary features multiplied by ``scales``. The returned weights include the scaling."""
    squared_scales = scales**2
    squared_norms = [squared_scales[features].sum() + 1 for features in examples]
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i]
            gradient = signs[i] * (weights.take(features).sum() + bias) - 1
            if (
                step := min(max(duals[i] - gradient / squared_norms[i], 0), cost)
                - duals[i]
            ):
                duals[i] += step
                weights[features] += step * signs[i] * squared_scales.take(features)
                bias += step * signs[i]
                max_gradient = max(max_gradient, abs(step) * squared_norms[i])
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return QualityModel(weights, bias)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    ship_library(docs.sparkSession)
    # The broadcast weights are 8 MiB regardless of data size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return quality_score(documents.sanitize_text())


def _with_features(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES, _ROWS_PER_SLICE):
        features, offsets = extract_features(batch["text"])
        yield batch.drop_columns("text").append_column(
            "features", pa.ListArray.from_arrays(offsets, features)
        )


def _fit_partition(batches: Batches, max_features: int, cost: float) -> Batches:
    sample = {}
    for batch in batches:
        for row_hash, label, features in zip(
            batch["ticket"].to_numpy(), batch["label"].to_numpy(), batch["features"]
        ):
            if max_features > 0 and row_hash not in sample:
                sample[row_hash] = 2 * label - 1, np.array(features.values)
                max_features -= len(features)
    signs = np.array([sign for sign, _ in sample.values()])
    examples = [features for _, features in sample.values()]

    def train(train_idx: np.ndarray) -> QualityModel:
        train_examples = [examples[i] for i in train_idx]
        return fit_dual_svm(
            train_examples,
            signs[train_idx],
            log_count_ratios(train_examples, signs[train_idx]),
            cost,
        )

    folds = np.arange(len(signs)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(signs))
    for fold in range(_CALIBRATION_FOLDS):
        model = train(np.flatnonzero(folds != fold))
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.weights[examples[i]].sum() + model.bias
    slope, intercept = _fit_sigmoid(margins, signs > 0)
    model = train(np.arange(len(signs)))
    yield pa.record_batch(
        {
            "weights": [(slope * model.weights).tobytes()],
            "bias": [slope * model.bias + intercept],
        }
    )


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic curve fitted to smoothed labels (Platt scaling)."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        return 0.0, float(np.log((n_positive + 1) / (n_negative + 1)))
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # A weak prior centred on a slope of 1 keeps the slope positive when there are few examples.
    prior = np.array([1.0, 0.0])
    for _ in range(50):
        predicted = _sigmoid(design @ coefs)
        hessian = design.T @ (
            design * (predicted * (1 - predicted))[:, None]
        ) + 0.1 * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, design.T @ (predicted - targets) + 0.1 * (coefs - prior)
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
