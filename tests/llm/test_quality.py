"""Tests for the quality classifier, evaluated on held-out texts. The low-quality examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adshelf.llm import quality
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: [words[0]] * len(words),
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: [*words, "click", "here", "to", "win", "a", "free", "prize"],
]


def generate_examples(seed, count):
    rng, examples = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 80)).split()
        is_good = doc_id % 3 > 0
        examples.append(
            (
                doc_id,
                " ".join(words if is_good else rng.choice(TEXT_CORRUPTIONS)(words)),
                int(is_good),
            )
        )
    return examples


def fit(spark, examples, extra_labels=(), partitions=3, **options):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*[(doc_id, label) for doc_id, _, label in examples], *extra_labels],
    )
    return quality.fit_quality(
        make_documents_df(spark, [row[:2] for row in examples], partitions),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, generate_examples(0, 600))


def test_classifies_held_out_texts_accurately(spark, model):
    held_out = generate_examples(1, 300)
    predictions = rows(
        quality.score_quality(
            make_documents_df(spark, [row[:2] for row in held_out]), model
        ),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean([predicted == held_out[doc_id][2] for doc_id, predicted in predictions])
        > 0.98
    )


def test_model_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, model
):
    examples = generate_examples(0, 600)
    invalid_examples = [
        (900, "disputed text", 0),
        (None, "no id", 1),
        (901, "no label", None),
    ]
    refit_model = fit(
        spark,
        examples[::-1] + examples[:50] + invalid_examples,
        [(900, 1), (902, 1)],
        partitions=5,
    )
    assert np.array_equal(refit_model.weights, model.weights)
    assert refit_model.bias == model.bias


def test_dual_svm_finds_max_margin_solution():
    # With feature values 2 and 1, the optimal dual variables are 1/3 and 2/3, which put both margins at 1.
    model = quality.fit_dual_svm(
        [np.array([0]), np.array([1])], np.array([1, -1]), np.array([2.0, 1.0]), cost=10
    )
    assert [*model.weights, model.bias] == pytest.approx(
        [4 / 3, -2 / 3, -1 / 3], abs=0.02
    )


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = quality.log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2, 3])], np.array([1, 1, -1])
    )
    assert ratios[:5] == pytest.approx(np.log([3, 1, 1 / 2, 1 / 2, 1]))


def test_feature_extraction_does_not_truncate_long_text(model):
    text = generate_text(random.Random(2), 200_000)
    clean_features, spam_features = (
        quality.extract_features(pa.array([doc]))[0]
        for doc in (text, text + " WIN!! NOW!!")
    )
    assert model.weights[spam_features].sum() < model.weights[clean_features].sum()


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    docs_df = make_documents_df(spark, generate_edge_case_rows())
    expected = [
        (doc_id, text, model.score(pa.array([text or ""]))[0])
        for doc_id, text in generate_edge_case_rows()
    ]
    assert rows(quality.score_quality(docs_df, model)) == sort_nulls_first(
        (row[0], row[2], row[2] >= 0.7) for row in expected
    )
    assert all(0 <= score <= 1 for _, _, score in expected)
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == sort_nulls_first(
        row[:2] for row in expected if row[2] >= 0.7
    )


@pytest.mark.parametrize(
    ("n_good", "bounds", "score"),
    [
        (0, {}, 0.5),
        (8, {}, 0.9),
        (8, {"max_examples": 3}, 0.8),
        (8, {"max_features": 2}, 0.75),
    ],
)
def test_single_class_model_predicts_smoothed_prior_of_capped_sample(
    spark, n_good, bounds, score
):
    unmatched_labels = [(doc_id, 0) for doc_id in range(100, 200)]
    model = fit(
        spark,
        [(doc_id, None, 1) for doc_id in range(n_good)],
        unmatched_labels,
        **bounds,
    )
    assert model.score(pa.array(["any text", ""])) == pytest.approx([score, score])
    assert rows(quality.score_quality(make_documents_df(spark, []), model)) == []
