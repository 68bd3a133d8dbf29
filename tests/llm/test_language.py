"""Tests for language identification on synthetic languages, evaluated on held-out text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adshelf.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def syllables():
    """Return syllables for eleven languages, so the Bloom filters need more than one byte per slot."""
    rng = random.Random(0)
    pool = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"]
    return {f"l{n}": " ".join(rng.sample(pool, 15)) for n in range(10)} | {
        "ja": "日 本 語 の テ キ ス ト"
    }


@pytest.fixture(scope="module")
def model(spark, syllables):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 10, syllables["l0"])
    labelled = [
        (None, f"{boilerplate} {generate_text(rng, 150, lang_syllables)}", lang)
        for lang, lang_syllables in syllables.items()
        for _ in range(10)
    ]
    edge_cases = [
        (1, None, "silent"),
        (2, "123", "digits"),
        (3, generate_text(rng, 900, syllables["l1"]), None),
        *labelled[:9],
    ]
    return fit_language_model(make_documents_df(spark, labelled + edge_cases))


def test_identifies_language_of_unseen_texts(spark, syllables, model):
    rng = random.Random(2)
    expected = dict(enumerate(list(syllables) * 10))
    unseen = [
        (doc_id, generate_text(rng, 12, syllables[lang]).upper(), "misleading")
        for doc_id, lang in expected.items()
    ]
    assert set(model.languages) == set(syllables)
    assert (
        dict(
            rows(
                identify_languages(make_documents_df(spark, unseen), model),
                "doc_id",
                "lang_pred",
            )
        )
        == expected
    )


def test_classifies_full_text_regardless_of_window_size(monkeypatch, syllables, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, syllables['l2'])} {generate_text(rng, 60_000, syllables['l9'])}"
    [language], [score] = model.classify(pa.array([text]))
    assert language == "l9"
    monkeypatch.setattr("adshelf.llm.language._WINDOW", 1001)
    assert model.classify(pa.array([text]))[1] == [score]


def test_corrects_for_false_positives_in_saturated_bloom_filter(syllables, model):
    rng = random.Random(4)
    lang_idx = model.languages.index("l0")
    lang_bits = model.planes[lang_idx // 8] >> (lang_idx % 8) & 1
    noise = (np.random.default_rng(0).random(len(lang_bits)) < 0.85).astype(np.uint8)
    planes = np.array([noise | lang_bits << 1])
    text = pa.array(
        [
            generate_text(rng, 300, syllables["l0"])
            + " "
            + generate_text(rng, 900, " ".join("абвгдежзиклмнопрстуфхцчшщ"))
        ]
    )
    naive, corrected = (
        LanguageModel(
            ["crowded", "l0"], model.orders, planes, np.array([false_positive_rate, 0])
        ).classify(text)[0][0]
        for false_positive_rate in (0, 0.85**3)
    )
    assert (naive, corrected) == ("crowded", "l0")


def test_edge_case_rows_are_undetermined_only_when_text_has_no_letters(spark, model):
    input_rows = [
        *generate_edge_case_rows(),
        (-60, "12 ²³ !? \N{COMBINING TILDE}"),
        (-61, "ж"),
    ]
    actual = identify_languages(make_documents_df(spark, input_rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in input_rows
    ]
    assert sort_nulls_first(
        (row.doc_id, row.lang_pred == "und") for row in actual
    ) == sort_nulls_first(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)
    assert (-61, model.languages[0], 0) in map(tuple, actual)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), model)
    ) == [(1, "und", 0)]
    assert rows(identify_languages(make_documents_df(spark, []), model)) == []
