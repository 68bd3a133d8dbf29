"""Tests that transducer token counts match SentencePiece exactly, regardless of chunk boundaries."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adshelf.llm import transducer
from adshelf.llm.queries import PIECE_BPE, resolve_tokenizer_path
from adshelf.llm.token_counts import count_tokens_per_text, count_tokens
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)


@pytest.fixture(scope="module")
def model():
    return Path(resolve_tokenizer_path(PIECE_BPE)).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def assert_token_counts_match(model, tokenizer, texts, chunk_length):
    counts = count_tokens_per_text(
        transducer.load_transducer(model), texts, chunk_length
    )
    assert counts.tolist() == [len(tokenizer.encode(text)) for text in texts]


@settings(max_examples=200)
@given(
    texts=st.lists(st.text(" ▁\nathe-=é日<s>\x00�\N{GRINNING FACE}") | st.text()),
    length=st.integers(1, 9),
)
def test_counts_match_for_any_text_and_chunk_length(model, library, texts, length):
    assert_token_counts_match(model, library, texts, length)


@pytest.mark.parametrize("chunk_length", [3, 64])
def test_counts_match_for_concatenated_vocabulary_pieces(model, library, chunk_length):
    rng = random.Random(2)
    texts = [
        "".join(library.id_to_piece(rng.choices(range(32_000), k=12)))
        for _ in range(300)
    ]
    assert_token_counts_match(
        model,
        library,
        [*texts, *[text.replace("▁", "") for text in texts[:100]]],
        chunk_length,
    )


@pytest.mark.parametrize("unit", ["a", " ", "=", "-=", "the", "\N{GRINNING FACE}"])
def test_counts_match_for_long_repeated_patterns(model, library, unit):
    assert_token_counts_match(
        model, library, [unit * n for n in (*range(70), 30_001)], 16
    )


def test_counts_match_after_transition_cache_reset(monkeypatch, model, library):
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 10)
    for text in ("the first text", "and the second one"):
        assert_token_counts_match(model, library, [text] * 60, 8)


@pytest.mark.parametrize(
    "given_rows", [generate_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_count_tokens_returns_counts_for_every_row(spark, library, given_rows):
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in given_rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, given_rows), resolve_tokenizer_path(PIECE_BPE), limit=1
    )
    assert rows(counts_df) == sort_nulls_first((*row, row[2] > 1) for row in expected)
