"""Tests that batched splitting and encoding match the reference libraries' output for each full text."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adshelf.llm import encoding
from adshelf.llm.queries import resolve_tokenizer_path
from adshelf.llm.tasks import slice_text_batches
from adshelf.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_edge_case_rows

FRAGMENTS = [
    *" \n\t\xa0\x85 \x1f'<!é日7a",
    " ",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\N{GRINNING FACE}",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=1
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300)
@example(texts=EDGE_CASE_TEXTS[1:])
@given(texts=TEXTS)
def test_cached_word_encoding_matches_reference_tokenizer(bpe_path, library_ids, texts):
    encoder = encoding.load_encoder(Path(bpe_path).read_bytes())
    assert isinstance(encoder, encoding.WordEncoder)
    assert encode_texts(encoder, texts) == [[*library_ids(text), 1] for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch, bpe_path, library_ids):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 2000)
    encoder = encoding.WordEncoder(Path(bpe_path).read_bytes())
    for _, text in generate_edge_case_rows():
        assert encode_texts(encoder, [text or ""]) == [[*library_ids(text), 1]]


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert encode_texts(
        encoding.load_encoder(Path(path).read_bytes()), EDGE_CASE_TEXTS[1:]
    ) == [[*encoded.ids, 1] for encoded in expected]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@settings(max_examples=100)
@given(texts=TEXTS)
def test_splits_words_on_ascii_whitespace_only(text_type, texts):
    words = split_words(pa.array(texts, text_type))
    actual = words.vocabulary.take(words.indices).to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == [
        text.encode().split() for text in texts
    ]


def test_slices_respect_size_limits_without_splitting_texts():
    texts = ["abc"] * 10 + ["x" * 100] + [""] * 20
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], 9, max_rows=8
        )
    ]
    assert sum(slices, []) == texts
    assert all(0 < len(batch) <= 8 and len("".join(batch[:-1])) < 9 for batch in slices)
