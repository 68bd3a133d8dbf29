"""Tests that sequence packing places every token exactly once, with no gaps and little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from adshelf.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    shortest_pack_first,
)
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    generate_edge_case_rows,
    add_conflicting_columns,
)


def reference_packed_lengths(lengths, max_length):
    packed_lengths = []
    for length in sorted(lengths, reverse=True):
        if packed_lengths and min(packed_lengths) + length <= max_length:
            packed_lengths[packed_lengths.index(min(packed_lengths))] += length
        else:
            packed_lengths.append(length)
    return sorted(packed_lengths)


def contiguous_packed_lengths(chunks):
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    ):
        assert offset == packed_lengths[sequence_id]
        packed_lengths[sequence_id] += length
    assert list(packed_lengths) == list(range(len(packed_lengths)))
    return sorted(packed_lengths.values())


@settings(max_examples=200)
@given(lengths=st.lists(st.integers(1, 24), max_size=150))
def test_histogram_packing_matches_per_chunk_reference(lengths):
    plan = shortest_pack_first(Counter(lengths), 24)
    packs = [
        [n for n, repeats in pattern for _ in range(repeats)]
        for pattern, count in plan
        for _ in range(count)
    ]
    assert sorted(sum(packs, [])) == sorted(lengths)
    assert sorted(map(sum, packs)) == reference_packed_lengths(lengths, 24)


def test_trillion_equal_length_chunks_produce_two_patterns():
    assert shortest_pack_first({100: 10**12 + 3}, 2048) == [
        (((100, 20),), 5 * 10**10),
        (((100, 3),), 1),
    ]


def test_packed_sequences_contain_all_token_ids(spark, bpe_path, library_ids):
    docs = generate_edge_case_rows()
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents_df(spark, docs), bpe_path, max_length=256),
        max_length=256,
    )
    chunks = packed_df.collect()
    packed_lengths = contiguous_packed_lengths(chunks)
    assert packed_lengths[-1] == 256
    assert sum(packed_lengths) > 0.98 * 256 * len(packed_lengths)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 256).collect()
    }
    actual = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *sequences[c.sequence_id][c.offset :][: c.length],
        )
        for c in chunks
    ]
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in docs]
    expected = [
        (doc_id, i, len(ids), *ids[i : i + 256])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 256)
    ]
    assert Counter(actual) == Counter(expected)


def test_duplicate_rows_with_skewed_lengths_get_distinct_slots(spark):
    rng = random.Random(1)
    lengths = [7] * 2000 + [rng.randint(1, 64) for _ in range(3000)]
    chunks_df = add_conflicting_columns(
        make_df(spark, "n long", [(length,) for length in lengths])
    )
    packed = pack_chunks(chunks_df.withColumn("length", chunks_df.n), 64).collect()
    assert contiguous_packed_lengths(packed) == reference_packed_lengths(lengths, 64)
    assert {(chunk.salt, chunk.piece) for chunk in packed} == {("extra", "extra")}


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    schema = "doc_id long, start long, length long, ids binary, sequence_id long, offset long"
    packed_df = make_df(
        spark, schema, [(n, 0, n, np.full(n, 5, "<u4").tobytes(), n, 0) for n in (3, 4)]
    )
    padded = rows(
        assemble_sequences(packed_df, max_length=8, pad_id=300), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in padded] == [
        [5] * 3 + [300] * 5,
        [5] * 4,
    ]


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(make_df(spark, "length long", [(3,), (length,)]), 8)


def test_token_id_overflow_raises(spark, bpe_path):
    with pytest.raises(PythonException, match="does not fit"):
        tokenize_and_chunk(
            make_documents_df(spark, [(1, "vocabulary")]), bpe_path, id_bytes=1
        ).collect()


def test_empty_input_produces_no_sequences(spark, bpe_path):
    assert (
        rows(
            assemble_sequences(
                pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), bpe_path))
            )
        )
        == []
    )
