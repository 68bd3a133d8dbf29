"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from adshelf.llm.count_tree import CountTree
from adshelf.llm.jaccard import JaccardJoin
from adshelf.llm.shingle_blocks import build_blocked_sets
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

THRESHOLD = Fraction(4, 5)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def find_similar_pairs(sets, threshold=THRESHOLD):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= threshold
    ]


def components(sets):
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in find_similar_pairs(sets):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
            if low < high
            else labels
        )
    return sorted(
        (doc_id, len(sets[doc_id]), label) for doc_id, label in labels.items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base = generate_text(rng, 110)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 9000)
    words = [f"w{n}" for n in range(200)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Short TEXT",
        "short\ntext",
        "short text text",
        "É",
        "é",
    ]
    corpus += [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 2, 3, 5]))
        for _ in range(80)
    ]
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.choice([1, 4, 7, 8, 60]))}"
        for _ in range(40)
    ]
    corpus += [" ".join(words[start : start + 49]) for start in range(0, 100, 5)]
    corpus += [" ".join(words[150 : 150 + length]) for length in (8, 9, 11, 35, 44)]
    corpus += [
        long_text,
        apply_random_edits(rng, long_text, 150),
        f"{long_text} {generate_text(rng, 3000)}",
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(corpus)), corpus))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), THRESHOLD, Fraction(1)])
def test_count_tree_pairs_match_brute_force(threshold):
    rng = random.Random(1)
    tokens = [rng.getrandbits(64) for _ in range(400)]
    sizes = [rng.choice([1, 3, 10, 40, 300]) for _ in range(250)]
    sets = {
        n: frozenset(rng.sample(tokens[: size + size // 6 + 1], size))
        for n, size in enumerate(sizes)
    }
    tree = CountTree(
        [np.array(sorted(token_set), np.uint64) for token_set in sets.values()],
        threshold,
    )
    all_indices = np.arange(250)
    actual = [
        (a, b)
        for b, neighbors, _ in tree.links(all_indices, all_indices, all_indices)
        for a in neighbors
    ]
    assert sorted(actual) == [pair[:2] for pair in find_similar_pairs(sets, threshold)]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"shard_bytes": 30_000, "tile_shingles": 1000}],
    ids=["roomy", "tight"],
)
def test_components_match_brute_force(spark, texts, bounds):
    actual = (
        JaccardJoin(make_documents_df(spark, texts.items()), **bounds)
        .components()
        .drop("row_key")
    )
    assert rows(actual) == components(
        {doc_id: shingles(text) for doc_id, text in texts.items()}
    )


def test_pairs_and_representatives_cover_all_matches(spark, texts):
    join = JaccardJoin(make_documents_df(spark, texts.items()), tile_shingles=4000)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    min_id_by_set = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    assert rows(join.pairs()) == find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}
    )
    duplicates = [
        (doc_id, min_id_by_set[shingle_set])
        for doc_id, shingle_set in sets.items()
        if shingle_set and min_id_by_set[shingle_set] != doc_id
    ]
    assert rows(join.representatives()) == sorted(duplicates)


def test_multi_stage_and_single_stage_shuffles_produce_same_blocks(spark, texts):
    docs = make_documents_df(spark, texts.items())
    shard_bytes = (
        sum(len((text or "").encode()) + 100 for text in texts.values()) // 8 + 1
    )
    single_stage, multi_stage = (
        build_blocked_sets(docs, 5, THRESHOLD, shard_bytes, max_fan_out)
        for max_fan_out in (8, 2)
    )
    assert rows(multi_stage, "row_key.doc_id", "blocks") == rows(
        single_stage, "row_key.doc_id", "blocks"
    )


def test_boilerplate_creates_no_blocks_and_near_duplicates_create_few(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60)
    base = generate_text(rng, 400)
    input_rows = [(n, f"{generate_text(rng, 40)} {boilerplate}") for n in range(500)]
    input_rows += [(-n, apply_random_edits(rng, base, 2)) for n in range(1, 500)]
    actual = (
        build_blocked_sets(make_documents_df(spark, input_rows), 5, THRESHOLD, 300_000)
        .select("row_key.doc_id", "blocks")
        .collect()
    )
    assert all(blocks is None for doc_id, blocks in actual if doc_id >= 0)
    assert np.mean([len(blocks) for doc_id, blocks in actual if doc_id < 0]) < 4


def test_avoids_all_pairs_comparison_when_variants_match_only_original(
    spark, monkeypatch
):
    rng, tiled_row_counts = random.Random(4), []
    base = generate_text(rng, 204)
    input_rows = [(n, apply_random_edits(rng, base, 4)) for n in range(1200)] + [
        (1200, base)
    ]
    find_links = JaccardJoin._links

    def count_and_find_links(join, tiled, spanning):
        tiled_row_counts.append(tiled.count())
        return find_links(join, tiled, spanning)

    monkeypatch.setattr(JaccardJoin, "_links", count_and_find_links)
    join = JaccardJoin(make_documents_df(spark, input_rows), tile_shingles=10_000)
    assert set(rows(join.components(), "component_id")) == {(0,)}
    join.pairs()
    first_pass_count, main_component_count, remaining_count, all_pairs_count = (
        tiled_row_counts
    )
    assert remaining_count == 0
    assert first_pass_count + main_component_count < 0.6 * all_pairs_count


def test_near_dedup_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    input_rows = [
        (4, text_a),
        (4, text_a),
        (7, apply_random_edits(rng, text_a, 1)),
        (7, text_b),
        (9, text_b),
        (None, text_a),
        (1, None),
        (2, None),
    ]
    docs = make_documents_df(spark, input_rows)
    deduped = JaccardJoin(docs).drop_near_copies()
    assert deduped.columns == docs.columns
    assert rows(deduped, "doc_id", "text") == [
        (None, text_a),
        (1, None),
        (2, None),
        (4, text_a),
    ]


def test_duplicate_rows_exceeding_shard_size_are_collapsed_and_restored(spark):
    rng = random.Random(5)
    hot_text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    input_rows = (
        [(8, hot_text)] * 1500
        + [(None, hot_text)] * 700
        + [(3, f"{hot_text} tail"), (9, other_text), (9, other_text), (1, None)]
    )
    docs = make_documents_df(spark, input_rows)
    assert rows(build_blocked_sets(docs, 5, THRESHOLD, 50_000), "n_rows") == [
        (1,),
        (1,),
        (2,),
        (700,),
        (1500,),
    ]
    actual = JaccardJoin(docs, shard_bytes=50_000).components().drop("row_key")
    assert (
        rows(actual)
        == [(None, 96, None)] * 700
        + [(1, 0, 1), (3, 97, 3)]
        + [(8, 96, 3)] * 1500
        + [(9, 96, 9)] * 2
    )


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]], ids=["empty", "wordless"])
def test_documents_without_words_have_no_matches(spark, given):
    actual = JaccardJoin(make_documents_df(spark, given)).components().drop("row_key")
    assert rows(actual) == [(doc_id, 0, doc_id) for doc_id, _ in given]
