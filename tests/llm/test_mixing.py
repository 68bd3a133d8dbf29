"""Tests for source mixing: per-source targets, pivotal rounding and the reduction tree."""

import random
from collections import Counter

import numpy as np
import pytest

from adshelf.llm import mixing
from adshelf.llm.mixing import mix_sources, apply_mix, pivotal_round
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)


def test_pivotal_round_preserves_total_and_inclusion_probabilities():
    sizes = np.array([50, 3, 20, 7, 1, 11])
    probabilities = np.array([0.3, 0.9, 0.5, 0.0, 0.25, 0.6])
    draws = np.random.default_rng(0).random((8000, len(sizes)))
    outcomes = (
        np.array([pivotal_round(sizes * probabilities, sizes, row) for row in draws])
        / sizes
    )
    assert outcomes @ sizes == pytest.approx(sizes @ probabilities)
    assert (np.abs(outcomes - outcomes.round()) > 1e-9).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.02)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Weights derived from code points: B 3, a 1, b 2, é 3, null 1. With a budget of 1,500 words, B and then b hit
    # their caps of 20 and 340, é has no words, and a and null split the remaining 1,140 evenly.
    sizes = {"B": 10, "a": 420, "b": 170, "é": 0, None: 400}
    docs_df = make_documents_df(
        spark, [(size, "w " * size, None, source) for source, size in sizes.items()]
    )
    targets = dict(rows(mix_sources(docs_df), "source", "target"))
    assert targets == pytest.approx({"B": 20, "a": 570, "b": 340, "é": 0, None: 570})


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = [
        (
            n,
            "w\n" * rng.randint(0, 40),
            None,
            rng.choice(["hot", "hot", "x", "y", None]),
        )
        for n in range(600)
    ]
    mix = rows(mix_sources(make_documents_df(spark, docs), fan_in=8).drop("row_key"))
    assert (
        rows(
            mix_sources(
                make_documents_df(spark, docs[::-1], partitions=7), fan_in=8
            ).drop("row_key")
        )
        == mix
    )
    assert [row[:2] for row in mix] == [
        (n, len(text.split())) for n, text, _, _ in docs
    ]
    words_by_source, targets = Counter(), {}
    for _, size, source_size, target, taken, copies, source in mix:
        assert taken == size * copies <= 2 * size
        assert size == 0 or abs(copies - target / source_size) < 1
        words_by_source[source] += taken
        targets[source] = target
    assert words_by_source == pytest.approx(targets, abs=20)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row[1] for row in mix))


def test_heavily_duplicated_row_is_distributed_across_leaf_nodes(spark, monkeypatch):
    node_sizes = []
    original_round_nodes = mixing._round_nodes

    def round_nodes_spy(pending_df, *args, **kwargs):
        node_sizes.extend(
            size
            for (size,) in rows(pending_df.groupBy("origin", "node").count(), "count")
        )
        return original_round_nodes(pending_df, *args, **kwargs)

    monkeypatch.setattr(mixing, "_round_nodes", round_nodes_spy)
    docs = [(None, "two words")] * 3000 + [(n, "some text") for n in range(200)]
    taken = [
        n_words
        for (n_words,) in rows(
            mix_sources(make_documents_df(spark, docs), fan_in=64), "taken"
        )
    ]
    assert (len(taken), sum(taken), set(taken)) == (3200, 9600, {2, 4})
    assert max(node_sizes) < 2 * 64


def test_mix_sources_accepts_weights_table(spark):
    docs_df = make_documents_df(
        spark, [(n, "one two", None, ["a", "b", None][n % 3]) for n in range(30)]
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), (None, 2.0), ("absent", 5.0)],
    )
    totals_df = (
        mix_sources(docs_df, weights_df, budget=0.5).groupBy("source").sum("taken")
    )
    assert dict(rows(totals_df)) == {"a": 10, "b": 0, None: 20}


def test_apply_mix_replicates_edge_case_rows(spark):
    docs_df = make_documents_df(spark, generate_edge_case_rows())
    mixed_df = apply_mix(docs_df, mix_sources(docs_df, budget=5))
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df, "doc_id", "text") == sort_nulls_first(
        [row for row in generate_edge_case_rows() if (row[1] or "").strip()] * 2
    )


@pytest.mark.parametrize(
    "given", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"]
)
def test_nothing_is_sampled_from_empty_or_blank_input(spark, given):
    actual = rows(
        mix_sources(make_documents_df(spark, given)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert actual == [(doc_id, 0, 0, 0, 0) for doc_id, _ in given]
