"""Tests for both ranking models and their variants against hand-computed and brute-force results."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adshelf.operators import evaluation, models, traffic, variants
from tests.builders import (
    APRIL_27,
    APRIL_28,
    EXPECTED_TOP_2_LISTS,
    TRAFFIC,
    make_advertisers_df,
    collect_lists,
    make_logs,
    make_stacked_logs,
)
from tests.compare import rows


def test_both_models_match_hand_computed_lists(spark):
    active = make_advertisers_df(spark, "A", "B", "A", None)
    assert (
        collect_lists(
            models.build_recommendations(make_stacked_logs(spark, TRAFFIC), active, k=2)
        )
        == EXPECTED_TOP_2_LISTS
    )


def test_separate_model_runs_match_combined_output(spark):
    (ads, views), active = make_logs(spark, TRAFFIC), make_advertisers_df(
        spark, "A", "B"
    )
    combined_df = models.union_model_lists(
        models.top_ctr(ads, active, k=2), models.top_products(views, active, k=2)
    )
    assert collect_lists(combined_df) == EXPECTED_TOP_2_LISTS


def test_ctr_may_exceed_one_and_infinite_ctr_ranks_first(spark):
    traffic_rows = [
        (APRIL_28, "A", "a", 0, 1, 0),
        (APRIL_28, "A", "b", 3, 2, 0),
        (APRIL_28, "A", "c", 1, 0, 0),
    ]
    ads, _ = make_logs(spark, traffic_rows)
    assert rows(models.top_ctr(ads), "rank", "product_id", "ctr") == [
        (1, "c", None),
        (2, "b", 1.5),
        (3, "a", 0.0),
    ]


def test_least_viewed_products_have_at_least_one_view(spark):
    _, views = make_logs(spark, TRAFFIC)
    ranked_df = models.least_viewed_products(
        views, make_advertisers_df(spark, "A"), k=2
    )
    assert rows(ranked_df, "date", "rank", "product_id") == [
        (APRIL_27, 1, "p1"),
        (APRIL_28, 1, "p4"),
        (APRIL_28, 2, "p2"),
    ]


def test_ties_break_by_ascending_product_id_without_exceeding_k(spark):
    products = [f"p{i:02}" for i in range(25)]
    logs = make_stacked_logs(
        spark, [(APRIL_28, "A", product, 1, 2, 1) for product in reversed(products)]
    )
    assert (
        list(collect_lists(models.build_recommendations(logs)).values())
        == [products[:20]] * 2
    )


COUNTS = st.integers(0, 3)
PRODUCTS = st.text("aB ñ", max_size=1)
TRAFFIC_ROWS = st.tuples(
    st.sampled_from([APRIL_27, APRIL_28]),
    st.sampled_from("ABZ"),
    PRODUCTS,
    COUNTS,
    COUNTS,
    COUNTS,
)


@given(
    cells=st.lists(TRAFFIC_ROWS, max_size=40),
    k=st.integers(1, 4),
    partitions=st.integers(1, 5),
)
def test_lists_match_brute_force_regardless_of_partitioning(
    spark, cells, k, partitions
):
    clicks = Counter()
    impressions = Counter()
    views = Counter()
    for *key, n_clicks, n_impressions, n_views in cells:
        clicks[tuple(key)] += n_clicks
        impressions[tuple(key)] += n_impressions
        views[tuple(key)] += n_views
    rates = {
        key: clicks[key] / impressions[key] if impressions[key] else math.inf
        for key in clicks + impressions
    }
    expected = {}
    for model, scores in (("modelo_1", rates), ("modelo_2", +views)):
        for _, (day, advertiser, product) in sorted(
            (-score, key) for key, score in scores.items() if key[1] != "Z"
        ):
            expected.setdefault((day, advertiser, model), []).append(product)

    result_df = models.build_recommendations(
        make_stacked_logs(spark, cells).repartition(partitions),
        make_advertisers_df(spark, "A", "B"),
        k,
    )
    assert collect_lists(result_df) == {
        key: products[:k] for key, products in expected.items()
    }


def test_ctr_lower_bound_prefers_larger_samples(spark):
    traffic_rows = [
        (APRIL_28, "A", "lucky", 1, 0, 0),
        (APRIL_28, "A", "proven", 40, 100, 0),
        (APRIL_28, "A", "dull", 0, 9, 0),
    ]
    ranked_rows = rows(
        variants.confidence_top_ctr(make_logs(spark, traffic_rows)[0]),
        "rank",
        "product_id",
        "score",
    )
    assert ranked_rows == [
        (1, "proven", pytest.approx(0.3094, abs=1e-4)),
        (2, "lucky", pytest.approx(0.2065, abs=1e-4)),
        (3, "dull", 0.0),
    ]


def test_stable_list_retains_product_until_rank_exceeds_threshold(spark):
    days = [APRIL_27 + timedelta(days=offset) for offset in (0, 1, 5, 6)]
    rankings = ["abc", "bac", "cba", "b"]
    traffic_rows = [
        (day, "A", product, 0, 0, 3 - position)
        for day, ranking in zip(days, rankings, strict=True)
        for position, product in enumerate(ranking)
    ]
    stable_df = variants.build_stable_lists(
        make_logs(spark, traffic_rows)[1], k=1, keep_within=2
    )
    assert [row[2:] for row in rows(stable_df)] == [
        ("a", 1, False),
        ("a", 2, True),
        ("c", 1, False),
        ("b", 1, False),
    ]


def test_backtest_evaluates_against_next_day_traffic(spark):
    report_df = evaluation.backtest(
        make_stacked_logs(spark, TRAFFIC), make_advertisers_df(spark, "A", "B"), k=2
    )
    assert rows(report_df) == [
        (APRIL_27, "modelo_1", 2, 7, 1, 9, 5),
        (APRIL_27, "modelo_2", 2, 7, 1, 9, 3),
        (APRIL_28, "modelo_1", 2, 0, 0, 0, 0),
        (APRIL_28, "modelo_2", 2, 0, 0, 0, 0),
    ]


def test_count_cutoff_ties(spark):
    assert rows(
        evaluation.count_cutoff_ties(make_stacked_logs(spark, TRAFFIC), k=2)
    ) == [
        (APRIL_27, "A", "modelo_1", 3, 1, 0),
        (APRIL_28, "A", "modelo_1", 3, 2, 1),
        (APRIL_28, "A", "modelo_2", 4, 2, 1),
    ]


def test_view_concentration_80_percent_threshold_is_inclusive(spark):
    _, views = make_logs(
        spark,
        [(APRIL_28, "A", f"p{i}", 0, 0, n) for i, n in enumerate([6, 3, 3, 1, 1, 1])],
    )
    assert rows(traffic.compute_view_concentration(views)) == [
        ("A", 6, 15, 1.0, 3, 2.0)
    ]
