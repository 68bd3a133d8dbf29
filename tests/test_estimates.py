"""Tests comparing sketch estimates with exact results, and graph operators with brute-force references."""

import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from adshelf.operators import network, similarity, sketches
from adshelf.operators.similarity import find_similar_advertisers
from adshelf.queries import estimates
from adshelf.queries.shared_sql import LOG_CTES
from tests.builders import APRIL_28, make_df, make_logs
from tests.compare import connect, rows


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {LOG_CTES} {sql}").fetchall()


def make_catalogue_views(spark, catalogues):
    traffic = [
        (APRIL_28, advertiser, product, 0, 0, 1)
        for advertiser, products in catalogues.items()
        for product in products
    ]
    return make_logs(spark, traffic)[1]


def generate_views(spark, n_rows, product_expr):
    columns = [
        "'A' AS advertiser_id",
        f"CAST({product_expr} AS STRING) AS product_id",
        "'28/4/2023' AS date",
    ]
    return spark.range(0, n_rows, 1, 3).selectExpr(*columns)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_product_estimates_are_accurate_at_every_grouping_level(spark, folder):
    sql = """
        SELECT advertiser_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*), count(DISTINCT product_id)
        FROM served WHERE is_view GROUP BY CUBE (advertiser_id, week)"""
    exact_counts = {
        (advertiser, week): counts
        for advertiser, week, *counts in run_reference_sql(folder, sql)
    }
    actual = estimates.approx_distinct_products(spark, folder).collect()
    assert len(actual) == len(exact_counts)
    levels = {
        (True, True): "advertiser_week",
        (True, False): "advertiser",
        (False, True): "week",
    }
    for row in actual:
        n_views, n_products = exact_counts[row.advertiser_id, row.week_start]
        assert row.level == levels.get(
            (row.advertiser_id is not None, row.week_start is not None), "total"
        )
        assert row.views == n_views
        assert abs(row.n_products - n_products) <= max(2, 0.05 * n_products)


def test_distinct_product_estimates_are_accurate_at_high_cardinality(spark):
    sketches_df = sketches.build_daily_product_sketches(
        generate_views(spark, 300_000, "id % 200000")
    )
    assert [
        row.n_products
        for row in sketches.estimate_distinct_products(sketches_df).collect()
    ] == [pytest.approx(2e5, 0.03)] * 4


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {product for product, n in exact_counts.items() if n >= 0.0005 * total} <= {
        row.product_id for row in actual
    }
    for row in actual:
        assert row.total_views == total
        assert exact_counts[row.product_id] >= 0.0004 * total
        assert abs(row.views - exact_counts[row.product_id]) <= 0.0001 * total


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_counts = dict(
        run_reference_sql(
            folder,
            "SELECT product_id, count(*) FROM counted WHERE is_view GROUP BY ALL",
        )
    )
    assert_heavy_hitters(
        estimates.approx_heavy_products(spark, folder).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # One product has a third of the rows, one is exactly at the inclusion threshold, one is just below the
    # exclusion threshold, and all others occur once.
    product_expr = "CASE WHEN id % 2000 = 0 THEN -1 WHEN id % 2520 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    views_df = generate_views(spark, 600_000, product_expr)
    exact_counts = {
        row["product_id"]: row["count"]
        for row in views_df.groupBy("product_id").count().toArrow().to_pylist()
    }
    actual = sketches.find_heavy_hitters(views_df).collect()
    assert {row.product_id for row in actual} == {"-1", "-3"}
    assert_heavy_hitters(actual, exact_counts)


def test_ctr_quantiles_are_observed_values_within_rank_error(spark, folder):
    ctrs_by_day = dict(
        run_reference_sql(
            folder,
            "SELECT date, list(ctr ORDER BY ctr) FROM ad_counts WHERE impressions > 0 GROUP BY ALL",
        )
    )
    actual = rows(estimates.approx_ctr_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, percentile)
        for day in sorted(ctrs_by_day)
        for percentile in (50, 90, 95, 99)
    ]
    for day, percentile, n_rates, ctr in actual:
        assert n_rates == len(ctrs_by_day[day])
        ranks = [rank for rank, rate in enumerate(ctrs_by_day[day], 1) if rate == ctr]
        assert (
            min(abs(rank - n_rates * percentile / 100) for rank in ranks)
            <= 1 + 0.001 * n_rates
        )


def find_similar_pairs(catalogues, threshold):
    pairs = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            sorted(catalogues.items()), 2
        )
    ]
    return [pair for pair in pairs if pair[3] >= threshold]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_similar_advertisers_match_brute_force(spark, threshold):
    rng = random.Random(5)
    catalogues = {
        f"a{n}": {"hot", *rng.sample("abcdefghijkl", rng.randrange(9))}
        for n in range(90)
    }
    catalogues |= {f"own{n}": {"hot", f"own{n}"} for n in range(20)} | {
        f"twin{n}": {"x", "y"} for n in range(12)
    }
    pairs_df = find_similar_advertisers(
        make_catalogue_views(spark, catalogues), threshold, block_size=3
    )
    assert rows(pairs_df) == find_similar_pairs(catalogues, threshold)


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_similarity_search_has_high_recall_and_is_consistent_across_input_sizes(
    spark, threshold
):
    rng = random.Random(6)
    all_catalogues = [
        (f"a{n}", {f"p{p}" for p in rng.sample(range(40), rng.randint(1, 7))})
        for n in range(2500)
    ]
    subset, results = dict(all_catalogues[:100]), []
    for catalogues in (subset, dict(all_catalogues)):
        expected = find_similar_pairs(catalogues, threshold)
        actual = rows(
            find_similar_advertisers(
                make_catalogue_views(spark, catalogues), threshold, block_size=50
            )
        )
        assert (
            {pair for pair in expected if pair[3] == 1} <= set(actual) <= set(expected)
        )
        assert len(actual) == len(set(actual)) >= 0.999 * len(expected)
        results.append(
            [pair for pair in actual if pair[0] in subset and pair[1] in subset]
        )
    assert results[0] == results[1]


def test_hot_product_does_not_inflate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        similarity, "_verify", verify_spy := Mock(wraps=similarity._verify)
    )
    catalogues = {
        f"a{n}": {"hot", f"p{n}", f"p{n + 1}", f"q{n // 2}"} for n in range(600)
    }
    assert rows(
        find_similar_advertisers(make_catalogue_views(spark, catalogues))
    ) == find_similar_pairs(catalogues, 0.5)
    assert verify_spy.call_args.args[0].count() < 2 * len(catalogues)


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(300)] + [
        ("s", f"s{n}") for n in range(200)
    ]
    edges += [("p1", "p2"), ("p2", "p1"), ("loop", "loop")]
    members = {}
    for node, component in rows(
        network.connected_components(make_df(spark, "a string, b string", edges))
    ):
        members.setdefault(component, []).append(node)
    assert sorted((nodes[0][0], len(nodes)) for nodes in members.values()) == [
        ("c", 301),
        ("p", 2),
        ("s", 201),
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_centrality_matches_synchronous_pagerank(spark, iterations):
    catalogues = {"A": ["A", "x", "x", "x"], "B": ["x", "y", "y"], "C": ["z"]}
    edges = [
        (("advertiser", advertiser), ("product", product))
        for advertiser in catalogues
        for product in catalogues[advertiser]
    ]
    edges += [(target, source) for source, target in edges]
    sources = [source for source, _ in edges]
    scores = dict.fromkeys(sources, 1 / len(set(sources)))
    for _ in range(iterations):
        contributions = {
            node: sum(scores[a] / sources.count(a) for a, b in edges if b == node)
            for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    centrality_df = network.compute_product_centrality(
        make_catalogue_views(spark, catalogues), iterations=iterations
    )
    expected = {
        node_id: score
        for (node_type, node_id), score in scores.items()
        if node_type == "product"
    }
    assert dict(rows(centrality_df, "product_id", "score")) == pytest.approx(expected)
