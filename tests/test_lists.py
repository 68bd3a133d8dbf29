"""Tests for recommendation list lookups and day-over-day comparisons."""

from datetime import date

import pytest

from adshelf.operators import changes, lists, lookups
from adshelf.schemas import RECOMMENDATIONS
from tests.builders import (
    APRIL_27,
    APRIL_28,
    APRIL_29,
    EXPECTED_TOP_2_LISTS,
    collect_lists,
    make_df,
    make_lists_df,
)
from tests.compare import rows


@pytest.fixture
def published(spark):
    return make_lists_df(spark, EXPECTED_TOP_2_LISTS)


@pytest.mark.parametrize(
    ("advertiser", "products"), [("A", "p4,p1"), ("Z", None), ("' OR '1'='1", None)]
)
def test_lookup_returns_one_row_even_for_unknown_key(published, advertiser, products):
    result_df = lookups.lookup_list(published, advertiser, APRIL_28, "modelo_1")
    assert rows(result_df) == [(advertiser, APRIL_28, "modelo_1", products)]


@pytest.mark.parametrize(("advertiser", "products"), [("A", "p1"), ("B", None)])
def test_overlap_lookup(published, advertiser, products):
    assert rows(lookups.lookup_overlap(published, advertiser, APRIL_28)) == [
        (advertiser, APRIL_28, products)
    ]


@pytest.mark.parametrize(
    ("day", "results"),
    [
        (date(2023, 5, 4), {"2023-04-27": ["p1", "p2"], "2023-04-28": ["p4", "p1"]}),
        (date(2023, 5, 5), {"2023-04-28": ["p4", "p1"]}),
        (date(2023, 5, 6), {}),
    ],
)
def test_history_lookup_covers_eight_day_window(published, day, results):
    assert (
        lookups.lookup_history(published, "A", day, "modelo_1").first().results
        == results
    )


def test_overlap_matches_exclusive_overlap_for_two_models(published):
    expected = [
        (APRIL_27, "A", ["p1"]),
        (APRIL_27, "B", ["p4"]),
        (APRIL_28, "A", ["p1"]),
    ]
    assert (
        rows(lists.overlap(published))
        == rows(lists.exclusive_overlap(published))
        == expected
    )


def test_only_exclusive_overlap_drops_products_listed_by_third_model(spark):
    products_by_model = {
        "modelo_1": ["c", "b,x", "a"],
        "modelo_2": ["a", "b,x", "c"],
        "modelo_3": ["a"],
    }
    published = make_lists_df(
        spark,
        {
            (APRIL_28, "A", model): products
            for model, products in products_by_model.items()
        },
    )
    assert lists.overlap(published).first().products == ["c", "b,x", "a"]
    assert lists.exclusive_overlap(published).first().product_id_list == ["b,x", "c"]


def test_enumerate_advertisers(published):
    assert rows(lists.enumerate_advertisers(published)) == [("A", 1, 2), ("B", 2, 2)]


def test_ranks_follow_row_numbers_and_deduplication_keeps_first_occurrence(spark):
    numbered_products = [(10, "b"), (9, "a"), (11, "a"), (2**40, "d"), (70_000, "c")]
    export_df = make_df(
        spark,
        RECOMMENDATIONS,
        [(APRIL_28, "A", "m", *entry) for entry in numbered_products],
    )
    assert collect_lists(lists.with_true_ranks(export_df)) == {
        (APRIL_28, "A", "m"): ["a", "b", "c", "d"]
    }


@pytest.mark.parametrize(
    ("scope", "day", "expected"),
    [
        ("global", APRIL_28, [(1, "B", 2)]),
        ("advertiser", APRIL_28, [(1, "B", 2), (2, "A", 1)]),
        ("global", APRIL_27, [(1, "A", 2), (2, "B", 1)]),
    ],
)
def test_count_new_products(published, scope, day, expected):
    result_df = changes.count_new_products(published, scope, day, "modelo_1")
    assert rows(result_df, "position", "advertiser_id", "n_new") == expected


def test_size_variation_compares_lists_across_date_gaps(spark):
    published = make_lists_df(
        spark,
        {
            (APRIL_27, "B", "m"): "abc",
            (APRIL_29, "B", "m"): "a",
            (APRIL_27, "A", "m"): "a",
        },
    )
    assert rows(changes.rank_by_size_variation(published)) == [
        ("m", "A", [], 0, 2),
        ("m", "B", [(APRIL_27, 2)], 2, 1),
    ]
    assert rows(changes.find_list_gaps(published)) == [
        ("m", "B", APRIL_27, APRIL_29, 1)
    ]
    assert rows(changes.classify_rank_changes(published)) == []


def test_rank_movements_and_streaks(spark):
    published = make_lists_df(
        spark, {(APRIL_27, "A", "m"): "abcd", (APRIL_28, "A", "m"): "bace"}
    )
    movements = dict(
        rows(changes.classify_rank_changes(published), "product_id", "movement")
    )
    assert movements == {
        "a": "down",
        "b": "up",
        "c": "same",
        "d": "left",
        "e": "entered",
    }
    streaks = rows(
        changes.find_product_streaks(published), "product_id", "n_days", "best_rank"
    )
    assert streaks == [("a", 2, 1), ("b", 2, 1), ("c", 2, 3), ("d", 1, 4), ("e", 1, 4)]


@pytest.mark.parametrize(
    ("advertiser", "n_rows"),
    [("A", 7), ("A' OR '1'='1", 0), ("\\' OR true --", 0), ("{x}", 0)],
)
def test_bound_parameters_prevent_sql_injection(published, advertiser, n_rows):
    statement = "SELECT * FROM recommendations WHERE advertiser_id = :advertiser;"
    assert (
        lookups.query_lists(published, statement, {"advertiser": advertiser}).count()
        == n_rows
    )


def test_query_supports_ctes_and_does_not_leak_temp_views(spark, published):
    statement = """
        WITH firsts AS (SELECT * FROM recommendations WHERE rank = ?)
        SELECT DISTINCT product_id FROM firsts ORDER BY product_id DESC -- best first
    """
    result_rows = lookups.query_lists(published, statement, [1]).collect()
    assert [row.product_id for row in result_rows] == ["p7", "p5", "p4", "p1"]
    assert spark.sql("SHOW VIEWS").isEmpty()


def test_query_does_not_unpersist_cached_input(published):
    published.cache()
    lookups.query_lists(published, "SELECT * FROM recommendations")
    assert published.storageLevel.useMemory
    published.unpersist()
