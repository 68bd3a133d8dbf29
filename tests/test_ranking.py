"""Tests for the ranking, row numbering and join helpers against brute-force results."""

import random
from datetime import date
from itertools import count, islice

import pytest
from pyspark.sql.functions import col, desc

from adshelf.operators.joins import flag_matches, latest_date_as_of, skew_safe_join
from adshelf.operators.ranking import (
    renumber_consecutively,
    find_first_free_positions,
    add_row_numbers,
    top_k,
)
from tests.builders import make_df, session_settings
from tests.compare import rows

RNG = random.Random(1)
VALUES = [
    (RNG.choice(["hot"] * 8 + ["", "b"]), value)
    for value in RNG.sample(range(-400_000, 400_000), 3000)
]
VALUES.append(("alone", 2**62))


def expected_row_numbers(values):
    groups = {group for group, _ in values}
    return sorted(
        (group, value, position)
        for group in groups
        for position, value in enumerate(
            sorted(value for key, value in values if key == group), 1
        )
    )


@pytest.fixture
def table(spark):
    return make_df(spark, "key string, value long", VALUES).repartition(5)


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("k", [1, 20, 1500])
def test_top_k_below_and_above_limit_pushdown_threshold(table, k):
    assert rows(top_k(table, ["key"], ["value"], k)) == [
        row for row in expected_row_numbers(VALUES) if row[2] <= k
    ]


def test_top_k_requires_positive_k(table):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(table, ["key"], ["value"], 0)


@pytest.mark.usefixtures("many_slices")
def test_add_row_numbers_per_group_across_partitions(table):
    assert rows(add_row_numbers(table, ["value"], by=["key"])) == expected_row_numbers(
        VALUES
    )


@pytest.mark.usefixtures("many_slices")
def test_add_row_numbers_globally_across_partitions(table):
    actual = rows(
        add_row_numbers(table, [desc("value")], total="n"), "position", "value", "n"
    )
    values_desc = sorted((value for _, value in VALUES), reverse=True)
    assert actual == [
        (position, value, len(VALUES)) for position, value in enumerate(values_desc, 1)
    ]


def test_renumber_consecutively_removes_gaps_across_blocks(table):
    assert rows(
        renumber_consecutively(table.withColumn("rank", col("value")), ["key"], "rank")
    ) == expected_row_numbers(VALUES)


def test_find_first_free_positions(spark):
    rng = random.Random(2)
    occupied = {
        "none": set(),
        "all": set(range(1, 200)),
        "odd": set(range(1, 99, 2)),
        "even": set(range(2, 99, 2)),
    }
    occupied |= {
        f"random{size}": set(rng.sample(range(1, 40), size)) for size in range(1, 39)
    }
    groups_df = make_df(spark, "key string", [(key,) for key in occupied])
    positions_df = make_df(
        spark,
        "key string, position long",
        [(key, pos) for key in occupied for pos in occupied[key]],
    )
    expected = [
        (key, pos)
        for key in occupied
        for pos in islice((n for n in count(1) if n not in occupied[key]), 5)
    ]
    assert rows(find_first_free_positions(groups_df, positions_df, 5)) == sorted(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(spark, how):
    left = make_df(
        spark,
        "key string, n int",
        [("a", 1), ("a", 1), ("A", 1), ("a ", 1), ("", 1), (None, 1), ("a", 2)],
    )
    right = make_df(
        spark,
        "key string, n int, x int",
        [("a", 1, 7), ("a", 1, 8), ("", 1, 9), (None, 1, 0)],
    )
    assert rows(skew_safe_join(left, right, ["key", "n"], how)) == rows(
        left.join(right, ["key", "n"], how)
    )


def test_flag_matches_returns_non_null_flags_without_duplicating_rows(spark):
    left = make_df(spark, "key string", [("a",), ("b",), (None,)])
    right = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert rows(flag_matches(left, right, ["key"], "found")) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


def test_latest_date_as_of(spark):
    days = {day: date(2023, 5, day) for day in range(1, 10)}
    versions_df = make_df(
        spark,
        "key string, date date",
        [("a", days[2]), ("a", days[2]), ("a", days[5]), ("b", days[1])],
    )
    lookups_df = make_df(
        spark,
        "key string, day date",
        [("a", days[day]) for day in (1, 2, 4, 9)] + [("c", days[9])],
    )
    actual = rows(
        latest_date_as_of(lookups_df, versions_df, ["key"], col("day"), "latest")
    )
    assert [latest for _, _, latest in actual] == [
        None,
        days[2],
        days[2],
        days[5],
        None,
    ]
