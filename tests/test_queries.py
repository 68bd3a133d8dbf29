"""Tests for every query on realistic, edge-case and empty tables, checked against reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from adshelf.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()


def check(spark: SparkSession, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, folder)
    else:
        result_df.toArrow().validate(full=True)


@pytest.fixture(scope="module")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, because a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check,
                spark,
                case["name"],
                request.getfixturevalue(f"{case['tables']}_dir"),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()
