"""Tests for physical plan properties that affect scalability: shuffles, predicate pushdown and skew handling."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adshelf.learning.day_effects import refit_rates, build_salted_products
from adshelf.operators import lists, lookups, models, sketches
from adshelf.operators.counts import count_ad_events
from adshelf.operators.logs import filter_by_dates, filter_rows_to_stage, union_logs
from adshelf.plans import daily
from adshelf.queries import changes as change_queries
from adshelf.queries import lists as list_queries
from adshelf.schemas import AD_EVENTS
from adshelf.session import build_session
from adshelf.sources.day_tables import ListStore
from adshelf.sources.inputs import InputTables
from adshelf.sources.scratch import materialize
from adshelf.streaming.base import read_stream
from adshelf.streaming.staging import ContinuousStaging
from tests.builders import (
    APRIL_28,
    APRIL_29,
    EXPECTED_TOP_2_LISTS,
    make_lists_df,
    session_settings,
    write_tables,
)
from tests.compare import rows


@pytest.fixture
def tables(spark, sample_dir):
    return InputTables(spark, sample_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_executed_plan


def test_recommendations_use_two_shuffles_with_partial_window_limit(tables, plan_of):
    plan = plan_of(
        models.build_recommendations(
            union_logs(tables.ads, tables.views), tables.active
        )
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
    assert "received_at" not in plan
    assert "Python" not in plan


def test_small_active_table_is_broadcast_before_aggregation_and_dates_are_parsed_once(
    tables, plan_of
):
    plan = plan_of(models.compute_daily_ctr(tables.ads, tables.active))
    assert plan.index("partial_count") < plan.index("BroadcastHashJoin")
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1


def test_large_active_table_uses_skew_join_after_aggregation(spark, plan_of):
    advertiser_expr = "CAST(if(id % 3 = 0, 0, id % 5000) AS STRING) AS advertiser_id"
    views = spark.range(0, 300_000, 1, 8).selectExpr(
        advertiser_expr, "md5(string(id)) AS product_id", "'28/4/2023' AS date"
    )
    active = spark.range(4000).selectExpr("string(id) AS advertiser_id")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with session_settings(spark, skew_join_conf):
        plan = plan_of(models.top_products(views, active, k=1))
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin(skew=true)") < plan.index("partial_count")


def test_date_filter_is_pushed_down_to_raw_log_scan(tables, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        plan_of(filter_by_dates(tables.ads, [APRIL_28])),
    )[1]
    assert "In(date, [28/04/2023,28/4/2023])" in pushed_filters
    assert "GreaterThanOrEqual(date,2023-04-28)" in pushed_filters


def test_daily_job_pushes_date_filter_down_to_both_scans(tables, plan_of):
    staging = Mock()
    daily.stage_day(tables.traced_logs, tables.active, APRIL_29, staging)
    plan = plan_of(staging.replace_day.call_args.args[0])
    assert (
        len(re.findall(r"PushedFilters: .*In\(date, \[28/04/2023,28/4/2023\]\)", plan))
        == 2
    )


@pytest.fixture
def hot_ads(spark):
    """Yield 30,000 events (a third from one advertiser) and active advertisers, with AQE and auto-broadcast disabled."""
    advertiser_expr = "CAST(if(id % 3 = 0, 0, id % 500) AS STRING) AS advertiser_id"
    event_exprs = [
        "string(id DIV 6) AS product_id",
        "if(id % 2 = 0, 'click', 'impression') AS type",
        "'28/4/2023' AS date",
    ]
    active = spark.range(500).selectExpr("string(id) AS advertiser_id")
    no_skew_handling_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, no_skew_handling_conf):
        yield spark.range(30_000).selectExpr(advertiser_expr, *event_exprs), active


def largest_share(df: DataFrame, partition_expr: str = "spark_partition_id()") -> float:
    sizes = [
        size
        for _, size in df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_staging_mitigates_advertiser_skew_in_batch_and_streaming(
    spark, tmp_path, hot_ads
):
    ads, active = hot_ads
    assert largest_share(filter_rows_to_stage(ads, active)) < 0.15
    ads.write.parquet(str(tmp_path / "ads"))
    stream_df = read_stream(spark, str(tmp_path / "ads"), AD_EVENTS)
    staged_df = ContinuousStaging(spark, str(tmp_path / "job"), active).run(stream_df)
    assert staged_df.count() == 30_000
    assert largest_share(staged_df, "input_file_name()") < 0.15


def test_ctr_quantiles_join_active_advertisers_on_salted_key(hot_ads, plan_of):
    [join_node] = re.findall(
        r"SortMergeJoin .*", plan_of(sketches.estimate_ctr_quantiles(*hot_ads))
    )
    assert "_salt" in join_node


def test_refit_rates_distributes_skewed_advertiser_across_partitions(hot_ads):
    counts = materialize(count_ad_events(hot_ads[0]).filter("advertiser_id = '0'"))
    products = materialize(build_salted_products(counts, cells_per_salt=50))
    assert (
        largest_share(refit_rates(products, products.withColumn("rate", lit(1.0))))
        < 0.2
    )


@pytest.mark.parametrize(
    "query",
    [
        list_queries.recommendation_lists,
        list_queries.recommendation_history,
        list_queries.model_overlap,
        list_queries.model_overlap_sorted,
    ],
)
def test_key_predicates_are_pushed_down_and_filter_results(
    spark, tmp_path, plan_of, query
):
    entries = [
        (day, advertiser, product, model)
        for (day, advertiser, model), products in EXPECTED_TOP_2_LISTS.items()
        for product in products
    ]
    data_dir = write_tables(
        tmp_path,
        published_lists=[(row_no, *entry) for row_no, entry in enumerate(entries)],
    )
    filtered_df = query(spark, data_dir, advertiser_id="A", day=APRIL_28)
    assert re.search(
        r"PushedFilters: .*EqualTo\(advertiser_id,A\).*\(date,2023-04-28\)",
        plan_of(filtered_df),
    )
    assert rows(filtered_df) == rows(
        query(spark, data_dir, day=APRIL_28).filter("advertiser_id = 'A'")
    )


def test_list_size_variation_filters_by_model(spark, awkward_dir):
    filtered_df, unfiltered_df = (
        change_queries.list_size_variation(spark, awkward_dir, modelo=model)
        for model in ("modelo_2", None)
    )
    assert rows(filtered_df) == rows(unfiltered_df.filter("modelo = 'modelo_2'"))


def test_lookup_prunes_date_partitions_and_pushes_down_advertiser_filter(
    spark, tmp_path, plan_of
):
    store = ListStore(spark, str(tmp_path / "store"))
    store.replace_all(make_lists_df(spark, EXPECTED_TOP_2_LISTS))
    plan = plan_of(lookups.lookup_list(store.read(), "A", APRIL_28, "modelo_1"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2023-04-28", plan)
    assert "EqualTo(advertiser_id,A)" in plan


@pytest.mark.parametrize(
    "operator", [lists.overlap, lists.model_agreement, lists.with_true_ranks]
)
def test_lists_are_scanned_once(tables, plan_of, operator):
    plan = plan_of(operator(tables.lists))
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


def test_cluster_config_overrides_recommended_default(spark):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        assert build_session().conf.get("spark.sql.files.openCostInBytes") == "8m"
