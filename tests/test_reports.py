"""Tests for traffic reports and audits against hand-computed results."""

from datetime import timedelta

from adshelf.operators import audits, evaluation, traffic
from tests.builders import (
    APRIL_28,
    EXPECTED_TOP_2_LISTS,
    TRAFFIC,
    make_advertisers_df,
    make_df,
    make_lists_df,
    make_logs,
    make_stacked_logs,
)
from tests.compare import rows


def test_preview_sorts_nulls_last_and_gives_duplicates_distinct_positions(spark):
    df = make_df(
        spark, "id string", [(None,), ("b",), ("a",), ("B",), ("a",), (None,)]
    ).repartition(3)
    assert rows(audits.preview(df)) == [
        (1, "B"),
        (2, "a"),
        (3, "a"),
        (4, "b"),
        (5, None),
    ]


def test_activity_audit_and_near_miss_ids(spark):
    logs_df = make_stacked_logs(
        spark, [(APRIL_28, advertiser, "p", 1, 1, 1) for advertiser in ("A", "a ", "Z")]
    )
    active_df = make_advertisers_df(spark, "A", "A", "B", None)
    statuses = dict(
        rows(audits.audit_activity(logs_df, active_df), "advertiser_id", "status")
    )
    assert statuses == {"A": "active", "B": "silent", "Z": "unlisted", "a ": "unlisted"}
    assert rows(audits.find_near_miss_ids(logs_df, active_df)) == [
        ("a ", "A", 2, 1, APRIL_28, APRIL_28)
    ]


def test_missing_lists_are_reported_only_for_published_days(spark):
    published_df = make_lists_df(spark, {(APRIL_28, "A", "modelo_1"): ["p4"]})
    missing_df = audits.find_missing_lists(
        make_stacked_logs(spark, TRAFFIC),
        make_advertisers_df(spark, "A", "B"),
        published_df,
    )
    assert rows(missing_df) == [(APRIL_28, "B", "modelo_1", 6)]


def test_audit_lists_reports_only_violations(spark):
    published_df = make_lists_df(
        spark,
        EXPECTED_TOP_2_LISTS | {(APRIL_28, "Z", "modelo_1"): ["a", "b", "c", "a"]},
    )
    violations_df = audits.audit_lists(
        published_df, make_advertisers_df(spark, "A", "B"), k=2
    )
    assert rows(violations_df) == [
        (APRIL_28, "Z", "modelo_1", 4, 3, True, True, True, True)
    ]


def test_click_anomaly_requires_ctr_strictly_above_three_times_seven_day_baseline(
    spark,
):
    week_before = APRIL_28 - timedelta(days=7)
    event_counts = [
        (week_before, "jump", "p", 4, 20, 0),
        (APRIL_28, "jump", "p", 13, 20, 0),
    ]
    event_counts += [
        (week_before, "exactly", "p", 4, 20, 0),
        (APRIL_28, "exactly", "p", 12, 20, 0),
    ]
    event_counts += [
        (week_before - timedelta(days=1), "no base", "p", 1, 20, 0),
        (APRIL_28, "no base", "p", 13, 20, 0),
    ]
    assert rows(traffic.detect_click_anomalies(make_logs(spark, event_counts)[0])) == [
        (APRIL_28, "jump", 13, 20, 4, 20)
    ]


def test_lift_uses_list_published_before_event_date(spark):
    ads_df, _ = make_logs(spark, TRAFFIC)
    lift_df = evaluation.listed_product_lift(
        ads_df, make_lists_df(spark, EXPECTED_TOP_2_LISTS).filter("modelo = 'modelo_1'")
    )
    assert rows(lift_df) == [
        ("A", "modelo_1", 1, 2, 3, 4, 0.5 / 0.75),
        ("B", "modelo_1", 0, 0, 3, 3, None),
    ]


def test_grand_total_counts_shared_product_once(spark):
    total_df = traffic.rollup_traffic(
        make_stacked_logs(spark, TRAFFIC), make_advertisers_df(spark, "A", "B")
    ).filter("level = 'total'")
    assert rows(total_df) == [("total", None, None, 19, 10, 13, 7, 10 / 19)]
