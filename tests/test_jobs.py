"""Tests for batch job idempotency, failure recovery and data repair."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, udf, when

from adshelf.operators.logs import union_logs
from adshelf.plans import daily, late_rows, publishing
from adshelf.plans.running_counts import RunningCounts
from adshelf.queries import jobs
from adshelf.schemas import AD_EVENTS, PRODUCT_VIEWS
from adshelf.sources.day_tables import BatchLedger, ListStore
from adshelf.sources.formats import CSV, PARQUET
from adshelf.sources.staged_logs import NotStagedError, StagedLogs
from adshelf.sources.workspace import Workspace
from tests.builders import (
    APRIL_27,
    APRIL_28,
    APRIL_29,
    EXPECTED_TOP_2_LISTS,
    TRAFFIC,
    make_advertisers_df,
    collect_lists,
    list_data_files,
    make_event_rows,
    make_df,
    make_lists_df,
    filter_lists_by_day,
    make_stacked_logs,
)
from tests.compare import rows

UNDATED_ROWS = [("ads_views", "Z", "31/02/2023"), ("product_views", "A", None)]


@pytest.fixture
def logs(spark):
    ads, views = make_event_rows(TRAFFIC)
    ads.append(("Z", "p1", "click", "31/02/2023", datetime(2023, 4, 28)))
    views.append(("A", "p1", None, datetime(2023, 4, 28)))
    return union_logs(
        make_df(spark, AD_EVENTS, ads), make_df(spark, PRODUCT_VIEWS, views)
    )


@pytest.fixture
def failing_logs(logs):
    """Return logs that raise an error partway through being read."""
    product_id = when(col("product_id") == "p3", raise_error("input lost")).otherwise(
        col("product_id")
    )
    return logs.repartition(2).withColumn("product_id", product_id)


@pytest.fixture
def active(spark):
    return make_advertisers_df(spark, "A", "B", "B", None)


@pytest.fixture
def staging(spark, tmp_path):
    return StagedLogs(spark, str(tmp_path / "staged"))


@pytest.fixture
def store(spark, tmp_path):
    return ListStore(spark, str(tmp_path / "store"))


def test_daily_runs_build_full_history_and_rerun_overwrites_only_its_partition(
    spark, logs, active, staging, store
):
    for run_date in (APRIL_28, APRIL_29, APRIL_29):
        daily.run_daily(logs, active, run_date, staging, store, k=2)
    assert collect_lists(store.read()) == EXPECTED_TOP_2_LISTS

    assert (
        rows(
            daily.run_daily(
                make_stacked_logs(spark, []), active, APRIL_29, staging, store, k=2
            )
        )
        == []
    )
    assert collect_lists(store.read()) == filter_lists_by_day(
        EXPECTED_TOP_2_LISTS, APRIL_27
    )
    assert set(rows(staging.read(), "date")) == {(APRIL_27,)}


def test_stage_day_writes_csv_with_header_and_quarantines_undated_rows(
    tmp_path, logs, active, staging
):
    daily.stage_day(logs, active, APRIL_28, staging)
    [file] = list_data_files(
        tmp_path
        / "staged"
        / "day=2023-04-27"
        / "status=kept"
        / "log_name=product_views"
    )
    header, *records = file.read_text().splitlines()
    assert header == "advertiser_id,product_id,type,date"
    assert sorted(records) == ["A,p1,,2023-04-27"] * 3 + ["B,p4,,2023-04-27"]
    assert (
        rows(staging.rejects.read(), "log_name", "advertiser_id", "date")
        == UNDATED_ROWS
    )


def test_scoring_resumes_without_rereading_logs(
    logs, failing_logs, active, staging, store
):
    daily.stage_day(logs, active, APRIL_29, staging)
    resumed_df = daily.run_daily(
        failing_logs, active, APRIL_29, staging, store, k=2, resume=True
    )
    assert collect_lists(resumed_df) == filter_lists_by_day(
        EXPECTED_TOP_2_LISTS, APRIL_28
    )


def test_partially_staged_day_is_restaged_before_scoring(
    tmp_path, monkeypatch, logs, active, staging, store
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "adshelf.sources.staged_logs.write_text", Mock(side_effect=InterruptedError)
        )
        daily.stage_day(logs.filter("product_id = 'p3'"), active, APRIL_29, staging)
    assert list_data_files(tmp_path / "staged")
    with pytest.raises(NotStagedError):
        daily.score_day(APRIL_29, staging, store)
    resumed_df = daily.run_daily(
        logs, active, APRIL_29, staging, store, k=2, resume=True
    )
    assert collect_lists(resumed_df) == filter_lists_by_day(
        EXPECTED_TOP_2_LISTS, APRIL_28
    )


def test_input_failure_preserves_previously_staged_day(
    logs, failing_logs, active, staging, store
):
    daily.stage_day(logs, active, APRIL_29, staging)
    with pytest.raises(PySparkException, match="input lost"):
        daily.stage_day(failing_logs, active, APRIL_29, staging)
    assert collect_lists(
        daily.score_day(APRIL_29, staging, store, k=2)
    ) == filter_lists_by_day(EXPECTED_TOP_2_LISTS, APRIL_28)


@pytest.mark.parametrize("fmt", [PARQUET, CSV])
def test_any_day_of_staged_history_can_be_scored(
    spark, tmp_path, logs, active, store, fmt
):
    staging = StagedLogs(spark, str(tmp_path / "staged"), fmt)
    first_run = rows(daily.stage_history(logs, active, staging))
    assert first_run[0] == (
        "ads_views",
        APRIL_27,
        "ads_views_filtered_2023-04-28.csv",
        13,
        2,
    )
    assert rows(daily.stage_history(logs, active, staging)) == first_run
    assert (
        rows(staging.read_set_aside(), "log_name", "advertiser_id", "date")
        == UNDATED_ROWS
    )
    assert collect_lists(
        daily.score_day(APRIL_28, staging, store, k=2)
    ) == filter_lists_by_day(EXPECTED_TOP_2_LISTS, APRIL_27)


def test_backfill_overwrites_all_existing_data(spark, tmp_path, logs, active):
    workspace = Workspace(spark, str(tmp_path))
    workspace.store().replace_all(
        make_lists_df(spark, {(date(2020, 1, 1), "A", "modelo_1"): ["old"]})
    )
    overlap_path = workspace.path("overlap")
    quarantine_path = workspace.path("set_aside")
    assert (
        collect_lists(publishing.backfill(logs, active, workspace, k=2))
        == EXPECTED_TOP_2_LISTS
    )
    assert collect_lists(spark.read.parquet(overlap_path)) == EXPECTED_TOP_2_LISTS
    assert ("A", "p4", "Ap4") in rows(
        spark.read.parquet(overlap_path),
        "advertiser_id",
        "product_id",
        "advertiser_product",
    )
    assert (
        rows(spark.read.parquet(quarantine_path), "log_name", "advertiser_id", "date")
        == UNDATED_ROWS
    )


def test_backfill_reads_logs_once_and_preserves_duplicate_undated_rows(
    spark, tmp_path, logs, active
):
    rows_read = spark.sparkContext.accumulator(0)
    workspace = Workspace(spark, str(tmp_path))
    instrumented_logs = logs.union(logs).filter(
        udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()()
    )
    publishing.backfill(instrumented_logs, active, workspace)
    assert rows_read.value == 2 * logs.count()
    assert (
        rows(spark.read.parquet(workspace.path("set_aside")), "reason")
        == [("bad_date",)] * 2 + [("null_date",)] * 2
    )


def test_sync_removes_inactive_advertisers_adds_new_and_preserves_existing(
    spark, tmp_path, logs, active, store
):
    unchanged = {(APRIL_28, "A", "modelo_1"): ["x"]}
    removed = {(date(2023, 1, 1), "GONE", "modelo_1"): ["y", "z"]}
    added = {
        key: products for key, products in EXPECTED_TOP_2_LISTS.items() if key[1] == "B"
    }
    store.replace_all(make_lists_df(spark, unchanged | removed))
    changes = publishing.sync_advertisers(logs, active, store, k=2)
    assert [
        collect_lists(changes.filter(changes.action == action))
        for action in ("removed", "added")
    ] == [removed, added]
    files = list_data_files(tmp_path / "store")
    assert rows(publishing.sync_advertisers(logs, active, store, k=2)) == []
    assert (collect_lists(store.read()), list_data_files(tmp_path / "store")) == (
        unchanged | added,
        files,
    )


def test_republish_day_drops_stale_lists(spark, logs, active, store):
    unchanged = {(APRIL_27, "GONE", "modelo_1"): ["x"]}
    store.replace_all(
        make_lists_df(spark, unchanged | {(APRIL_28, "GONE", "modelo_3"): ["x"]})
    )
    for _ in range(2):
        publishing.republish_day(logs, active, APRIL_28, store, k=2)
        assert collect_lists(store.read()) == unchanged | filter_lists_by_day(
            EXPECTED_TOP_2_LISTS, APRIL_28
        )


def test_failed_run_preserves_published_lists(spark, failing_logs, active, store):
    stored = {(APRIL_28, "A", "modelo_1"): ["x"]}
    store.replace_all(make_lists_df(spark, stored))
    with pytest.raises(PySparkException, match="input lost"):
        publishing.republish_day(failing_logs, active, APRIL_28, store)
    with pytest.raises(PySparkException, match="input lost"):
        publishing.publish_missing_days(failing_logs, active, APRIL_27, APRIL_29, store)
    assert collect_lists(store.read()) == stored


def test_catch_up_adds_only_missing_lists_and_is_idempotent(
    spark, tmp_path, logs, active, store
):
    stored = {(APRIL_28, "A", "modelo_1"): ["kept"]}
    store.replace_all(make_lists_df(spark, stored))
    stored_files = list_data_files(tmp_path / "store")
    missing = {
        key: products
        for key, products in EXPECTED_TOP_2_LISTS.items()
        if (key[0], key[2]) != (APRIL_28, "modelo_1")
    }

    assert (
        collect_lists(
            publishing.publish_missing_days(
                logs, active, APRIL_27, APRIL_29, store, k=2
            )
        )
        == missing
    )
    all_files = list_data_files(tmp_path / "store")
    assert stored_files < all_files
    assert (
        rows(
            publishing.publish_missing_days(
                logs, active, APRIL_27, APRIL_29, store, k=2
            )
        )
        == []
    )
    assert collect_lists(store.read()) == stored | missing
    assert list_data_files(tmp_path / "store") == all_files


def test_late_row_refresh_rewrites_only_affected_partition_and_is_idempotent(
    spark, tmp_path, logs, active, store
):
    on_time_logs = make_stacked_logs(
        spark, [(APRIL_27, "B", "p4", 0, 0, 1)], datetime(2023, 4, 28, 5, 59, 59)
    )
    late_logs = make_stacked_logs(
        spark, [(APRIL_28, "A", "p3", 0, 0, 2)], datetime(2023, 4, 29, 6)
    )
    logs = logs.unionByName(on_time_logs).unionByName(late_logs)
    assert late_rows.find_days_with_late_rows(logs) == [APRIL_28]
    assert (
        late_rows.find_days_with_late_rows(logs, received_from=date(2023, 4, 30)) == []
    )
    counts = late_rows.count_by_arrival(logs, active)
    late_rows.publish_on_time_lists(counts, store, k=2)
    assert collect_lists(store.read()) == EXPECTED_TOP_2_LISTS
    unaffected_files = list_data_files(tmp_path / "store" / f"date={APRIL_27}")

    changes = late_rows.refresh_late_days(counts, store, k=2)
    assert rows(changes, "product_id", "old_rank", "new_rank") == [
        ("p1", 1, 2),
        ("p2", 2, None),
        ("p3", None, 1),
    ]
    assert rows(late_rows.refresh_late_days(counts, store, k=2)) == []
    assert collect_lists(store.read()) == EXPECTED_TOP_2_LISTS | {
        (APRIL_28, "A", "modelo_2"): ["p3", "p1"]
    }
    assert list_data_files(tmp_path / "store" / f"date={APRIL_27}") == unaffected_files


def test_batch_is_merged_exactly_once_after_interruption(spark, tmp_path, monkeypatch):
    counts = RunningCounts(spark, str(tmp_path))
    counts.merge(
        make_stacked_logs(
            spark, [(APRIL_27, "A", "old", 1, 0, 0), (APRIL_28, "A", "both", 1, 2, 3)]
        ),
        batch_id=0,
    )
    unaffected_files = list_data_files(tmp_path / "counts" / f"date={APRIL_27}")
    batch_df = make_stacked_logs(
        spark, [(APRIL_28, "A", "both", 1, 1, 1), (APRIL_28, "A", "new", 0, 0, 1)]
    )

    original_record = BatchLedger.record

    def record_then_interrupt(*args):
        original_record(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLedger, "record", record_then_interrupt)
        counts.merge(batch_df, batch_id=1)
    for _ in range(2):
        counts.merge(batch_df, batch_id=1)
        assert rows(counts.read_with_status(since_batch=1)) == [
            (APRIL_27, "A", "old", 1, 0, 0, "unchanged"),
            (APRIL_28, "A", "both", 2, 3, 4, "updated"),
            (APRIL_28, "A", "new", 0, 0, 1, "inserted"),
        ]
    assert list_data_files(tmp_path / "counts" / f"date={APRIL_27}") == unaffected_files


def test_incremental_merge_does_not_read_earlier_batches(spark, tmp_path):
    counts = RunningCounts(spark, str(tmp_path))
    counts.merge(
        make_stacked_logs(
            spark, [(APRIL_28, "A", "p", 1, 2, 3), (APRIL_28, "A", "q", 1, 0, 0)]
        ),
        batch_id=0,
    )
    for file in list_data_files(tmp_path / "ledger"):
        # Corrupt the ledger file so the merge fails if it reads it.
        file.write_text("not Parquet")
    counts.merge(make_stacked_logs(spark, [(APRIL_28, "A", "p", 1, 1, 1)]), batch_id=1)
    expected = [
        (APRIL_28, "A", "p", 2, 3, 4, "updated"),
        (APRIL_28, "A", "q", 1, 0, 0, "unchanged"),
    ]
    assert rows(counts.read_with_status(since_batch=1)) == expected


def test_corrected_batch_replaces_its_previous_counts(spark, tmp_path):
    counts = RunningCounts(spark, str(tmp_path))
    counts.merge(
        make_stacked_logs(
            spark,
            [(APRIL_27, "A", "wrong day", 1, 0, 0), (APRIL_28, "A", "p", 1, 0, 0)],
        ),
        batch_id=0,
    )
    counts.merge(make_stacked_logs(spark, [(APRIL_28, "A", "p", 2, 0, 0)]), batch_id=0)
    assert rows(counts.read()) == [(APRIL_28, "A", "p", 2, 0, 0)]


@pytest.mark.parametrize("query", [jobs.catch_up_missing_days, jobs.late_rows_refresh])
def test_repair_query_is_idempotent(spark, tmp_path, awkward_dir, query):
    assert not query(spark, awkward_dir, output=str(tmp_path)).isEmpty()
    files = list_data_files(tmp_path)
    assert query(spark, awkward_dir, output=str(tmp_path)).isEmpty()
    assert list_data_files(tmp_path) == files
