"""Tests that streaming jobs match batch results regardless of row order, micro-batch boundaries and restarts."""

import os
import random
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adshelf.queries import streams
from adshelf.queries.catalog import all_queries, get_reference_sql
from adshelf.schemas import AD_EVENTS, API_REQUESTS, PRODUCT_VIEWS
from adshelf.sources.cell_tables import CellTable, RunningTotals
from adshelf.streaming.base import read_stream
from adshelf.streaming.monitoring import FeedSessions, FirstSeenProducts, RequestHitRate
from adshelf.streaming.staging import ContinuousStaging
from adshelf.streaming.traffic import (
    ClickedAndViewed,
    LiveCtr,
    LiveRecommendations,
    SlidingViews,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    APRIL_27,
    APRIL_28,
    SCHEMAS,
    make_advertisers_df,
    make_arrow_table,
    collect_lists,
    list_data_files,
    make_df,
    make_lists_df,
    make_logs,
    make_stacked_logs,
)
from tests.compare import assert_matches_sql, rows

STREAMING_QUERIES = [
    query for query in all_queries().values() if query.__module__ == streams.__name__
]
STREAMED_TABLES = ["ads_views", "product_views", "api_requests"]


def append_input_file(data_dir: Path, table_name: str, new_rows: list[tuple]) -> str:
    """Add a Parquet file to the table directory, backdating its mtime to 30 days before the previous file's."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], new_rows),
        table_dir / f"{file_index}.parquet",
    )
    os.utime(
        table_dir / f"{file_index}.parquet",
        (time.time() - file_index * timedelta(days=30).total_seconds(),) * 2,
    )
    return str(table_dir)


def inject_failure_after(
    patch: pytest.MonkeyPatch, target_cls: type, method_name: str
) -> None:
    original = getattr(target_cls, method_name)

    def call_then_raise(*args):
        original(*args)
        raise InterruptedError("stopped on purpose")

    patch.setattr(target_cls, method_name, call_then_raise)


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, query
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = generate_edge_case_tables()
    for name, records in tables.items():
        random.Random(3).shuffle(records)
        append_input_file(
            data_dir, name, records[:300] if name in STREAMED_TABLES else records
        )
    query(spark, str(data_dir), output=str(output_dir))
    for name in STREAMED_TABLES:
        append_input_file(data_dir, name, tables[name][300:500])

    if query is streams.stream_stage_logs:
        # Delete the commit log entry to simulate a crash right after the batch was written.
        query(spark, str(data_dir), output=str(output_dir))
        for commit_file in ("1", ".1.crc"):
            (
                output_dir
                / "streams"
                / "staging"
                / "checkpoint"
                / "commits"
                / commit_file
            ).unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            inject_failure_after(patch, CellTable, "replace_cells")
            inject_failure_after(patch, FirstSeenProducts, "apply_batch")
            query(spark, str(data_dir), output=str(output_dir))

    for name in STREAMED_TABLES:
        append_input_file(data_dir, name, tables[name][500:])
    assert_matches_sql(
        query(spark, str(data_dir), output=str(output_dir)),
        get_reference_sql(query),
        data_dir,
    )


def test_rows_past_lateness_cutoff_go_to_side_output(spark, tmp_path):
    cutoff = datetime(2023, 5, 1)
    append_input_file(tmp_path, "ads_views", [("A", "p", "click", "28/4/2023", cutoff)])
    path = append_input_file(
        tmp_path,
        "ads_views",
        [("A", "p", "impression", "28/4/2023", cutoff - timedelta(microseconds=1))],
    )
    job = LiveCtr(spark, str(tmp_path / "job"), make_advertisers_df(spark, "A"))
    ctr_df = job.run(read_stream(spark, path, AD_EVENTS, max_files_per_batch=1))
    assert rows(ctr_df) == [(APRIL_28, "A", "p", 0, 1, 0.0)]
    assert rows(job.too_late.read(), "type", "received_at") == [("click", cutoff)]


def test_rows_without_valid_date_are_quarantined(spark, tmp_path):
    events = [
        ("A", None, None, date_text, datetime(2023, 4, 28))
        for date_text in ("28/4/2023", "soon", None)
    ]
    job = ContinuousStaging(
        spark, str(tmp_path / "job"), make_advertisers_df(spark, "A")
    )
    assert rows(job.read()) == []
    assert rows(
        job.run(
            read_stream(
                spark, append_input_file(tmp_path, "ads_views", events), AD_EVENTS
            )
        ),
        "date",
    ) == [(APRIL_28,)]
    assert rows(job.read_set_aside(), "date_text") == [(None,), ("soon",)]


def test_live_recommendations_evict_outranked_product_without_rewriting_other_days(
    spark, tmp_path
):
    job = LiveRecommendations(
        spark, str(tmp_path), make_advertisers_df(spark, "A"), k=1
    )
    job.apply_batch(
        make_stacked_logs(
            spark, [(APRIL_27, "A", "a", 0, 0, 1), (APRIL_28, "A", "a", 0, 0, 1)]
        ),
        0,
    )
    other_day_files = list_data_files(tmp_path / "recommendations" / f"date={APRIL_27}")
    job.apply_batch(make_stacked_logs(spark, [(APRIL_28, "A", "b", 0, 0, 2)]), 1)
    assert collect_lists(job.read()) == {
        (APRIL_27, "A", "modelo_2"): ["a"],
        (APRIL_28, "A", "modelo_2"): ["b"],
    }
    assert (
        list_data_files(tmp_path / "recommendations" / f"date={APRIL_27}")
        == other_day_files
    )


def test_sessions_span_days_and_merge_on_late_events(spark, tmp_path):
    start = datetime(2023, 4, 27)
    hour = timedelta(hours=1)
    job = FeedSessions(spark, str(tmp_path), make_advertisers_df(spark, "A"))
    batches = [
        ([12, 18], [(12, 18, 2)]),
        ([30, 100], [(12, 18, 2), (30, 30, 1), (100, 100, 1)]),
        ([24], [(12, 30, 4), (100, 100, 1)]),
        ([13, 100], [(12, 30, 5), (100, 100, 2)]),
    ]
    for batch_id, (hour_offsets, expected_sessions) in enumerate(batches):
        job.apply_batch(
            make_df(
                spark,
                AD_EVENTS,
                [("A", None, None, None, start + n * hour) for n in hour_offsets],
            ),
            batch_id,
        )
        assert rows(job.read()) == [
            ("A", start + first * hour, start + last * hour, n)
            for first, last, n in expected_sessions
        ]


def test_single_advertiser_batch_rewrites_one_bucket_and_keeps_totals_compact(
    spark, tmp_path, monkeypatch
):
    advertiser_ids = [f"A{i}" for i in range(20)]
    job = LiveRecommendations(
        spark, str(tmp_path), make_advertisers_df(spark, *advertiser_ids), buckets=5
    )
    job.apply_batch(
        make_stacked_logs(
            spark,
            [
                (APRIL_28, advertiser_id, "a", 0, 0, 2)
                for advertiser_id in advertiser_ids
            ],
        ),
        0,
    )
    initial_files = list_data_files(tmp_path / "recommendations")
    batch_df = make_stacked_logs(spark, [(APRIL_28, "A0", "b", 0, 0, 1)])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, RunningTotals, "add")
        job.apply_batch(batch_df, 1)
    job = LiveRecommendations(
        spark, str(tmp_path), make_advertisers_df(spark, *advertiser_ids), buckets=9
    )
    for batch_id in (1, 2, 3):
        job.apply_batch(batch_df, batch_id)

    assert (
        len(initial_files),
        len(initial_files - list_data_files(tmp_path / "recommendations")),
    ) == (5, 1)
    assert len(list_data_files(tmp_path / "totals")) == 6
    assert rows(
        job.totals.read().filter("advertiser_id = 'A0'"), "product_id", "views"
    ) == [("a", 2), ("b", 3)]
    assert collect_lists(job.read())[APRIL_28, "A0", "modelo_2"] == ["b", "a"]


def test_null_received_at_is_on_time_for_ctr_and_counted_separately_for_sessions(
    spark, tmp_path
):
    noon = datetime(2023, 4, 28, 12)
    active_df = make_advertisers_df(spark, "A")
    events = [("A", "p", "click", "28/4/2023", None)] * 2 + [
        ("A", "p", "impression", "28/4/2023", noon)
    ]
    ctr_job = LiveCtr(spark, str(tmp_path / "r"), active_df)
    sessions_job = FeedSessions(spark, str(tmp_path / "s"), active_df)
    for job in (ctr_job, sessions_job):
        job.apply_batch(make_df(spark, AD_EVENTS, events), 0)
    assert rows(ctr_job.read()) == [(APRIL_28, "A", "p", 2, 1, 2.0)]
    assert (rows(sessions_job.read()), rows(sessions_job.read_unstamped())) == (
        [("A", noon, noon, 1)],
        [("A", 2, 0)],
    )


def test_view_is_counted_in_eight_sliding_windows_even_at_max_date(spark, tmp_path):
    job = SlidingViews(spark, str(tmp_path), make_advertisers_df(spark, "A"))
    job.apply_batch(
        make_logs(
            spark,
            [(date(2023, 4, 10), "A", "p", 0, 0, 2), (APRIL_28, "Z", "p", 0, 0, 1)],
        )[1],
        0,
    )
    for batch_id, days in enumerate([["17/4/2023", "31/12/9999"], ["31/12/9999"]], 1):
        job.apply_batch(
            make_df(spark, PRODUCT_VIEWS, [("A", "p", day, None) for day in days]),
            batch_id,
        )
    expected_windows = [
        (date(2023, 4, day), 7, 2 * (day <= 10) + (day >= 10)) for day in range(3, 18)
    ]
    expected_windows += [(date(9999, 12, day), 7, 2) for day in range(24, 32)]
    assert (
        rows(
            job.read().selectExpr(
                "window_start", "datediff(window_end, window_start)", "views"
            )
        )
        == expected_windows
    )


def test_click_view_match_counts_rows_not_pairs_and_uses_later_first_arrival(
    spark, tmp_path
):
    job = ClickedAndViewed(spark, str(tmp_path), make_advertisers_df(spark, "A"))
    batches = {
        15: [(APRIL_28, "A", "both", 2, 0, 0), (APRIL_27, "A", "other day", 1, 0, 0)],
        9: [(APRIL_28, "A", "both", 0, 5, 4), (APRIL_28, "A", "other day", 0, 1, 1)],
        11: [(APRIL_28, "A", "both", 1, 0, 0)],
    }
    for batch_id, (hour, traffic) in enumerate(batches.items()):
        job.apply_batch(
            make_stacked_logs(spark, traffic, datetime(2023, 4, 28, hour)), batch_id
        )
    assert rows(job.read()) == [
        (APRIL_28, "A", "both", 3, 4, datetime(2023, 4, 28, 11))
    ]


@pytest.fixture
def readable_once(spark, tmp_path):
    """Return a DataFrame of published lists and a callback that corrupts its files so later reads fail."""
    make_lists_df(spark, {(APRIL_28, "A", "modelo_1"): ["listed"]}).write.parquet(
        str(tmp_path / "lists")
    )
    files = list_data_files(tmp_path / "lists")
    return spark.read.parquet(str(tmp_path / "lists")), lambda: [
        file.write_text("not Parquet") for file in files
    ]


def test_hit_rate_deduplicates_requests_and_requires_exact_key_match(
    spark, tmp_path, readable_once
):
    lists_df, corrupt_lists = readable_once
    job = RequestHitRate(spark, str(tmp_path), lists_df)
    nine_am = datetime(2023, 4, 28, 9)
    ten_am = datetime(2023, 4, 28, 10)
    hit = (
        1,
        nine_am + timedelta(minutes=59),
        "recommendation",
        "A",
        "2023-04-28",
        "modelo_1",
    )
    wrong_date_format = (2, nine_am, "recommendation", "A", "28/4/2023", "modelo_1")
    overlap = (3, nine_am, "overlap", *hit[3:])
    job.apply_batch(make_df(spark, API_REQUESTS, [hit, wrong_date_format, overlap]), 0)
    corrupt_lists()
    job.apply_batch(
        make_df(
            spark,
            API_REQUESTS,
            [hit, (4, ten_am, "recommendation", "A", "2023-04-28", None)],
        ),
        1,
    )
    assert rows(job.read()) == [(nine_am, 2, 1, 0.5), (ten_am, 1, 0, 0.0)]


def test_first_seen_emits_only_unlisted_products_of_active_advertisers_once(
    spark, tmp_path, readable_once
):
    lists_df, corrupt_lists = readable_once
    job = FirstSeenProducts(
        spark, str(tmp_path), make_advertisers_df(spark, "A", "B"), lists_df
    )
    pairs = [("A", "listed"), ("A", "new"), ("Z", "new"), ("B", "listed")]
    job.apply_batch(
        make_stacked_logs(spark, [(APRIL_28, *pair, 0, 2, 1) for pair in pairs[:3]]), 0
    )
    corrupt_lists()
    job.apply_batch(
        make_stacked_logs(spark, [(APRIL_27, *pair, 0, 0, 1) for pair in pairs]), 1
    )
    assert rows(job.read()) == [("A", "new"), ("B", "listed")]
