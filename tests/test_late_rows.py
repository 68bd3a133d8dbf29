"""Tests for reconciling stored lists with lists rebuilt after late-arriving data."""

from datetime import datetime

from adshelf.plans import late_rows
from adshelf.sources.day_tables import ListStore
from tests.builders import (
    APRIL_28,
    make_advertisers_df,
    collect_lists,
    list_data_files,
    make_lists_df,
    make_stacked_logs,
)
from tests.costs import measure_execution

LATE_RECEIVED_AT = datetime(2023, 5, 1)


def test_refresh_shuffles_individual_entries_only_for_ranking(spark, tmp_path):
    advertiser_ids = [f"A{n}" for n in range(50)]
    store = ListStore(spark, str(tmp_path / "store"))
    traffic = [
        (APRIL_28, advertiser, f"p{n:02}", 0, 0, 1)
        for advertiser in advertiser_ids
        for n in range(20)
    ]
    logs = make_stacked_logs(spark, traffic).unionByName(
        make_stacked_logs(spark, [(APRIL_28, "A0", "p01", 0, 0, 1)], LATE_RECEIVED_AT)
    )
    counts = late_rows.count_by_arrival(
        logs, make_advertisers_df(spark, *advertiser_ids)
    )
    changes = []
    late_rows.publish_on_time_lists(counts, store)
    metrics = measure_execution(
        spark,
        tmp_path / "log",
        lambda: changes.extend(late_rows.refresh_late_days(counts, store).collect()),
    )
    assert sorted(row[1:] for row in changes) == [
        ("A0", "modelo_2", "p00", 1, 2),
        ("A0", "modelo_2", "p01", 2, 1),
    ]
    assert len(list_data_files(tmp_path / "store")) == 1
    assert metrics.shuffled_rows < 1.5 * len(traffic)


def test_refresh_corrects_missing_stale_and_oversized_lists(spark, tmp_path):
    store = ListStore(spark, str(tmp_path))
    store.put(
        make_lists_df(
            spark,
            {
                (APRIL_28, "A", "modelo_2"): ["p", "x", "q"],
                (APRIL_28, "Z", "modelo_2"): ["z"],
            },
        )
    )
    traffic = [
        (APRIL_28, "A", "p", 0, 0, 2),
        (APRIL_28, "A", "q", 0, 0, 1),
        (APRIL_28, "B", "b", 0, 0, 1),
    ]
    counts = late_rows.count_by_arrival(
        make_stacked_logs(spark, traffic, LATE_RECEIVED_AT),
        make_advertisers_df(spark, "A", "B"),
    )
    changes = late_rows.refresh_late_days(counts, store, k=2).collect()
    assert sorted(row[3:] for row in changes) == [
        ("b", None, 1),
        ("q", 3, 2),
        ("x", 2, None),
        ("z", 1, None),
    ]
    assert collect_lists(store.read()) == {
        (APRIL_28, "A", "modelo_2"): ["p", "q"],
        (APRIL_28, "B", "modelo_2"): ["b"],
    }
