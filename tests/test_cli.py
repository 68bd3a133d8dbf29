"""End-to-end CLI tests, from CSV inputs to lookups."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from adshelf.cli import main
from adshelf.sources.inputs import InputTables
from adshelf.sources.workspace import Workspace
from tests.builders import (
    APRIL_28,
    EXPECTED_TOP_2_LISTS,
    TRAFFIC,
    collect_lists,
    make_event_rows,
    make_lists_df,
)
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("spark")


def write_csv(path: Path, header: list[str], records: list[tuple]) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [header, *[record[: len(header)] for record in records]]
        )
    return str(path)


@pytest.fixture
def inputs(tmp_path):
    ads, views = make_event_rows(TRAFFIC)
    return [
        *[
            "--ads",
            write_csv(
                tmp_path / "ads_views.csv",
                ["advertiser_id", "product_id", "type", "date"],
                ads,
            ),
        ],
        *[
            "--views",
            write_csv(
                tmp_path / "product_views.csv",
                ["advertiser_id", "product_id", "date"],
                views,
            ),
        ],
        *[
            "--active",
            write_csv(
                tmp_path / "active_advertisers.csv", ["advertiser_id"], [("A",), ("B",)]
            ),
        ],
    ]


def test_jobs_and_lookups_share_one_store(spark, tmp_path, capsys, inputs):
    output_args = ["--output", str(tmp_path / "out"), "--output-format", "csv"]
    main(["stage", *inputs, *output_args, "--run-date", "2023-04-28"])
    main(["score", *output_args, "--run-date", "2023-04-28", "--list-length", "2"])
    main(
        [
            "daily",
            *inputs,
            *output_args,
            "--run-date",
            "2023-04-29",
            "--list-length",
            "2",
        ]
    )
    assert (
        collect_lists(Workspace(spark, str(tmp_path / "out")).store("csv").read())
        == EXPECTED_TOP_2_LISTS
    )
    assert (
        collect_lists(InputTables(spark, str(tmp_path / "out")).lists)
        == EXPECTED_TOP_2_LISTS
    )

    for lookup in ("recommendation", "overlap", "sorted-overlap", "history"):
        main(
            [
                lookup,
                "--output",
                str(tmp_path / "out"),
                "--advertiser",
                "A",
                "--day",
                "2023-04-28",
            ]
        )
    recommendation, overlap, sorted_overlap, history = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert sorted_overlap["product_id_list"] == ["p1"]
    assert recommendation["products"] == "p4,p1"
    assert overlap == {"advertiser_id": "A", "date": "2023-04-28", "products": "p1"}
    assert history["results"] == {
        "2023-04-27": ["p1", "p2"],
        "2023-04-28": ["p4", "p1"],
    }


def test_republish_and_backfill_overwrite_stale_lists_but_catch_up_does_not(
    spark, tmp_path, inputs
):
    store = Workspace(spark, str(tmp_path / "out")).store()
    job_args = [*inputs, "--output", str(tmp_path / "out"), "--list-length", "2"]
    header = ["", "date", "advertiser_id", "product_id", "modelo"]
    export_path = write_csv(
        tmp_path / "export.csv", header, [(0, "2023-04-28", "A", "stale", "modelo_1")]
    )
    main(["import-lists", "--export", export_path, "--output", str(tmp_path / "out")])
    main(["catch-up", *job_args, "--first", "2023-04-27", "--last", "2023-04-28"])
    assert ("stale",) in rows(store.read(), "product_id")

    for command in (["republish", "--run-date", "2023-04-29"], ["backfill"]):
        store.put(make_lists_df(spark, {(APRIL_28, "A", "modelo_1"): ["stale"]}))
        main([*command, *job_args])
        assert collect_lists(store.read()) == EXPECTED_TOP_2_LISTS


def test_refresh_requires_received_at_and_recomputes_days_with_late_rows(
    spark, tmp_path, inputs
):
    store = Workspace(spark, str(tmp_path / "out")).store()
    store.replace_all(make_lists_df(spark, EXPECTED_TOP_2_LISTS))
    refresh_args = [
        "refresh",
        *inputs,
        "--output",
        str(tmp_path / "out"),
        "--list-length",
        "2",
    ]
    with pytest.raises(SystemExit, match="no received_at"):
        main(refresh_args)

    views = (
        make_event_rows(TRAFFIC)[1]
        + make_event_rows([(APRIL_28, "B", "late", 0, 0, 2)], datetime(2023, 5, 1))[1]
    )
    write_csv(
        tmp_path / "product_views.csv",
        ["advertiser_id", "product_id", "date", "received_at"],
        views,
    )
    main(refresh_args)
    assert collect_lists(store.read()) == EXPECTED_TOP_2_LISTS | {
        (APRIL_28, "B", "modelo_2"): ["late", "p7"]
    }


def test_backfilled_lists_round_trip_through_serving_files(spark, tmp_path, inputs):
    main(["backfill", *inputs, "--output", str(tmp_path / "out"), "--list-length", "2"])
    main(["export-lists", "--output", str(tmp_path / "out")])
    for name in ("consolidated.csv", "overlap.csv"):
        main(
            [
                "import-lists",
                "--export",
                str(tmp_path / "out" / "serving" / name),
                "--output",
                str(tmp_path / name),
            ]
        )
        assert (
            collect_lists(Workspace(spark, str(tmp_path / name)).store().read())
            == EXPECTED_TOP_2_LISTS
        )


@pytest.mark.usefixtures("inputs")
def test_query_accepts_query_specific_options(spark, tmp_path):
    main(
        [
            "query",
            "top_products",
            "--data",
            str(tmp_path),
            "--k",
            "1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result")), "product_id") == [
        ("p1",),
        ("p1",),
        ("p4",),
        ("p7",),
    ]


def test_list_queries_can_read_job_output(tmp_path, capsys, inputs):
    output_args = ["--output", str(tmp_path / "out"), "--staging-format", "parquet"]
    main(["stage-all", *inputs, *output_args])
    main(["score", *output_args, "--run-date", "2023-04-29"])
    main(["query", "model_overlap", "--data", str(tmp_path / "out")])
    assert "p4,p1,p3" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["overlap --advertiser A --output", "query model_overlap --data"]
)
def test_missing_store_exits_with_error(tmp_path, command):
    with pytest.raises(SystemExit, match="recommendations"):
        main([*command.split(), str(tmp_path)])


def test_user_error_exits_with_one_line_message(tmp_path):
    with pytest.raises(SystemExit, match="2023-04-28 is not staged"):
        main(["score", "--output", str(tmp_path), "--run-date", "2023-04-29"])


def test_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "confidence_top_ctr" in capsys.readouterr().out
