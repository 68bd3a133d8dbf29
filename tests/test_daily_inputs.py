"""Tests for how the daily job handles malformed CSV records and previously processed files.

The input files are synthetic, and some records are intentionally corrupt.
"""

import os

import pytest
from pyspark.errors import PySparkException

from adshelf.queries import jobs
from adshelf.schemas import AD_EVENTS, ADS_LOG
from adshelf.sources.inputs import InputReader
from adshelf.sources.rejects import RejectedRows
from adshelf.sources.workspace import Workspace
from tests.builders import APRIL_28, APRIL_29, list_data_files, make_df
from tests.compare import rows

HEADER = "advertiser_id,date,product_id\n"


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "data"
    (data_dir / "product_views.csv").mkdir(parents=True)
    (data_dir / "ads_views.csv").write_text("advertiser_id,product_id,type,date\n")
    (data_dir / "active_advertisers.csv").write_text('advertiser_id\nA\n"B\nC"\n')
    return data_dir


@pytest.mark.parametrize(
    ("multiline", "products", "rejects"),
    [
        (
            False,
            ["plain"],
            [('A,28/4/2023,"two', "broken_quoting"), ('lines"', "broken_quoting")],
        ),
        (True, ["plain", "two\nlines"], []),
    ],
)
def test_records_are_parsed_intact_or_rejected_with_reason(
    spark, tmp_path, data, multiline, products, rejects
):
    ragged = ["A,28/4/2023", "A,28/4/2023,x,y"]
    records = [
        'A,28/4/2023,"two\nlines"',
        *ragged,
        "A,28/4/2023,plain",
        "B,28/4/2023,inactive",
    ]
    (data / "product_views.csv" / "views.csv").write_text(HEADER + "\n".join(records))
    workspace = Workspace(spark, str(tmp_path / "out"))
    for job in (jobs.daily_recommendations, jobs.backfill_recommendations):
        published_df = job(spark, str(data), output=workspace.root, multiline=multiline)
        assert [product for (product,) in rows(published_df, "product_id")] == products
    for rejected_df in (
        workspace.staging().rejects.read(),
        spark.read.parquet(workspace.path("set_aside")),
    ):
        assert rows(rejected_df, "record", "reason") == sorted(
            rejects + [(text, "wrong_field_count") for text in ragged]
        )


def test_malformed_active_advertisers_file_fails_job(spark, data):
    (data / "product_views.csv" / "views.csv").write_text(f"{HEADER}A,28/4/2023,p")
    (data / "active_advertisers.csv").write_text("advertiser_id\nA,B\n")
    with pytest.raises(PySparkException, match="wrong_field_count: A,B"):
        jobs.daily_recommendations(spark, str(data))


def test_only_new_and_modified_files_are_scanned_for_undated_rows(
    spark, tmp_path, data
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    old_file, appended_file, new_file = (
        data / "product_views.csv" / f"{name} 1.csv" for name in ("old", "grown", "new")
    )

    def stage_and_get_rejected_products(run_date):
        jobs.stage_daily_logs(
            spark, str(data), run_date=run_date, output=workspace.root
        )
        return [
            product
            for (product,) in rows(workspace.staging().rejects.read(), "product_id")
        ]

    old_file.write_text(f"{HEADER}A,soon,old\nA,soon,old\nA,27/4/2023,p\n")
    appended_file.write_text(f"{HEADER}Z,,grown\n")
    assert stage_and_get_rejected_products(APRIL_28) == ["grown", "old", "old"]

    # Preserve the file size and mtime, so this edit is only visible if the file is re-read.
    original_stat = old_file.stat()
    old_file.write_text(old_file.read_text().replace("old", "odd"))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    appended_file.write_text(f"{HEADER}Z,,grown\nZ,never,more\n")
    new_file.write_text(f"{HEADER}A,31/2/2023,new\n")
    for _ in range(2):
        assert stage_and_get_rejected_products(APRIL_29) == [
            "grown",
            "more",
            "new",
            "old",
            "old",
        ]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_previously_checked_file_is_not_reopened(spark, tmp_path, fmt):
    path = tmp_path / f"ads 1.{fmt}"
    make_df(spark, AD_EVENTS, [("A", "p", "click", "soon", None)]).write.save(
        str(path), fmt, header=True
    )
    logs_df = (
        InputReader(spark)
        .traced_log(str(path), ADS_LOG)
        .selectExpr("*", f"'{ADS_LOG}' AS log_name")
    )
    rejects = RejectedRows(spark, str(tmp_path / "rejects"))
    rejects.check(logs_df, "first")
    for file in list_data_files(path):
        file.write_text("unreadable")
    rejects.check(logs_df, "second")
    assert rows(rejects.read(), "date") == [("soon",)]
