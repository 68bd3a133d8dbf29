"""Tests for input readers and storage layout guarantees."""

import gzip
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from adshelf.operators.logs import union_logs
from adshelf.operators.models import build_recommendations
from adshelf.schemas import ADS_LOG, VIEWS_LOG
from adshelf.sources.day_tables import ListStore
from adshelf.sources.files import make_temporary_folder
from adshelf.sources.formats import (
    CSV,
    PARQUET,
    publish_table,
    build_reader,
    write_table,
)
from adshelf.sources.inputs import InputReader, MissingColumnError, InputTables
from adshelf.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from tests.awkward import EDGE_CASE_IDS
from tests.builders import (
    APRIL_27,
    APRIL_28,
    EXPECTED_TOP_2_LISTS,
    collect_lists,
    list_data_files,
    make_df,
    make_lists_df,
    make_logs,
    filter_lists_by_day,
)
from tests.compare import rows


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_columns_are_resolved_by_name_and_ids_stay_strings(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}date,extra,type,product_id,advertiser_id\r\n"
    text += '1/5/2023,x,click,007,1e3\r\n,x,,"a,""b"" ",\\\r\n'
    log_df = InputReader(spark).event_log(
        write_text_file(tmp_path / "ads.csv", text), ADS_LOG
    )
    assert rows(log_df) == [
        ("1e3", "007", "click", "1/5/2023", None),
        ("\\", 'a,"b" ', None, None, None),
    ]


def test_reads_csv_files_with_different_column_orders(spark, tmp_path):
    input_dir = tmp_path / "daily drops"
    write_text_file(
        input_dir / "a.csv", "advertiser_id,product_id,date\nA,p1,1/5/2023\n"
    )
    write_text_file(
        input_dir / "b 100%.csv", "\ndate,advertiser_id,product_id\n2/5/2023,B,p2\n"
    )
    write_text_file(input_dir / "empty.csv", "")
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"product_id,advertiser_id,date\np3,C,3/5/2023\n")
    )
    log_df = InputReader(spark, CSV).event_log(str(input_dir), VIEWS_LOG)
    assert rows(log_df, "advertiser_id", "product_id") == [
        ("A", "p1"),
        ("B", "p2"),
        ("C", "p3"),
    ]


@pytest.mark.parametrize("text", ["id\nA\n", "Advertiser_ID\nA\n", ""])
def test_csv_missing_required_column_raises(spark, tmp_path, text):
    with pytest.raises(MissingColumnError, match="advertiser_id"):
        InputReader(spark).active_advertisers(
            write_text_file(tmp_path / "active.csv", text)
        )


def test_parquet_missing_required_column_raises(spark, empty_dir):
    with pytest.raises(MissingColumnError, match="no column type"):
        InputReader(spark).event_log(
            InputTables(spark, empty_dir).path(VIEWS_LOG), ADS_LOG
        )


def test_unnamed_first_column_is_read_as_row_number(spark, tmp_path):
    text = ",date,advertiser_id,product_id,modelo\n10,2023-04-28,A,01,m\n9,2023-04-28 00:00:00,A,1,m\n"
    write_text_file(tmp_path / "published_lists.csv", text)
    assert rows(InputTables(spark, str(tmp_path)).export) == [
        (9, APRIL_28, "A", "1", "m"),
        (10, APRIL_28, "A", "01", "m"),
    ]


def test_date_typed_log_can_be_unioned_with_raw_log(spark, tmp_path):
    path = str(tmp_path / "typed")
    typed_df = make_df(
        spark,
        "advertiser_id string, product_id string, date date",
        [("A", "v", APRIL_28)],
    )
    typed_df.write.partitionBy("date").parquet(path)
    ads_df, _ = make_logs(spark, [(APRIL_28, "A", "c", 1, 1, 0)])
    lists = collect_lists(
        build_recommendations(
            union_logs(ads_df, InputReader(spark).event_log(path, VIEWS_LOG))
        )
    )
    assert lists == {
        (APRIL_28, "A", "modelo_1"): ["c"],
        (APRIL_28, "A", "modelo_2"): ["v"],
    }


EDGE_CASE_TEXT = st.none() | st.text(
    st.sampled_from([*',"\\ \t\r\n#a\0', "\N{BYTE ORDER MARK}", "\N{GRINNING FACE}"])
)


@example(
    pairs=[
        (first, second)
        for first in [None, *EDGE_CASE_IDS]
        for second in [None, *EDGE_CASE_IDS]
    ]
    + [("first", "second")]
)
@given(
    pairs=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=20, max_size=50)
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, pairs):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    df = make_df(spark, "first string, second string", pairs)
    write_table(df, path, CSV)
    assert rows(build_reader(spark, df.schema, CSV).load(path)) == rows(df)


@pytest.mark.parametrize("fmt", [PARQUET, CSV])
def test_replace_days_clears_stale_partitions_and_preserves_other_days(
    spark, tmp_path, fmt
):
    root = tmp_path / "my store"
    store = ListStore(spark, str(root), fmt)
    store.replace_all(make_lists_df(spark, EXPECTED_TOP_2_LISTS))
    other_day_files = list_data_files(root / f"date={APRIL_27}")

    for replacement in (
        {(APRIL_28, "A", "modelo_2"): ["new"]},
        {},
        filter_lists_by_day(EXPECTED_TOP_2_LISTS, APRIL_28),
    ):
        store.replace_days(make_lists_df(spark, replacement), [APRIL_28])
        assert (
            collect_lists(store.read())
            == filter_lists_by_day(EXPECTED_TOP_2_LISTS, APRIL_27) | replacement
        )
    assert list_data_files(root / f"date={APRIL_27}") == other_day_files


@pytest.mark.parametrize("partition_by", [[], ["folder"]])
def test_failed_rerun_leaves_published_table_unchanged(spark, tmp_path, partition_by):
    path = str(tmp_path / "table")
    df = spark.range(0, 6, 1, 1).selectExpr("id", "id % 2 AS folder")
    publish_table(df, path, partition_by=partition_by, rebalance=False)
    failing_df = df.selectExpr(
        "if(id = 5, raise_error('input lost'), id + 10) AS id", "folder"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="input lost"):
        publish_table(failing_df, path, partition_by=partition_by, rebalance=False)
    assert rows(spark.read.parquet(path), "id", "folder") == rows(df)
    publish_table(df.filter("id = 2"), path, partition_by=partition_by)
    assert rows(spark.read.parquet(path), "id") == [(2,)]


@pytest.mark.parametrize("write", [write_table, publish_table])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target, write):
    notes_path = write_text_file(tmp_path / "notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert Path(notes_path).read_text() == "keep me"


def test_store_round_trip_preserves_arbitrary_model_labels(spark, tmp_path):
    lists = {
        (APRIL_28, "A", label): ["p"]
        for label in ["modelo_1", "", "01", "other", "a/b", "ñ", "m" * 300]
    }
    store = ListStore(spark, str(tmp_path / "store"))
    store.replace_all(make_lists_df(spark, lists))
    assert collect_lists(store.read()) == lists
    assert collect_lists(store.read([APRIL_28], "")) == {(APRIL_28, "A", ""): ["p"]}


def test_nonexistent_store_reads_as_empty(spark, tmp_path):
    store = ListStore(spark, str(tmp_path / "store"))
    assert (store.days(), rows(store.read()), rows(store.read([APRIL_28]))) == (
        [],
        [],
        [],
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "step")


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))


@pytest.mark.parametrize(("rebalance", "files_per_folder"), [(True, 1), (False, 5)])
def test_small_partitions_are_written_as_one_file_only_with_rebalance(
    spark, tmp_path, rebalance, files_per_folder
):
    df = spark.range(0, 100, 1, 5).selectExpr("id", "id % 2 AS folder")
    publish_table(
        df, str(tmp_path / "table"), partition_by=["folder"], rebalance=rebalance
    )
    assert len(list_data_files(tmp_path / "table" / "folder=0")) == files_per_folder
    assert rows(spark.read.parquet(str(tmp_path / "table"))) == rows(df)
