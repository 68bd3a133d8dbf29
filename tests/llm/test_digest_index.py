"""Tests for exact deduplication within and across batches."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from adshelf.llm import digest_index
from adshelf.llm.digest_index import DigestIndex
from tests.builders import session_settings
from tests.compare import rows
from tests.llm.corpus import make_documents_df

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("increments", [1, 5])
def test_normalizes_only_ascii_whitespace_runs(spark, increments):
    long_text = "word\n" * 300_000
    groups = [
        ["a b", "a \t\r\n b", "a\x0bb"],
        ["a\xa0b"],
        ["A b"],
        [" a b", "\n\na b"],
        [None, ""],
        [" ", "\n"],
    ]
    groups += [[long_text, long_text.replace("\n", "  ")], [long_text + "x"]]
    input_rows = [
        (100 * group_idx - offset, text)
        for group_idx, texts in enumerate(groups)
        for offset, text in enumerate(texts)
    ]
    actual = {
        row.doc_id: row
        for row in DigestIndex(spark)
        .admit(make_documents_df(spark, input_rows), increments)
        .collect()
    }
    for doc_id, text in input_rows:
        group_idx = -(-doc_id // 100)
        keep_id = 100 * group_idx - len(groups[group_idx]) + 1
        digest = hashlib.sha256(
            re.sub(r"[ \t-\r]+", " ", text or "").encode()
        ).hexdigest()
        assert actual.pop(doc_id)[1:5] == (
            keep_id,
            len(groups[group_idx]),
            doc_id == keep_id,
            digest,
        )
    assert not actual


def test_deduplicates_against_persisted_index_and_replay_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "my index")
    DigestIndex(spark, folder, buckets=3).admit(
        make_documents_df(spark, [(5, "old"), (6, "other")])
    )
    assert not spark.catalog.listTables(pattern="digest_index_*")

    index = DigestIndex(spark, folder, buckets=7)
    for _ in range(2):
        actual = index.admit(
            make_documents_df(spark, [(1, "old"), (3, "new"), (2, "new")])
        )
        assert rows(actual, *DEDUP_RESULT_COLUMNS) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    assert (index.buckets, rows(index.entries(), "keep_id")) == (3, [(2,), (5,), (6,)])


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, capsys):
    index = DigestIndex(spark, buckets=16)
    index.admit(make_documents_df(spark, [(1, "old")]))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        index.unseen(
            spark.range(10).selectExpr("binary(string(id)) AS digest")
        ).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin .* LeftAnti", plan)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_absorb_compacts_index_into_sorted_buckets_that_skip_join_sort(
    spark, tmp_path, capsys
):
    fragmented = DigestIndex(spark, buckets=2)
    compacted = DigestIndex(spark, str(tmp_path), buckets=5)
    fragmented.admit(
        make_documents_df(spark, [(n, f"text {n % 150}") for n in range(200)]),
        increments=3,
    )
    for _ in range(2):
        compacted.absorb(fragmented)
    assert rows(compacted.entries()) == rows(fragmented.entries())
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/*.parquet")
    ]
    assert len(digests_per_file) == 5
    assert all(digests == sorted(digests) for digests in digests_per_file)

    with session_settings(spark, {digest_index._SORTED_SCAN_CONF: "true"}):
        compacted.unseen(
            spark.range(10).selectExpr("binary(string(id)) AS digest")
        ).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    actual = compacted.admit(
        make_documents_df(spark, [(n + 1000, f"text {n}") for n in range(160)])
    )
    assert rows(actual, "keep_id") == [
        (n if n < 150 else n + 1000,) for n in range(160)
    ]


def test_exact_dedup_handles_duplicate_rows_and_null_ids(spark):
    input_rows = [(1, "a b")] * 3 + [
        (1, "a  b"),
        (1, "own"),
        (None, "a b"),
        (None, "lone"),
        (None, "lone"),
    ]
    docs = make_documents_df(
        spark, input_rows + [(number, "hot") for number in range(10, 3000)]
    )
    deduped = DigestIndex(spark).drop_copies(docs)
    assert deduped.columns == docs.columns
    actual = [
        (doc_id, " ".join(text.split()))
        for doc_id, text in rows(deduped, "doc_id", "text")
    ]
    assert actual == [(None, "lone"), (1, "a b"), (1, "own"), (10, "hot")]


def test_empty_batch_returns_no_rows(spark):
    assert rows(DigestIndex(spark).admit(make_documents_df(spark, []))) == []
