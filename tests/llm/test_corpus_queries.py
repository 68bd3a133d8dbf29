"""Tests for the built-in corpus queries and the pipeline, using the sample tables and small synthetic ones."""

import random
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from adshelf.llm import queries
from tests.builders import list_data_files, make_df
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_text,
)


def write_corpus(spark, folder, docs, labels):
    make_documents_df(spark, docs).write.parquet(str(folder / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.exact_duplicates, "documents", queries.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, "pages", queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_dir) / f"{table}.parquet")).create_view(
            table
        )
        expected = connection.sql(sql)
        result = query(spark, sample_dir)
        assert (result.columns, rows(result)) == (
            expected.columns,
            sort_nulls_first(expected.fetchall()),
        )


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
    ids=["language", "quality"],
)
def test_held_out_accuracy(spark, sample_dir, query, table, is_right):
    predictions = query(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, table), "doc_id"
    )
    actual = rows(predictions.selectExpr("doc_id", "held_out", is_right))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in actual
    )
    assert np.mean([correct for _, held_out, correct in actual if held_out]) >= 0.97


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    held_out = [n for n in range(80) if zlib.crc32(str(n).encode()) % 4 == 2]
    folder = write_corpus(
        spark,
        tmp_path,
        [(n, "some words", "xx") for n in held_out],
        [(n, 1) for n in held_out],
    )
    assert set(rows(queries.document_languages(spark, folder), "lang_pred")) == {
        ("und",)
    }
    assert set(rows(queries.quality_scores(spark, folder), "score")) == {(0.5,)}


def test_stored_token_id_checksums_match_reference_tokenizer(
    spark, sample_dir, library_ids
):
    texts = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, zlib.crc32(np.array([*library_ids(text), 2], "<u4")))
        for doc_id, text in texts
    ]
    assert (
        rows(queries.stored_token_ids(spark, sample_dir), "doc_id", "ids_crc32")
        == expected
    )


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch, library_ids
):
    rng = random.Random(0)
    clean = [
        (
            n,
            generate_text(rng, rng.randint(100, 300)),
            "xx",
            rng.choice(["a", "b", None]),
        )
        for n in range(20_000, 20_090)
    ]
    # Synthetic low-quality documents, plus exact and near duplicates of the clean ones.
    low_quality = [
        (n, generate_text(rng, 150).upper().replace(" ", "!! "))
        for n in range(21_000, 21_040)
    ]
    duplicates = [(n + 2000, text.replace(" ", "\n ")) for n, text, _, _ in clean[:10]]
    near_duplicates = [(n + 3000, f"{text} kalo") for n, text, _, _ in clean[5:15]]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in low_quality]
    folder = write_corpus(
        spark,
        tmp_path,
        clean
        + clean[:3]
        + low_quality
        + duplicates
        + near_duplicates
        + generate_edge_case_rows(1, 2),
        labels,
    )

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline, "JaccardJoin", Mock(side_effect=InterruptedError)
        )
        corpus_pipeline.run(spark, folder, str(output))
    files_before_resume = list_data_files(output)
    corpus_pipeline.run(spark, folder, str(output))
    assert files_before_resume
    assert files_before_resume < list_data_files(output)

    results = [queries.read_table(spark, folder, "documents")]
    results += [
        spark.read.parquet(str(output / name)) for name, _ in corpus_pipeline.STAGES
    ]
    raw, filtered, exact_deduped, near_deduped, mixed, packed = results
    assert all(result.columns == raw.columns for result in results[:-1])
    for result, expected in (
        (filtered, clean[:3] + duplicates + near_duplicates),
        (exact_deduped, near_duplicates),
        (near_deduped, []),
    ):
        assert rows(result.filter("doc_id >= 20000"), "doc_id") == sorted(
            row[:1] for row in clean + expected
        )

    deduped_rows = rows(near_deduped, "doc_id", "text")
    sampled_rows = rows(mixed, "doc_id", "text")
    assert set(sampled_rows) <= set(deduped_rows)
    assert max(Counter(sampled_rows).values()) == 2
    token_counts = Counter()
    for doc_id, ids, checksum in rows(packed, "doc_id", "ids", "ids_crc32"):
        assert checksum == zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4"))
        token_counts.update(
            (doc_id, token) for token in np.frombuffer(ids, "<u2").tolist()
        )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in sampled_rows
        for token in [*library_ids(text), 1]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert rows(result) == []
