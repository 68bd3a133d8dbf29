"""Tests that token files round-trip and that reads access only the requested frames."""

import io

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from adshelf.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from adshelf.llm.token_store import TokenStore
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)


def make_seekable_file(*frames):
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in frames:
        writer.add_frame(content)
    writer.finish(b"about")
    return stream.getvalue()


def test_reads_any_byte_range_across_frames():
    reader = SeekableReader(io.BytesIO(make_seekable_file(b"abc", b"d", b"efgh")))
    assert reader.metadata() == b"about"
    assert all(
        reader.read(start, end) == b"abcdefgh"[start:end]
        for start in range(8)
        for end in range(start + 1, 9)
    )


def test_bad_seek_table_checksum_fails_only_affected_frame():
    content = bytearray(make_seekable_file(b"abc", b"def"))
    # Corrupt the checksum in the first of the three seek table entries, which precede the 9-byte footer.
    content[-9 - 3 * 12 + 8] ^= 1
    reader = SeekableReader(io.BytesIO(content))
    assert reader.read(3, 6) == b"def"
    with pytest.raises(CorruptFileError, match="frame 0"):
        reader.read(0, 1)


@pytest.mark.parametrize("kept", [0, 5, -1])
def test_truncated_file_raises(kept):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(make_seekable_file(b"abc")[:kept]))


def test_store_round_trips_token_ids_in_document_order(
    spark, tmp_path, bpe_path, library_ids
):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents_df(spark, generate_edge_case_rows()),
        bpe_path,
        frame_tokens=500,
        file_tokens=3000,
    )
    expected, expected_bytes = [], b""
    for doc_id, text in sort_nulls_first(generate_edge_case_rows()):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, len(expected_bytes) // 4, len(ids), ids.tobytes()))
        expected_bytes += ids.tobytes()

    files = sorted(tmp_path.glob("*.zst"))
    assert len(files) > 3
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        == expected_bytes
    )

    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "part-0000000-00000-lost.tokens.zst").write_bytes(
        files[0].read_bytes()[:20]
    )
    assert rows(store.read()) == expected
    requested_ids = {expected[1][0], expected[-1][0], 10**9}
    assert rows(store.read(requested_ids)) == [
        row for row in expected if row[0] in requested_ids
    ]


def test_corrupt_frame_fails_only_reads_that_access_it(spark, tmp_path, bpe_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents_df(spark, [(n, f"text number {n}") for n in range(5)]),
        bpe_path,
        frame_tokens=1,
    )
    first_file = min(tmp_path.glob("*.zst"))
    # Corrupt one byte of the first frame.
    first_file.write_bytes(
        bytes(
            byte ^ (offset == 12) for offset, byte in enumerate(first_file.read_bytes())
        )
    )
    assert rows(store.read([1, 4]), "doc_id") == [(1,), (4,)]
    with pytest.raises(PythonException, match="CorruptFileError"):
        store.read([0]).collect()


def test_tasks_resolve_file_uri_with_special_characters(spark, tmp_path, bpe_path):
    store = TokenStore(spark, f"file:{tmp_path}/my tokens 100%")
    store.write(make_documents_df(spark, [(1, "text")]), bpe_path)
    assert list((tmp_path / "my tokens 100%").glob("*.zst"))
    assert rows(store.read(), "doc_id") == [(1,)]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, bpe_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, []), bpe_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(make_documents_df(spark, [(1, "late")]), bpe_path)
    assert rows(store.read()) == []
