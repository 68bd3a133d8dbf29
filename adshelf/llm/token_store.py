"""Storage for a corpus's token ids in seekable Zstandard files, with random access by document.

The folder's manifest lists each file and its ``doc_id`` range. Decompressed and concatenated in name order, the files
form one stream of little-endian uint32 token ids, in ascending ``doc_id`` order. Documents never span frames, and each
file stores its document index in a skippable frame before the seek table.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from adshelf.llm import documents, task_files
from adshelf.llm.encoding import ID_TYPE, SLICE_BYTES, broadcast_tokenizer, load_encoder
from adshelf.llm.seekable import SeekableReader, SeekableWriter
from adshelf.llm.task_files import SharedFolder
from adshelf.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
)
from adshelf.operators.ranking import exclusive_cumsum

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_MANIFEST_FIELDS = ["first_doc_id", "last_doc_id", "n_documents", "n_tokens"]
_TOKENS_PER_BATCH = 1 << 20

# Document ids, concatenated token ids, and the offsets of the document boundaries.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenStore:
    """Reads and writes token files in a folder that must be accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int = 2,
        frame_tokens: int = 1 << 14,
        file_tokens: int = 1 << 27,
    ) -> None:
        """Tokenize each text without truncation, append ``eos_id`` and write it. Fail if the store already exists.

        Size limits are soft: a frame rolls over after the document that fills it, and a file after the batch that
        fills it. A null or empty text is stored as ``eos_id`` alone. Null ids sort first, and rows with duplicate ids
        are all stored, ordered by text.
        """
        folder = SharedFolder(self.spark, self.folder)
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)

        def encode(batches: Batches) -> Iterator[tuple[int, EncodedBatch]]:
            tokens_written = 0
            for batch in slice_text_batches(batches, min(SLICE_BYTES, file_tokens)):
                token_ids, offsets = load_encoder(tokenizer.value).encode(
                    batch["text"], eos_id
                )
                # Copy the doc ids: a slice would keep the whole batch's texts in memory until the file is closed.
                yield tokens_written // file_tokens, (
                    pa.concat_arrays([batch["doc_id"]]),
                    token_ids,
                    offsets,
                )
                tokens_written += len(token_ids)

        def write_files(batches: Batches) -> Batches:
            for file_index, group in groupby(encode(batches), itemgetter(0)):
                name = task_files.new_file_name(file_index, ".tokens.zst")
                yield _write_file(folder, name, map(itemgetter(1), group), frame_tokens)

        sorted_docs = (
            documents.select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        task_files.commit_manifest(
            map_batches(sorted_docs, write_files, _MANIFEST_SCHEMA), self.folder
        )

    def files(self) -> DataFrame:
        """Return the manifest with each file's ``start`` offset in the global token stream."""
        manifest = task_files.read_manifest(self.spark, self.folder, _MANIFEST_SCHEMA)
        return manifest.withColumn("start", exclusive_cumsum("n_tokens", [], ["file"]))

    def read(self, doc_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all documents, or only ``doc_ids``, as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

        Only the files and frames that contain requested documents are read. Unknown ids are ignored. A corrupt frame
        fails the read with ``CorruptFileError``.
        """
        folder = SharedFolder(self.spark, self.folder)
        files = self.files()
        requested_ids = (
            None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
        )

        def read_files(batches: Batches) -> Batches:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                yield from _read_file(
                    folder, entry["file"], entry["start"], requested_ids
                )

        def prune_files(batches: Batches) -> Batches:
            for batch in batches:
                lower_bounds = np.searchsorted(requested_ids, batch["first_doc_id"])
                yield batch.filter(
                    lower_bounds
                    < np.searchsorted(requested_ids, batch["last_doc_id"], side="right")
                )

        if requested_ids is not None:
            files = map_batches(
                files.filter(isnotnull("first_doc_id")),
                prune_files,
                f"{_MANIFEST_SCHEMA}, start long",
            )
        partitioned_files = files.repartition(max(files.count(), 1))
        return map_batches(
            partitioned_files,
            read_files,
            "doc_id long, start long, n_tokens long, ids binary",
        )


def _write_file(
    folder: SharedFolder, name: str, batches: Iterable[EncodedBatch], frame_tokens: int
) -> pa.RecordBatch:
    index_batches = []
    with folder.create(name) as stream:
        writer = SeekableWriter(stream)
        for doc_ids, token_ids, offsets in batches:
            for start, end in pairwise(
                [*offsets[run_starts(offsets[:-1] // frame_tokens)], len(token_ids)]
            ):
                writer.add_frame(token_ids[start:end].tobytes())
            index_batches.append(
                pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets)})
            )
        index = pa.concat_batches(index_batches)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as index_writer:
            index_writer.write(index)
        writer.finish(sink.getvalue().to_pybytes())
    file_stats = (
        pc.min(index["doc_id"]),
        pc.max(index["doc_id"]),
        len(index),
        pc.sum(index["n_tokens"]),
    )
    columns = {
        field: pa.array([value], pa.int64())
        for field, value in zip(_MANIFEST_FIELDS, file_stats)
    }
    return pa.record_batch({"file": [name], **columns})


def _read_file(
    folder: SharedFolder, name: str, file_start: int, requested_ids: np.ndarray | None
) -> Batches:
    with folder.open(name) as file:
        reader = SeekableReader(file)
        index = pa.ipc.open_stream(reader.metadata()).read_next_batch()
        lengths = index["n_tokens"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        rows = np.arange(len(index))
        if requested_ids is not None:
            rows = np.flatnonzero(pc.is_in(index["doc_id"], pa.array(requested_ids)))
        byte_offsets = offsets * ID_TYPE.itemsize
        for batch_rows in np.split(
            rows, run_starts(offsets[rows] // _TOKENS_PER_BATCH)[1:]
        ):
            yield pa.record_batch(
                {
                    "doc_id": index["doc_id"].take(batch_rows),
                    "start": file_start + offsets[batch_rows],
                    "n_tokens": lengths[batch_rows],
                    "ids": pa.array(
                        [
                            reader.read(byte_offsets[i], byte_offsets[i + 1])
                            for i in batch_rows
                        ],
                        pa.binary(),
                    ),
                }
            )
