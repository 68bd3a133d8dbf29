"""Write pages as WARC transactions and assemble WARC records into captures.

A transaction consists of a request, a response or revisit, and a metadata record, linked by ``WARC-Concurrent-To``.
Records are joined on those ids, so they can appear in any order and in different files.
"""

import gzip
import io
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adshelf.llm import task_files
from adshelf.llm.task_files import SharedFolder
from adshelf.llm.tasks import Batches, map_batches
from adshelf.llm.warc_records import (
    LINE_END,
    Fields,
    format_fields,
    format_record,
    parse_fields,
    parse_records,
)
from adshelf.operators.joins import salted_join
from adshelf.sources.scratch import materialize

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, payload_digest string, start_line string, fields map<string, string>, payload binary, file string"
)

_MANIFEST_SCHEMA = "file string, n_captures long"
_RESPONSE_RECORD_TYPES = ("response", "revisit")
_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 28,
) -> None:
    """Write one transaction per (``page_id``, ``url``, ``html``) row, with one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is written
    as a response and the others as revisits. A null html becomes an empty payload, a null url becomes ``about:blank``
    and a null id is omitted from the metadata. Rows that match on all three columns produce a single capture. Fails
    if the folder already contains committed archives.
    """
    target = SharedFolder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html"), lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    captures = captures.withColumn(
        "capture", md5(to_json(struct("page_id", "url", "digest")))
    )
    revisits = _find_revisits(
        captures.where(length("payload") >= min_revisit_bytes).drop("payload")
    )

    def serialize_transactions(batches: Batches) -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        for page in (row for batch in batches for row in batch.to_pylist()):
            members = b"".join(
                gzip.compress(record, compresslevel=3, mtime=0)
                for record in _build_transaction_records(page, date)
            )
            yield bytes_written // file_bytes, members
            bytes_written += len(members)

    def write_files(batches: Batches) -> Batches:
        for file_index, group in groupby(
            serialize_transactions(batches), itemgetter(0)
        ):
            name = task_files.new_file_name(file_index, ".warc.gz")
            with target.create(name) as stream:
                sizes = [stream.write(members) for _, members in group]
            yield pa.record_batch({"file": [name], "n_captures": [len(sizes)]})

    captures_to_write = captures.dropDuplicates(["capture"]).join(
        revisits, "capture", "left"
    )
    task_files.commit_manifest(
        map_batches(captures_to_write, write_files, _MANIFEST_SCHEMA), folder
    )


def read_records(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read one row per record from the archives committed by ``write_archives``, or those listed in ``files.file``.

    Each file is streamed by one task. HTTP blocks are split into ``start_line``, header ``fields`` and ``payload``,
    and WARC field blocks are parsed into ``fields``. Field names are lowercased. Other blocks go into ``payload``.
    """
    files = (
        task_files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
        if files is None
        else files
    )
    source = SharedFolder(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            for _, rows in groupby(_read_record_rows(source, name), itemgetter(0)):
                yield pa.RecordBatch.from_pylist([row for _, row in rows], schema)

    return map_batches(
        files.select("file").repartition(max(files.count(), 1)),
        read_files,
        RECORD_SCHEMA,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response or revisit: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Each record is nested as a struct of all input columns, so drop or hash the payload first if it is not needed.
    Links are followed in both directions. Missing requests or metadata produce an empty array, and an orphaned request
    or metadata record produces a row with a null ``response``. Records are deduplicated by id; those with a null id
    or any other record type are ignored.
    """
    type_col = col("record_type")
    record_id = col("record_id")
    valid_records = materialize(
        records.where(
            type_col.isin(*_RESPONSE_RECORD_TYPES, "request", "metadata")
            & record_id.isNotNull()
        )
    )
    nested = valid_records.select(
        "record_id", "record_type", struct("*").alias("record")
    )
    requests_and_metadata = nested.where(
        ~type_col.isin(*_RESPONSE_RECORD_TYPES)
    ).dropDuplicates(["record_id"])
    parts = requests_and_metadata.join(
        _resolve_capture_ids(valid_records), "record_id", "left"
    )
    parts = parts.unionByName(
        nested.where(type_col.isin(*_RESPONSE_RECORD_TYPES)), allowMissingColumns=True
    )

    def collect_sorted_records(record_type: str) -> Column:
        collected = collect_list(when(type_col == record_type, col("record")))
        return array_sort(
            collected,
            lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    return parts.groupBy(coalesce("capture_id", "record_id").alias("capture_id")).agg(
        F.first(
            when(type_col.isin(*_RESPONSE_RECORD_TYPES), col("record")),
            ignorenulls=True,
        ).alias("response"),
        collect_sorted_records("request").alias("requests"),
        collect_sorted_records("metadata").alias("metadata"),
    )


def with_originals(captures: DataFrame, original: Column) -> DataFrame:
    """Add an ``original`` column by evaluating the given expression on the capture each revisit refers to.

    The column is null for non-revisits and when the referenced capture is missing.
    """
    materialized = materialize(captures)
    responses = materialized.where(col("response.record_type") == "response")
    originals = responses.select(
        col("capture_id").alias("_target"), original.alias("original")
    )
    revisits = materialized.select(
        "capture_id", col("response.refers_to").alias("_target")
    ).dropna()
    resolved = salted_join(revisits, originals, ["_target"], col("capture_id"))
    return materialized.join(resolved.drop("_target"), "capture_id", "left")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each linked request or metadata record to its ``capture_id``."""
    is_response = col("record_type").isin(*_RESPONSE_RECORD_TYPES)
    links = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("other")
    )
    response_links = links.where(is_response).select(
        col("other").alias("member"), col("record_id").alias("owner")
    )
    direct_links = response_links.union(
        links.where(~is_response).select("record_id", "other")
    ).distinct()
    # A metadata record may reference the request instead of the response, so follow one more hop.
    second_hop = direct_links.toDF("owner", "next_owner")
    resolved = direct_links.join(second_hop, "owner", "left").select(
        "member", coalesce("next_owner", "owner")
    )
    return resolved.toDF("record_id", "capture_id").distinct()


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each capture with a duplicate payload to the ``original`` capture and its url."""
    deduped = materialize(captures.distinct())
    first = F.min(struct(isnull("page_id").alias("no_id"), "page_id", "capture", "url"))
    duplicates = (
        deduped.groupBy("digest")
        .agg(first.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    matched = salted_join(deduped, duplicates, ["digest"], col("capture"))
    return matched.where(col("capture") != col("original.capture")).select(
        "capture", "original"
    )


def _build_transaction_records(page: dict, date: str) -> list[bytes]:
    uri = _target_uri(page["url"])
    original = page["original"]
    host, _, path = uri.partition("://")[2].partition("#")[0].partition("/")
    link = ("WARC-Concurrent-To", _record_id(page["capture"], "response"))

    def build_record(
        role: str,
        warc_type: str,
        content_type: str,
        block: bytes,
        *extra: tuple[str, str],
    ) -> bytes:
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", _record_id(page["capture"], role)),
            ("WARC-Date", date),
        ]
        return format_record(
            [*fields, ("WARC-Target-URI", uri), *extra, ("Content-Type", content_type)],
            block,
        )

    request = _format_http_head(f"GET /{path} HTTP/1.1", [("Host", host)])
    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(page["payload"])),
    ]
    response = _format_http_head("HTTP/1.1 200 OK", headers) + (
        b"" if original else page["payload"]
    )
    payload_fields = [("WARC-Payload-Digest", f"sha256:{page['digest']}")]
    if original:
        payload_fields += [
            (
                "WARC-Profile",
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
            ("WARC-Refers-To", _record_id(original["capture"], "response")),
            ("WARC-Refers-To-Target-URI", _target_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
    response_type = "revisit" if original else "response"
    return [
        build_record(
            "request", "request", "application/http; msgtype=request", request, link
        ),
        build_record(
            "response",
            response_type,
            "application/http; msgtype=response",
            response,
            *payload_fields,
        ),
        build_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            format_fields([("page-id", page["page_id"])]),
            link,
        ),
    ]


def _format_http_head(start_line: str, headers: list[tuple[str, object]]) -> bytes:
    return start_line.encode() + LINE_END + format_fields(headers) + LINE_END


def _record_id(capture: str, role: str) -> str:
    """Build a version 8 (custom) UUID from the capture hash, encoding the record's role in the variant digit."""
    variant = {"request": "8", "response": "9", "metadata": "a"}[role]
    return f"<urn:uuid:{capture[:8]}-{capture[8:12]}-8{capture[13:16]}-{variant}{capture[17:20]}-{capture[20:]}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode whitespace and other URL characters that are not allowed in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _read_record_rows(folder: SharedFolder, name: str) -> Iterator[tuple[int, dict]]:
    """Yield (batch index, row) for each record in a file."""
    with folder.open(name) as file:
        position = 0
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if name.endswith(".gz") else file
        )
        for fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
            yield position // _BATCH_BYTES, {
                **_record_to_row(fields, block),
                "file": name,
            }
            position += len(block) + _RECORD_OVERHEAD_BYTES


def _record_to_row(fields: Fields, block: bytes) -> dict:
    header, start_line, head = dict(fields), None, b""
    content_type = header.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, _, block = block.partition(LINE_END * 2)
        first_line, _, head = head.partition(LINE_END)
        start_line = first_line.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        head, block = block, b""
    block_fields: dict[str, str] = {}
    for name, value in parse_fields(head):
        block_fields[name] = (
            f"{block_fields[name]}, {value}" if name in block_fields else value
        )
    return {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "payload_digest": header.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": block_fields,
        "payload": block,
    }
