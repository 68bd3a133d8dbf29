"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table that is bucketed and sorted by digest. Each batch is reduced to one row per digest and
repartitioned to match those buckets, so a sort-merge anti-join finds the new texts without shuffling the index.
With one file per bucket, the index does not need re-sorting either; ``absorb`` compacts an index back to that state.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from adshelf.llm import documents
from adshelf.llm.tasks import switched_on
from adshelf.operators.joins import salted_join
from adshelf.sources.files import exists, join_path, glob_paths, read_text, write_text
from adshelf.sources.scratch import materialize, create_scratch_folder

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Lets the planner rely on the sort order of single-file buckets.
_SORTED_SCAN_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def text_digest() -> Column:
    """Return the SHA-256 of the text with each ASCII whitespace run collapsed to one space, without trimming."""
    return unhex(
        sha2(regexp_replace(documents.text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """An index that maps the digest of every ingested text to the id it was first ingested with.

    The index is stored in ``folder`` and needs no metastore; without a folder it lasts as long as the application.
    ``buckets`` is fixed at creation and defaults to the number of shuffle partitions. Concurrent writers are not
    supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        folder = str(folder or create_scratch_folder(spark, "digests"))
        layout_path = join_path(folder, "layout.json")
        if exists(spark, layout_path):
            self.buckets = int(json.loads(read_text(spark, layout_path))["buckets"])
        else:
            self.buckets = int(
                buckets or spark.conf.get("spark.sql.shuffle.partitions")
            )
            write_text(spark, join_path(folder, "digests", "_CREATED"), "")
            write_text(spark, layout_path, json.dumps({"buckets": self.buckets}))
        (self._location,) = glob_paths(spark, join_path(folder, "digests"))

    def entries(self) -> DataFrame:
        """Return the current ``digest`` and ``keep_id`` pairs."""
        with self._as_table() as table:
            return self.spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, docs: DataFrame, increments: int = 2) -> DataFrame:
        """Add a batch's new texts to the index and return the deduplication result for each row.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with that text), ``kept``,
        ``text_sha256`` and ``row_key``. An already indexed text keeps its id; a new text takes the smallest id among
        its rows, nulls last. At most one row is kept per id and text. The operation is idempotent: retrying a batch,
        for example after a failure, adds no duplicate entries and returns the same results.

        The batch is appended in ``increments`` of ascending ids, each checked against the previous ones. More
        increments mean smaller shuffles and less to rewrite after a failure; they do not affect the results.
        """
        digest = text_digest().alias("digest")
        row_id = monotonically_increasing_id().alias("serial")
        rows = materialize(
            docs.select(documents.doc_id(), documents.row_key("text"), digest, row_id)
        )
        bounds = rows.approxQuantile(
            "doc_id", [step / increments for step in range(increments)], 0.01
        )[1:]
        increment = sum(
            (
                coalesce(col("doc_id") > bound, lit(True)).cast("int")
                for bound in bounds
            ),
            lit(0),
        )
        for step in range(len(bounds) + 1):
            candidates = (
                rows.filter(increment == step)
                .groupBy("digest")
                .agg(F.min("doc_id").alias("keep_id"))
            )
            # Materialize so Spark cannot push the anti-join below the aggregation that deduplicates hot keys.
            self._append(materialize(candidates))

        first_row_id = F.min(
            struct(isnull("doc_id"), "doc_id", "row_key.fingerprint", "serial")
        )["serial"]
        groups = rows.groupBy("digest").agg(
            first_row_id.alias("first"), count("*").alias("group_size")
        )
        indexed_groups = groups.join(self.entries().hint("merge"), "digest")
        return salted_join(rows, indexed_groups, ["digest"], col("serial")).select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                (col("serial") == col("first"))
                & col("doc_id").eqNullSafe(col("keep_id"))
            ).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return its deduplicated rows with all their columns."""
        retained_keys = (
            self.admit(docs).filter("kept").select("row_key", lit(1).alias("copies"))
        )
        return documents.replicate_selected_rows(
            docs, documents.row_key("text"), retained_keys
        )

    def absorb(self, other: "DigestIndex") -> None:
        """Merge in the entries of another index without modifying it. On conflict, this index's id is kept.

        Every increment adds a file to each bucket. To compact an index, merge it into a new one, which gets one
        sorted file per bucket and may use any bucket count. Retrying after a failure adds only the missing entries.
        """
        self._append(other.entries())

    def _append(self, candidates: DataFrame) -> None:
        new_entries = self.unseen(candidates.repartition(self.buckets, "digest"))
        with self._as_table() as table, switched_on(self.spark, _SORTED_SCAN_CONF):
            new_entries.write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register an external table, since bucketing needs the catalog. Dropping it keeps the files."""
        table = f"digest_index_{uuid.uuid4().hex}"
        location = json.dumps(self._location)
        self.spark.sql(
            f"""CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {location}"""
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
