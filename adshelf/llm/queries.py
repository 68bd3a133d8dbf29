"""Predefined corpus queries over the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each query applies one operator to its input table. Tokenizer files are loaded from the ``TOKENIZER_DIR`` folder.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, length, sha2, struct

from adshelf.llm import language, mixing, packing, quality, token_counts, warc
from adshelf.llm.digest_index import DigestIndex
from adshelf.llm.documents import is_held_out
from adshelf.llm.jaccard import JaccardJoin
from adshelf.llm.neighbours import PartitionIndex
from adshelf.llm.token_store import TokenStore
from adshelf.sources.files import join_path
from adshelf.sources.scratch import create_scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def train_quality_model(docs: DataFrame, sf_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the 25% holdout set."""
    return quality.fit_quality(
        docs, read_table(docs.sparkSession, sf_dir, "labels").filter(~is_held_out())
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. Return one row per chunk, with a checksum instead of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(BYTE_BPE)
    )
    return packing.pack_chunks(chunks.drop("ids"))


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read them back. Return one row per capture, with revisits resolved."""
    folder = output or create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    summary = struct(
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records = warc.read_records(spark, folder).withColumn("payload", summary)
    page_id = get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id")
    captures = warc.with_originals(
        warc.assemble_captures(records), struct(page_id, "response.payload")
    )
    payload = coalesce("original.payload", "response.payload")
    return captures.select(
        page_id,
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "response.record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to seekable files and read them back. Return one row per document."""
    store = TokenStore(spark, output or create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(BYTE_BPE)
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.8."""
    return (
        JaccardJoin(read_table(spark, sf_dir, "documents")).components().drop("row_key")
    )


def exact_duplicates(
    spark: SparkSession, sf_dir: str, index: str | None = None
) -> DataFrame:
    """Flag the document to keep in each group of exact duplicates. With ``index``, also check against earlier runs."""
    return (
        DigestIndex(spark, index)
        .admit(read_table(spark, sf_dir, "documents"))
        .drop("row_key")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the full table for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return PartitionIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words sampled per document for source weights 3, 1, 2, ... and a budget of 150% of the corpus."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents")).drop("row_key")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on all but the 25% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    scores = quality.score_quality(docs, train_quality_model(docs, sf_dir))
    return scores.select("doc_id", is_held_out(), "score", "predicted")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and SentencePiece tokens in each document, and flag those with more than 4,096 tokens."""
    return token_counts.count_tokens(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(PIECE_BPE)
    )
