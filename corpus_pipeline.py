"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema, so extra
columns pass through. Empty input produces empty output. See the individual operators for edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from adshelf.llm import mixing, packing, quality, queries
from adshelf.llm.digest_index import DigestIndex
from adshelf.llm.jaccard import JaccardJoin
from adshelf.session import build_session
from adshelf.sources.files import exists, join_path, write_text
from adshelf.sources.formats import write_table
from adshelf.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is treated as empty."""
    return quality.drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return DigestIndex(spark).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are not clustered."""
    return JaccardJoin(docs).drop_near_copies()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, using each document at most twice and preserving its id.

    Documents with no words are dropped.
    """
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into chunks of 16-bit ids and pack them into 2,048-token sequences. Duplicate rows are kept."""
    return packing.pack_chunks(
        packing.tokenize_and_chunk(
            docs, queries.resolve_tokenizer_path(queries.BYTE_BPE), id_bytes=2
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to a folder named for the stage.

    Rerunning with the same ``output`` resumes after the last completed stage. If ``output`` is omitted, results
    are stored in the shared checkpoint folder for the lifetime of the application.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, output)
    for name, stage in STAGES:
        stage_dir = workspace.path(name)
        if not exists(spark, marker := join_path(stage_dir, "_COMPLETE")):
            write_table(stage(spark, docs, sf_dir), stage_dir)
            write_text(spark, marker, "")
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the results of the stages; name it again to resume",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
