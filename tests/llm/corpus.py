"""Helpers for building small test corpora. All text, including the malformed samples, is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces   and a tail  ",
    "it's 42!! isn't\n\n\nit \n done",
    "<|endoftext|> a <|endoftext|>b\xa0 <s>c</s> <unk>",
    "nul\x00byte and\x1cseparator \x85 line   gap 　 wide",
    "ÉÀÜ ñu n\N{COMBINING TILDE}u 日本語のテキスト \N{GRINNING FACE}\N{GRINNING FACE} ▁mark",
    "a" * 5000,
    " " * 700 + "late",
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """copies digest ids label length node offset origin part piece rank row row_key salt score sequence_id
serial shard share size start target vector keep_id kept capture payload held_out lang_pred n_tokens a.b""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, language[, source]]) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ren tu sha vo pel di an",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_rows(seed: int = 0, n_regular: int = 60) -> list[tuple]:
    """Generate rows with regular, edge-case and very long text, plus a duplicate row, a duplicate id and a null id."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[generate_text(rng, rng.randint(1, 300)) for _ in range(n_regular)],
    ]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "another text under a used id"),
        (None, "a text without an id"),
    ]


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
