"""Small test corpora. All text is synthetic, including the deliberately low-quality samples."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronscope.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
COMMON_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE four",
    "no break spaces\u0085stay\x1cinside\x00words",
    "Ünïcödé ÉCOLE école 漢字 \U0001f600 é İ",
    "line\nline\r\nline\n\n \nline\n",
    "x" * 70_000,
    "echo " * 40_000,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "size slice place shard slot copies repeats document payload node kept score digest _rank _right_doc_id"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, character: str = r"[^\x20\x09-\x0D]") -> list[str]:
    return re.findall(f"{character}+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    rng: random.Random, num_words: int, common_words: Sequence[str] = COMMON_WORDS
) -> str:
    """Generate random words, about a third of them from ``common_words``, with occasional full stops."""
    sampled_words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(4, 9)))
        )
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in sampled_words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows. The optional lang and source default to "en" and "web"."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()
