"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive, so unchanged documents are never reread: an insert adds a document's counts, a delete subtracts
them, and an update does both. A commit processes only its own batch, plus one pass over the totals.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.literals import string_literal
from patronscope.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder, TokenizerFile
from patronscope.llm.words import rechunk_batches, map_texts, words_sql
from patronscope.operators.groups import aggregate
from patronscope.runtime import observe_metrics, create_small_df
from patronscope.sources.files import list_names, read_marker, write_marker

GROUP_KEYS = ["source", "lang", "tokenizer_version"]
MEASURES = ["documents", "tokens", "text_bytes"]
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint, text_bytes bigint"

_METADATA_COLUMNS = [
    "doc_id",
    "source",
    "lang",
    "bigint(coalesce(octet_length(text), 0)) AS text_bytes",
]


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``text_bytes``, ``tokenizer_version`` and ``tokens``.

    Null text has zero tokens. Store the result: deleting or updating a document later requires its counts, not its
    text. Texts are never truncated, and other columns are ignored.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in rechunk_batches(batches, limit=ENCODING_CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer)
            _, offsets = encoder.encode(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "tokens", pa.array(np.diff(offsets))
            )

    version_expr = f"{string_literal(tokenizer.version)} AS tokenizer_version"
    texts_df = documents.selectExpr(
        *_METADATA_COLUMNS, version_expr, "string(text) AS text"
    )
    return map_texts(
        texts_df,
        count_partition_tokens,
        texts_df.drop("text").selectExpr("*", "0L AS tokens").schema,
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Like :func:`count_tokens`, but tokenize on whitespace and use ``words`` as the tokenizer version."""
    word_count_expr = f"bigint(size({words_sql('text')})) AS tokens"
    return documents.selectExpr(
        *_METADATA_COLUMNS, "'words' AS tokenizer_version", word_count_expr
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Build insert deltas from per-document counts. Combine deltas with ``union``."""
    return _to_signed_deltas(counts_df, 1)


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build delete deltas from the counts that the documents were inserted with."""
    return _to_signed_deltas(counts_df, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. A document's source, language or version may also change."""
    return build_delete_deltas(before).union(inserted(after))


class TokenLedger:
    """File-based store of token totals. Supports a single writer only.

    A commit writes its net delta and the new totals under a unique ID, then a numbered commit marker that points to
    them. Data is visible only once its marker exists, so a crash at any point leaves the last committed totals
    intact, and a batch is always safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply the deltas unless ``batch_id`` is already committed, and return whether they were applied.

        Null is a valid source, language or version, and a null count is treated as 0. Rows are not deduplicated.
        An empty batch is committed as a no-op. A group is dropped when its last document is deleted. A batch that
        subtracts counts a group does not have raises ``ValueError`` and is not committed.
        """
        markers = self._markers()
        batch_hash = _hash_batch_id(batch_id)
        if any(marker.endswith(batch_hash) for marker in markers):
            return False
        commit_id = uuid.uuid4().hex
        _aggregate_deltas(deltas_df).write.parquet(f"{self.folder}/changes/{commit_id}")
        totals_df, observation = observe_metrics(
            _aggregate_deltas(self.totals().union(self._table("changes", commit_id))),
            impossible="count_if(documents <= 0 OR tokens < 0 OR text_bytes < 0)",
        )
        totals_df.write.parquet(f"{self.folder}/totals/{commit_id}")
        if num_invalid_groups := observation.get["impossible"]:
            raise ValueError(
                f"Batch {batch_id!r} withdraws counts that {num_invalid_groups} groups do not hold."
            )
        write_marker(
            self.spark,
            f"{self.folder}/commits/{len(markers):012d}-{batch_hash}",
            commit_id,
        )
        return True

    def totals(self, after: str | int | None = None) -> DataFrame:
        """Return ``documents``, ``tokens`` and ``text_bytes`` per group as of batch ``after`` or the latest commit."""
        if after is not None:
            return self._table("totals", self._name_of(after))
        if markers := self._markers():
            return self._table("totals", self._name_in(markers[-1]))
        return create_small_df(self.spark, [], TOTALS_SCHEMA)

    def net_change(self, batch_id: str | int) -> DataFrame:
        """Return the net delta per group for a committed batch."""
        return self._table("changes", self._name_of(batch_id))

    def _markers(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/commits", r"\d{12}-[0-9a-f]{32}")

    def _name_in(self, marker: str) -> str:
        return read_marker(self.spark, f"{self.folder}/commits/{marker}")

    def _name_of(self, batch_id: str | int) -> str:
        for marker in self._markers():
            if marker.endswith(_hash_batch_id(batch_id)):
                return self._name_in(marker)
        raise KeyError(f"Batch {batch_id!r} has not been committed.")

    def _table(self, kind: str, commit_id: str) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self.folder}/{kind}/{commit_id}"
        )


def with_subtotals(totals_df: DataFrame) -> DataFrame:
    """Cube each tokenizer version's totals by source and language. ``level`` identifies the grouping set."""
    sum_exprs = {name: f"sum({name})" for name in MEASURES}
    grouping_sets = "array('source and lang', 'source', 'lang', 'all')"
    exploded_df = totals_df.selectExpr("*", f"explode({grouping_sets}) AS level")
    key_exprs = [
        f"if(contains(level, '{name}'), {name}, NULL) AS {name}"
        for name in ("source", "lang")
    ]
    return aggregate(
        exploded_df, ["tokenizer_version", "level", *key_exprs], **sum_exprs
    )


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    delta_exprs = [
        f"{sign} * bigint(coalesce({name}, 0)) AS {name}"
        for name in ("tokens", "text_bytes")
    ]
    return counts_df.selectExpr(
        *[f"string({key}) AS {key}" for key in GROUP_KEYS],
        f"{sign}L AS documents",
        *delta_exprs,
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    summed_df = aggregate(
        deltas_df, GROUP_KEYS, **{name: f"sum({name})" for name in MEASURES}
    )
    return summed_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


def _hash_batch_id(batch_id: str | int) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
