"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is represented as a set of positional word shingles. A document span that contains a
fraction t of a window's m shingles must contain at least one of any m - ceil(t m) + 1 of them. Only that many, the
rarest in the corpus, are therefore indexed and joined with the document shingles. A match determines the window's
alignment; if the window fits in the document at that position, all its shingles are verified.

The benchmark is the broadcast side of this join and is split into size-bounded blocks, so documents are searched
without a shuffle. Only hits from blocks after the first have to be joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline

from patronscope.llm.ordering import (
    range_partition_and_sort,
    with_exclusive_prefix_sums,
)
from patronscope.llm.window_index import WindowIndex
from patronscope.llm.words import rechunk_batches, map_texts
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import materialize

# Bytes of benchmark data to index and broadcast at a time. Each block requires two passes over the corpus.
BLOCK_BYTES = 2**23

_ITEM_BYTES = "octet_length(text) + coalesce(octet_length(item_id), 0) + 8L"
_HITS_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches
    where at least a ``containment`` fraction of its shingles appear at the same relative positions; 1 requires an
    exact match. A document is contaminated if matches cover at least one word and ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    containment: float = 1.0
    min_hit_percent: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Match each document against all windows of the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``contaminated``, the distinct
    ``item_ids`` as sorted strings, and the matched ``spans`` as word offsets ``[start, end)``, with overlaps merged.

    Null text in either table is treated as empty. Items with a null id still match but are omitted from ``item_ids``.
    Duplicate rows get the same result, and ids may be null or non-unique. An empty benchmark produces no matches, and
    empty input produces empty output. Texts are never truncated, and other columns are ignored.
    """
    hits = _with_hits(
        documents.selectExpr("doc_id", "string(text) AS text"), benchmark, rule
    )
    return hits.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    hits = _with_hits(
        documents.selectExpr("struct(*) AS document", "string(text) AS text"),
        benchmark,
        rule,
    )
    return hits.filter("NOT contaminated").select("document.*")


def _with_hits(
    df: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Replace each row's ``text`` with its hits across all benchmark blocks and a ``contaminated`` flag."""
    if rule.window_words < 1 or not 0 < rule.containment <= 1:
        raise ValueError(
            "A window needs a word, and the containment must be above 0 and at most 1."
        )
    block_hits = (
        _probe_block(df, items, rule) for items in _iter_benchmark_blocks(benchmark)
    )
    merged_hits = next(block_hits)
    extra_hits = (
        hits.filter("size(spans) > 0").select("digest", "item_ids", "spans")
        for hits in block_hits
    )
    if materialized := [materialize(hits, columnar=True) for hits in extra_hits]:
        merged_hits = _merge_hits(merged_hits, reduce(DataFrame.union, materialized))
    hit_counts = merged_hits.selectExpr(
        *merged_hits.drop("digest", "item_ids").columns,
        "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
    )
    return hit_counts.selectExpr(
        "*",
        f"n_hit > 0 AND 100 * n_hit >= {rule.min_hit_percent} * n_words AS contaminated",
    )


def _merge_hits(hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    """Add hits from other blocks and merge overlapping spans.

    Starts and ends are sorted independently, so any gap lies between an end and the next start.
    """
    agg_exprs = {
        f"added_{name}": f"flatten(collect_set({name}))"
        for name in ("item_ids", "spans")
    }
    other_columns = hits.drop("item_ids", "spans").columns
    joined = with_group_values(
        hits, aggregate(extra_hits, ["digest"], **agg_exprs), ["digest"], "left"
    ).selectExpr(
        *other_columns,
        "item_ids || coalesce(added_item_ids, array()) AS item_ids",
        *[
            f"sort_array(spans.{bound} || coalesce(added_spans.{bound}, array())) AS {bound}s"
            for bound in ("start", "end")
        ],
    )
    starts_sql = (
        "filter(starts, (start, at) -> (start < get(ends, at - 1)) IS NOT TRUE)"
    )
    ends_sql = "filter(ends, (reach, at) -> (get(starts, at + 1) < reach) IS NOT TRUE)"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (start, reach) -> named_struct('start', start, 'end', reach)) AS spans"
    return joined.selectExpr(*other_columns, "item_ids", spans_sql)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, each exceeding ``BLOCK_BYTES`` by at most its last item."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    total_bytes = items.selectExpr(f"coalesce(sum({_ITEM_BYTES}), 0)").first()[0]
    if total_bytes <= BLOCK_BYTES:
        yield items.toArrow()
        return
    ordered = with_exclusive_prefix_sums(
        range_partition_and_sort(items, ["text"]), bytes_before=_ITEM_BYTES
    )
    ordered = materialize(
        ordered.selectExpr(*items.columns, f"bytes_before DIV {BLOCK_BYTES} AS block"),
        columnar=True,
    )
    for block in range(total_bytes // BLOCK_BYTES + 1):
        if len(items := ordered.filter(f"block = {block}").drop("block").toArrow()):
            yield items


def _count_corpus_shingles(texts: DataFrame, index: WindowIndex) -> np.ndarray:
    """Return the corpus frequency of each shingle in the block's index."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(index.shingle_count, np.int64)
        for chunk in rechunk_batches(batches):
            np.add.at(counts, index.shingles_in(chunk["text"]), 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    totals = aggregate(partial_counts, ["shingle"], count="sum(count)").toArrow()
    counts = np.zeros(index.shingle_count, np.int64)
    counts[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _probe_block(df: DataFrame, items: pa.Table, rule: ContaminationRule) -> DataFrame:
    """Replace each row's ``text`` with its ``digest`` and its hits against one benchmark block."""
    index = WindowIndex(items, rule.window_words, rule.containment)
    prefixes = index.prefixes(_count_corpus_shingles(df, index))

    @arrow_udf(_HITS_SCHEMA)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        results = [
            index.search(chunk["text"], prefixes)
            for chunk in rechunk_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Wrap the UDF in a generator so it is evaluated once, however many downstream columns and filters reference it.
    hits = inline(array(benchmark_hits("text")))
    return df.select(
        *df.drop("text").columns, expr("unhex(sha2(text, 256)) AS digest"), hits
    )
