"""Tests for minimax sharding, which minimizes the size of the largest shard."""

import random
import zlib
from functools import cache

import pytest

from patronscope.llm import queries, sharding
from patronscope.llm.sharding import assign_shards, write_shards
from patronscope.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def compute_optimal_max_shard_size(sizes, num_shards):
    """Compute the smallest possible maximum shard size by dynamic programming over all split points."""

    @cache
    def min_max_size(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_max_size(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_max_size(0, num_shards)


def assert_contiguous_slots(sharded_pdf):
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        (random.Random(0).choices([1, 5, 40, 300], k=150), 8),
        ([*[7] * 30, 900, *[7] * 50], 6),
        ([4] * 9, 8),
        ([0, 3, 0, 0, 3, 0], 2),
        ([5, 1], 4),
        ([5, 1], 1),
    ],
    ids=["mixed", "one giant", "ties", "empty groups", "too few groups", "one shard"],
)
def test_minimizes_max_shard_size(spark, spread_out, monkeypatch, sizes, shards):
    monkeypatch.setattr(sharding, "PAGES_HELD", 9)
    input_rows = [
        (topic, offset, min(size - offset, 10))
        for topic, size in enumerate(sizes)
        for offset in range(0, size or 1, 10)
    ]
    input_df = create_small_df(
        spark, input_rows, "topic int, no int, weight int"
    ).repartition(4)
    sharded_pdf = (
        assign_shards(input_df, shards, "topic", "weight", "no")
        .toPandas()
        .sort_values(["topic", "no"])
    )
    assert len(sharded_pdf) == len(input_rows)
    assert sharded_pdf.groupby(
        "shard"
    ).weight.sum().max() == compute_optimal_max_shard_size(sizes, shards)
    assert list(sharded_pdf.shard.unique()) == list(
        range(min(shards, sum(size > 0 for size in sizes)))
    )
    assert list(zip(sharded_pdf.shard, sharded_pdf.slot)) == sorted(
        zip(sharded_pdf.shard, sharded_pdf.slot)
    )
    assert sharded_pdf.groupby("topic").shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


def test_write_shards_preserves_edge_cases_and_colocates_duplicates(
    spark, spread_out, tmp_path
):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "copy")] * 60,
        *[(i, "copy") for i in range(60, 90)],
        (None, "no id"),
    ]
    corpus = with_conflicting_columns(make_documents_df(spark, documents))
    write_shards(assign_shards(corpus, 3), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard", "slot"), corpus.drop("shard", "slot"))
    assert written_df.where("text = 'copy'").select("shard").distinct().count() == 1
    assert_contiguous_slots(written_df.toPandas())


def test_sample_corpus_splits_into_eight_balanced_shards(spark, sample_dir):
    layout_df = queries.shard_layout(spark, sample_dir)
    texts = [
        (row.doc_id, row.text.encode())
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(layout_df.drop("shard", "slot"), expected)
    layout_pdf = layout_df.toPandas()
    shard_sizes = layout_pdf.groupby("shard")["size"].sum()
    max_group_size = layout_pdf.groupby("text_crc32")["size"].sum().max()
    assert (
        list(shard_sizes.index) == list(range(8))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= max_group_size
    )
    assert_contiguous_slots(layout_pdf)


def test_empty_corpus_returns_no_shards(spark):
    assert rows(assign_shards(make_documents_df(spark, []), 8)) == []
