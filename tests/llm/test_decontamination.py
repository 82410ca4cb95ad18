"""Tests for benchmark contamination detection, using synthetic benchmark items."""

import math
import random

import pytest

from patronscope import runtime
from patronscope.llm import decontamination, queries, queries_sql, window_index
from patronscope.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from patronscope.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def compute_expected_hits(text, items, rule):
    """Compute expected hits by comparing every benchmark window with every position in the text."""

    def tokenize(text):
        return words(lowercase_ascii(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

    def is_match(window, passage):
        positions = range(len(window) - min(len(window), 3) + 1)
        return sum(
            window[p : p + 3] == passage[p : p + 3] for p in positions
        ) >= math.ceil(rule.containment * len(positions))

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in [
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ]:
        width = min(len(item), rule.window_words)
        for window in (
            item[start : start + width] for start in range(len(item) - width + 1)
        ):
            for start in range(len(doc_words) - width + 1):
                if is_match(window, doc_words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(doc_words),
        sorted(map(str, matched_ids - {None})),
    )


def assert_hits_match_reference(spark, documents, items, rule=ContaminationRule()):
    corpus = with_conflicting_columns(make_documents_df(spark, documents))
    benchmark = create_small_df(spark, items, BENCHMARK_SCHEMA)
    hits_df = find_contamination(
        corpus, with_conflicting_columns(benchmark), rule
    ).drop("spans")
    assert_same_rows(
        hits_df,
        [
            (doc_id, *compute_expected_hits(text, items, rule))
            for doc_id, text in documents
        ],
    )


def test_sample_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.BENCHMARK_OVERLAP_SQL)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
    assert any(row[2] for row in expected)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(8, 0.5)], ids=["exact", "half"]
)
def test_small_vocabulary_hits_match_reference_across_blocks(
    spark, spread_out, monkeypatch, rule
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    monkeypatch.setattr(window_index, "CANDIDATES_AT_ONCE", 500)
    rng = random.Random(0)

    def make_text(length):
        return " ".join(rng.choices("abcde", [20, 10, 2, 1, 1], k=length))

    items = [
        *enumerate(map(make_text, [4, 6, 12, 13, 14, 20, 40] * 2)),
        (20, "e"),
        (21, "d c"),
        (22, "c c a"),
    ]
    texts = [
        make_text(rng.randint(0, 30)) + " " + rng.choice(items)[1][rng.choice([0, 2]) :]
        for _ in range(120)
    ]
    assert_hits_match_reference(spark, list(enumerate(texts)), items, rule)


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ONE"),
        (9, "two, three"),
        (10, "Two_three"),
        (10, "école 漢字"),
    ]
    items += [(11, "echo " * 14), (12, "four one"), (13, "ünïcödé")]
    assert_hits_match_reference(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "other"), (None, "two-three")],
        items,
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    documents = [
        (1, "pad " * 38 + "secret answer"),
        (2, "pad " * 39 + "secret answer"),
        (1, "clean"),
        (None, None),
    ]
    corpus = with_conflicting_columns(make_documents_df(spark, documents))
    benchmark = create_small_df(spark, [(7, "Secret answer")], BENCHMARK_SCHEMA)
    hits_df = (
        find_contamination(corpus, benchmark)
        .filter("n_hit > 0")
        .select("doc_id", "contaminated", "spans")
    )
    assert rows(hits_df) == [(1, True, ((38, 40),)), (2, False, ((39, 41),))]
    assert_same_rows(
        drop_contaminated(corpus, benchmark),
        corpus.filter(~corpus.text.eqNullSafe(documents[0][1])),
    )


@pytest.mark.parametrize(
    "block_bytes", [10, 1000], ids=["a block per item", "one block"]
)
def test_spans_and_flags_are_independent_of_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    corpus = make_documents_df(
        spark, [*[(1, "a b c d e f g h i")] * 2, (None, "c"), (2, "clean"), (3, None)]
    )
    benchmark = create_small_df(
        spark, enumerate(["a b c", "b", "c d", "e f", "i"]), BENCHMARK_SCHEMA
    )
    hits_df = (
        find_contamination(corpus, benchmark)
        .filter("contaminated")
        .select("n_hit", "spans")
    )
    assert rows(hits_df) == [(7, ((0, 4), (4, 6), (8, 9)))] * 2
    assert_same_rows(
        drop_contaminated(corpus, benchmark), corpus.filter("doc_id IS DISTINCT FROM 1")
    )


def test_drop_contaminated_avoids_shuffle_above_broadcast_limit(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 1)
    make_documents_df(
        spark, [(i % 5, "secret" if i else "clean") for i in range(30)]
    ).write.parquet(f"{tmp_path}/corpus")
    clean_df = drop_contaminated(
        spark.read.parquet(f"{tmp_path}/corpus"),
        create_small_df(spark, [(7, "secret")], BENCHMARK_SCHEMA),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert rows(clean_df.select("text")) == [("clean",)]


@pytest.mark.parametrize(
    ("listed", "items"),
    [([], [(1, "a")]), ([(1, "a b")], [])],
    ids=["corpus", "benchmark"],
)
def test_handles_empty_corpus_or_benchmark(spark, listed, items):
    assert_hits_match_reference(spark, listed, items)
