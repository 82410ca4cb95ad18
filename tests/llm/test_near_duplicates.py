"""Tests for MinHash signatures, connected components and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patronscope import runtime
from patronscope.llm import components, near_duplicates, queries, queries_sql
from patronscope.llm.minhash import MinHash
from patronscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from patronscope.operators import groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def shingles(text):
    tokens = words(lowercase_ascii(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_expected_groups(documents):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
        > 0
    ]
    labels = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in documents
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = rng.choice(["the", "of", str(rng.random())])
    return " ".join(tokens)


@pytest.mark.parametrize("length", [8, 24, 404])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(length):
    minhash, rng = MinHash(), random.Random(length)
    probes, similarities = minhash.probe_table(), []
    for _ in range(200):
        tokens = [str(rng.random()) for _ in range(length)]
        shingle_sets = minhash.sets(
            pa.array([" ".join(tokens), " ".join(tokens[(length - 4) // 4 :])])
        )
        first, second = (
            minhash.signature(shingle_set, probes) for shingle_set in shingle_sets
        )
        assert set(first) <= set(shingle_sets[0]) and set(minhash.buckets(first)) & set(
            minhash.buckets(second)
        )
        similarities.append((first == second).mean())
    assert (
        np.mean(similarities) == pytest.approx(0.75, abs=0.01)
        and np.std(similarities) < 0.045
    )


def test_connected_components_labels_long_chains_with_min_node(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *[(nodes[200], node) for node in nodes[200:]],
        *zip(nodes, nodes[1:9]),
    ]
    components_df = components.connected_components(
        runtime.create_small_df(spark, edges, "node bigint, other bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, label)
            for node, label in find_connected_components(nodes, edges).items()
            if node != label
        ],
    )


def test_sample_groups_match_all_pairs_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.duplicate_groups(spark, sample_dir), expected)
    assert not all(is_kept for *_, is_kept in expected)


@pytest.mark.parametrize(
    "broadcast_rows", [100_000, 30], ids=["broadcast joins", "salted joins"]
)
def test_finds_duplicate_pairs_when_neither_matches_bucket_representative(
    spark, spread_out, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", broadcast_rows)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 40)
    monkeypatch.setattr(near_duplicates, "SPOKES_PER_TASK", 20)
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 16)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(150)]
    texts += (
        [apply_random_edits(rng, text, 1) for text in texts[:40]]
        + edit_chain
        + [base_text.upper()] * 60
    )
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 6))}" for _ in range(60)
    ]
    documents = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, documents)),
        compute_expected_groups(documents),
    )


def test_handles_edge_cases_and_similarity_threshold_boundary(spark):
    at_threshold = ["a b c d e f g h", "A  b\tc\nd e f g"]
    below_threshold = ["p q r s t u v", "p q r s t u"]
    documents = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *at_threshold,
                *below_threshold,
                "ÉCOLE",
                "école",
            ]
        ),
        (3, "one"),
        (0, None),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, [*documents, (None, "one")])
    )
    expected = compute_expected_groups(documents)
    assert_same_rows(
        find_near_duplicate_groups(corpus), [*expected, (None, 1, None, True)]
    )

    retained_ids = {None, *[doc_id for doc_id, *_, is_kept in expected if is_kept]}
    assert_same_rows(
        drop_near_duplicates(corpus),
        {row for row in corpus.collect() if row.doc_id in retained_ids},
    )


def test_empty_corpus_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []
