"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from patronscope.llm import queries
from patronscope.llm.mixing import round_robin_weights, fit_mix, weights_by_name
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def compute_expected_targets(sizes, scale=1.5, max_copies=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = scale * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in uncapped_weights
                if allocations[source] > max_copies * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan, corpus):
    plan_rows, sizes = plan.collect(), Counter()
    expected = [
        (row.doc_id, row.source, len(words(row.text))) for row in corpus.collect()
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], expected
    )
    for _, source, size in expected:
        sizes[source] += size
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        max_group_size = max(
            size * count
            for (_, size), count in Counter(
                (r.doc_id, r.size) for r in source_rows
            ).items()
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_group_size / 2 + 1
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )


def test_sample_sources_reach_their_targets(spark, sample_dir):
    assert_meets_targets(
        queries.source_mix(spark, sample_dir),
        queries.read_table(spark, sample_dir, "documents"),
    )


def test_edge_case_plan_is_partition_independent_and_matches_output(spark, spread_out):
    rng = random.Random(0)
    sources = ["web", "web", "web", None, "", "Z", "￿", "\U0001f600"]
    documents = [
        (i, "w " * rng.choice([3, 3, 20, i]), None, rng.choice(sources))
        for i in range(300)
    ]
    documents += [
        (300 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        *documents[:20],
        (None, "no id here", "en", "Z"),
        (999, None, "en", "silent"),
    ]
    corpus = with_conflicting_columns(make_documents_df(spark, documents))
    mix = fit_mix(corpus, **queries.MIX_CONFIG)
    plan = mix.plan()
    assert_meets_targets(plan, corpus)
    assert rows(
        fit_mix(
            make_documents_df(spark, documents[::-1], partitions=7),
            **queries.MIX_CONFIG,
        ).plan()
    ) == rows(plan)

    copies_by_id = dict(plan.select("doc_id", "copies").collect())
    assert_same_rows(
        mix.apply(corpus),
        [row for row in corpus.collect() for _ in range(copies_by_id[row.doc_id])],
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rounds_copies_separately_for_distinct_texts_with_same_id(spark, doc_id):
    corpus = make_documents_df(
        spark, [(doc_id, f"text number {i}") for i in range(100)]
    )
    mix = fit_mix(corpus, **queries.MIX_CONFIG)
    assert rows(mix.plan().groupBy("copies").count()) == [(1, 50), (2, 50)]
    assert mix.apply(corpus).count() == 150


def test_rates_follow_exponential_tilt_and_exclude_unlisted_sources(spark):
    documents = [(i, "w " * (i // 3 + 1), "en", "abc"[i % 3]) for i in range(90)]
    plan = (
        fit_mix(
            make_documents_df(spark, documents),
            weights_by_name({"a": 1, "b": 9}),
            max_copies=4,
        )
        .plan()
        .toPandas()
    )
    assert plan.groupby("source").target.first().to_dict() == pytest.approx(
        {"a": 139.5, "b": 1255.5, "c": 0}
    )
    assert not plan[plan.source == "c"].copies.any() and plan.rate.max() == 4
    for source in "ab":
        uncapped = plan[(plan.source == source) & (plan.rate < 4)]
        assert np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12


def test_targets_are_capped_by_max_copies(spark):
    mix = fit_mix(
        make_documents_df(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")]),
        round_robin_weights([1]),
        scale=9,
    )
    assert rows(mix.plan().select("doc_id", "target", "copies")) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
    ]


def test_empty_corpus_returns_empty_plan(spark):
    assert (
        rows(fit_mix(make_documents_df(spark, []), **queries.MIX_CONFIG).plan()) == []
    )
