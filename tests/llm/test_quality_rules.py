"""Tests for quality rules based on distribution divergence. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from patronscope.llm import queries
from patronscope.llm.quality_rules import evaluate_quality, build_language_references
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows

GERMAN_STOP_WORDS = ["der", "die", "und", "den", "von", "zu", "das", "mit"]


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * repeated_word_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def assert_counts_match_reference(quality_df, corpus):
    expected = [
        (row.doc_id, *compute_expected_counts(row.text)) for row in corpus.collect()
    ]
    assert_same_rows(
        quality_df.drop("kept", "character_distance", "word_distance"), expected
    )


def jensen_shannon_distance(counts, reference):
    observed, reference = np.divide(counts, sum(counts)), np.array(reference)
    return np.sqrt(
        sum(
            (p[p > 0] * np.log2(2 * p[p > 0] / (observed + reference)[p > 0])).sum()
            for p in (observed, reference)
        )
        / 2
    )


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(0)
    languages = [("en", COMMON_WORDS), ("de", GERMAN_STOP_WORDS)] * 30
    return [
        (i, generate_text(rng, rng.randint(60, 400), common_words), lang)
        for i, (lang, common_words) in enumerate(languages)
    ]


def test_counts_match_reference_for_edge_cases_and_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a a a a",
        "a b a b a",
        "<a href=#>5% & $3 | *</a>",
    ]
    corpus = make_documents_df(
        spark, [*enumerate(texts), (3, "one"), (None, "a b", None, None)]
    )
    quality_df = evaluate_quality(with_conflicting_columns(corpus))
    assert_counts_match_reference(quality_df, corpus)
    assert quality_df.where("kept IS DISTINCT FROM false").isEmpty()


def test_sample_quality_results_match_labels(spark, sample_dir, capsys):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_counts_match_reference(
        quality_df, queries.read_table(spark, sample_dir, "documents")
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labeled_pdf = (
        quality_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    assert (labeled_pdf.kept == labeled_pdf.quality).mean() > 0.95
    quality_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_histogram_rules_reject_independently_and_are_skipped_without_reference(
    spark, clean
):
    rng = random.Random(1)
    outliers = {
        100: (
            " ".join(
                f"{word} {rng.random()}" if len(word) > 6 else word
                for word in generate_text(rng, 300).split()
            ),
            "en",
        ),
        101: (generate_text(rng, 300, GERMAN_STOP_WORDS), "en"),
        102: (generate_text(rng, 300).upper(), None),
        103: (generate_text(rng, 300).upper(), "rare"),
    }
    corpus = make_documents_df(
        spark, clean + [(doc_id, *outlier) for doc_id, outlier in outliers.items()]
    )
    quality_pdf = evaluate_quality(corpus).toPandas().set_index("doc_id")
    assert sorted(quality_pdf.index[~quality_pdf.kept]) == [100, 101]
    assert (
        quality_pdf.character_distance[100]
        > 0.3
        > 0.15
        > quality_pdf.word_distance[100]
    )
    assert (
        quality_pdf.word_distance[101]
        > 0.3
        > 0.15
        > quality_pdf.character_distance[101]
    )
    assert (
        quality_pdf.loc[[102, 103], ["character_distance", "word_distance"]]
        .isna()
        .all(axis=None)
    )


def test_computes_jensen_shannon_distance_from_trusted_reference(spark, clean):
    references_df = build_language_references(make_documents_df(spark, clean))
    english = references_df.where("lang = 'en'").first()
    assert set(english.common_words[:8]) == set(COMMON_WORDS)

    text = "the Cat, of 42 é#!\n" * 20
    long_doc, short_doc = sorted(
        evaluate_quality(
            make_documents_df(spark, [(1, text), (2, "THE END")]), references_df
        ).collect()
    )
    word_counts = [words(text).count(word) for word in english.common_words]
    assert long_doc.character_distance == pytest.approx(
        jensen_shannon_distance([8, 5, 1, 1, 2, 1, 1], english.character_shares)
    )
    assert long_doc.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*word_counts, 100 - sum(word_counts)], english.word_shares
        )
    )
    assert (short_doc.character_distance, short_doc.word_distance) == (None, None)


def test_empty_corpus_returns_no_quality_results(spark):
    assert rows(evaluate_quality(make_documents_df(spark, []))) == []
