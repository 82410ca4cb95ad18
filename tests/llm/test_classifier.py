"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patronscope.llm import classifier, queries
from patronscope.llm.classifier import (
    FeatureHasher,
    FtrlConfig,
    QualityModel,
    train_classifier,
)
from patronscope.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_labelled_texts(count):
    rng = random.Random(0)
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:6] * 50,
    ]
    return [
        (i, transforms[i % 6](generate_text(rng, rng.randint(10, 200))), int(i % 6 < 3))
        for i in range(count)
    ]


def test_unregularised_ftrl_matches_gradient_descent_with_per_coordinate_learning_rates():
    ftrl = FtrlConfig(l1=0, l2=0)
    state = np.zeros((2, 3))
    weight = 0.0
    squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1)]:
        ftrl.learn(state, np.array([1]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= ftrl.alpha / (ftrl.beta + squared_gradient_sum**0.5) * gradient
        assert ftrl.weights(*state) == pytest.approx([0, weight, 0])
    assert not FtrlConfig(l1=10).weights(*state).any()


def test_features_are_independent_of_other_texts_in_batch():
    offsets, *batched = FeatureHasher().of(pa.array(EDGE_CASE_TEXTS, pa.string()))
    for i, text in enumerate(EDGE_CASE_TEXTS):
        _, *unbatched = FeatureHasher().of(pa.array([text], pa.string()))
        assert all(
            np.array_equal(a, b[offsets[i] : offsets[i + 1]])
            for a, b in zip(unbatched, batched)
        )


def test_distributed_training_generalises_and_saved_model_reproduces_scores(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(classifier, "EXAMPLES_PER_LEARNER", 100)
    examples = generate_labelled_texts(500)
    edge_cases = [
        (None, "no id"),
        examples[0][:2],
        *[(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in examples] + edge_cases)
    )
    labels = [(doc_id, label) for doc_id, _, label in examples[:300]] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (5000, 0),
    ]
    model = train_classifier(corpus_df, create_small_df(spark, labels, LABEL_SCHEMA))
    scores = dict(corpus_df.select("doc_id", model.score()).collect())
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, _, label in examples[300:]]
        )
        >= 0.98
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1000] == scores[1001]
    )

    retrained_model = train_classifier(
        corpus_df.repartition(5), create_small_df(spark, labels[::-1], LABEL_SCHEMA)
    )
    retrained_model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert dict(
        corpus_df.select("doc_id", loaded_model.score()).collect()
    ) == pytest.approx(scores)


def test_training_deduplicates_by_doc_id(spark):
    examples = generate_labelled_texts(30)
    unique_rows = [(0, "the last text"), *[row[:2] for row in examples[1:]]]
    duplicated_rows = [
        *unique_rows,
        *[(0, f"an earlier text {i}") for i in range(60)],
        (0, None),
        *[unique_rows[3]] * 20,
    ]
    labels_df = create_small_df(
        spark, [(doc_id, label) for doc_id, _, label in examples], LABEL_SCHEMA
    )
    expected, actual = (
        train_classifier(make_documents_df(spark, corpus), labels_df)
        for corpus in (unique_rows, duplicated_rows)
    )
    assert expected.weights.any() and np.array_equal(expected.weights, actual.weights)


def test_score_is_one_half_without_training_examples(spark):
    corpus_df = make_documents_df(spark, [(1, "some text")])
    labels_df = create_small_df(spark, [(1, 0)], LABEL_SCHEMA)
    assert rows(
        corpus_df.select(train_classifier(corpus_df, labels_df, max_examples=0).score())
    ) == [(0.5,)]
    assert (
        rows(
            corpus_df.limit(0).select(
                train_classifier(corpus_df.limit(0), labels_df).score()
            )
        )
        == []
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.IS_HELD_OUT}, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    scores_pdf = (
        queries.quality_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    assert (scores_pdf.predicted == scores_pdf.quality)[scores_pdf.held_out].groupby(
        scores_pdf.quality
    ).mean().min() >= 0.9
