"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Learners train in parallel from the same initial state, each on its
own partition, and Spark averages their states after each epoch (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from patronscope.llm.words import (
    WordSpans,
    rechunk_batches,
    map_texts,
    ngram_hashes,
    splitmix64_finalize,
    value_counts,
)
from patronscope.operators.groups import aggregate, get_latest_per_key
from patronscope.runtime import broadcast_if_small, cached

EXAMPLES_PER_LEARNER = 4096

_BIAS_INDEX = 0


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word and word-shape n-grams into features. Shape features generalize to words unseen in training."""

    bits: int = 18
    longest_ngram: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features in CSR format: row offsets, feature indices and values.

        The bias has value 1. Other values are the square root of the n-gram's relative frequency in its text.
        """
        words = WordSpans.of(texts)
        doc_indices = words.owners()
        word_hashes = words.hashes()
        packed_keys = [np.arange(len(texts)) << self.bits | _BIAS_INDEX]
        for hashes in (word_hashes, _hash_word_shapes(words, word_hashes, doc_indices)):
            for ngram_size in range(1, self.longest_ngram + 1):
                indices = (
                    (ngram_hashes(hashes, ngram_size) >> (64 - self.bits))
                    .view(np.int64)
                    .clip(_BIAS_INDEX + 1)
                )
                start_docs = doc_indices[: len(indices)]
                end_docs = doc_indices[ngram_size - 1 :]
                packed_keys.append(
                    (start_docs << self.bits | indices)[start_docs == end_docs]
                )
        packed_keys, counts = value_counts(np.concatenate(packed_keys))
        rows = packed_keys >> self.bits
        indices = packed_keys & (2**self.bits - 1)
        values = np.where(
            indices == _BIAS_INDEX, 1, np.sqrt(counts / np.bincount(rows, counts)[rows])
        )
        return np.searchsorted(rows, np.arange(len(texts) + 1)), indices, values


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The per-feature learning rate is alpha / (beta + norm of past gradients)."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def weights(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums (``pull``) and squared gradient sums (``squares``)."""
        return (
            -np.sign(pull)
            * (np.abs(pull) - self.l1).clip(0)
            / ((self.beta + squares**0.5) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update both accumulators in ``state`` in place with one training example."""
        pull, squares = state[:, indices]
        weights = self.weights(pull, squares)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squares = squares + gradient**2
        state[:, indices] = (
            pull + gradient - (new_squares**0.5 - squares**0.5) / self.alpha * weights,
            new_squares,
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: FeatureHasher
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Predict the probability of label 1 from the full text alone. Null or empty text uses only the bias."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for chunk in rechunk_batches([pa.record_batch({"text": texts})]):
                offsets, indices, values = self.features.of(chunk["text"])
                margins.append(
                    np.add.reduceat(self.weights[indices] * values, offsets[:-1])
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return quality_score(col(text).cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new single-row Parquet table."""
        row = vars(self.features) | {"weights": self.weights}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        return cls(FeatureHasher(row.bits, row.longest_ngram), np.array(row.weights))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    features: FeatureHasher = FeatureHasher(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of the id. Up to the default limit they are broadcast, so
    the corpus is not shuffled. Other label values and null ids are ignored. Labels are deduplicated, and when
    documents share an id, the text that sorts last is used. With no training examples, every score is 0.5.
    Null text is treated as empty, text is never truncated, and other columns are ignored.
    """
    valid_df = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").selectExpr(
        "doc_id", "int(label) AS label"
    )
    sampled_df = (
        valid_df.distinct()
        .selectExpr("*", "xxhash64(doc_id) AS lot")
        .orderBy("lot", "label")
        .limit(max_examples)
    )
    sampled_df = broadcast_if_small(sampled_df)
    num_learners = max(math.ceil(sampled_df.count() / EXAMPLES_PER_LEARNER), 1)
    partitioned_df = _build_training_examples(documents, sampled_df).repartitionById(
        num_learners, expr(f"int(pmod(lot, {num_learners}))")
    )
    state = np.zeros((2, 2**features.bits))
    with cached(
        partitioned_df.sortWithinPartitions("lot", "label", "text").select(
            "text", "label"
        )
    ) as training_df:
        for _ in range(ftrl.epochs):
            state = (
                state + _train_epoch(training_df, state, features, ftrl) / num_learners
            )
    return QualityModel(features, ftrl.weights(*state))


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each label to one text, deduplicating by ``doc_id``. Only texts with duplicate ids are shuffled."""
    texts = documents.selectExpr("doc_id", "string(text) AS text")
    counts_df = aggregate(
        texts.join(labels, "doc_id", "left_semi"), ["doc_id"], repeats="count(*)"
    )
    if not (
        duplicate_ids_df := broadcast_if_small(
            counts_df.filter("repeats > 1").select("doc_id")
        )
    ).isEmpty():
        deduplicated_df = get_latest_per_key(
            texts.join(duplicate_ids_df, "doc_id", "left_semi"), ["doc_id"], "text"
        )
        texts = texts.join(duplicate_ids_df, "doc_id", "left_anti").union(
            deduplicated_df
        )
    return texts.join(labels, "doc_id")


def _train_epoch(
    training_df: DataFrame, start: np.ndarray, features: FeatureHasher, ftrl: FtrlConfig
) -> np.ndarray:
    """Train one epoch with one learner per partition. Only the summed state deltas are collected to the driver."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start.copy()
        for chunk in rechunk_batches(batches):
            offsets, indices, values = features.of(chunk["text"])
            for (row_start, row_end), label in zip(
                pairwise(offsets), chunk["label"].to_pylist()
            ):
                ftrl.learn(
                    state, indices[row_start:row_end], values[row_start:row_end], label
                )
        changed_indices = np.flatnonzero((state != start).any(axis=0))
        pull, squares = (state - start)[:, changed_indices]
        yield pa.record_batch(
            {"slot": changed_indices, "pull": pull, "squares": squares}
        )

    deltas_df = map_texts(
        training_df, train_partition, "slot bigint, pull double, squares double"
    )
    delta_sums = aggregate(
        deltas_df, ["slot"], pull="sum(pull)", squares="sum(squares)"
    ).toArrow()
    total_delta = np.zeros_like(start)
    total_delta[:, delta_sums["slot"].to_numpy()] = (
        delta_sums["pull"].to_numpy(),
        delta_sums["squares"].to_numpy(),
    )
    return total_delta


def _hash_word_shapes(
    words: WordSpans, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Hash each word's length bucket, first and last byte classes, and whether it repeats the previous word."""
    byte_classes = np.arange(256)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(chars.encode())] = ord(chars[0])
    byte_classes[128:] = ord("a")
    is_repeat = np.zeros(len(hashes), np.int64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    first_class = byte_classes[words.data[words.starts]]
    last_class = byte_classes[words.data[words.starts + words.lengths - 1]]
    return splitmix64_finalize(
        (
            np.minimum(words.lengths // 2, 8) << 17
            | first_class << 9
            | last_class << 1
            | is_repeat
        ).view(np.uint64)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
