"""Shingling, one-permutation MinHash signatures and LSH banding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronscope.llm.words import (
    WordSpans,
    rechunk_batches,
    map_texts,
    ngram_hashes,
    lengths_to_offsets,
    splitmix64_finalize,
    value_counts,
)


@dataclass(frozen=True)
class MinHash:
    """One-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017).

    Two sets with Jaccard similarity s share no LSH bucket with probability about (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 2 in a million at s = 0.75.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 5

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the distinct hashed ``shingles`` of its text."""

        def hash_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shingles": _to_list_array(self.sets(chunk["text"])),
                    }
                )

        return map_texts(
            texts.select("doc_id", "text"),
            hash_shingles,
            "doc_id bigint, shingles array<bigint>",
        )

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its shingle set's ``size``, ``digest`` and LSH ``buckets`` (one per band)."""

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probes = self.probe_table()
            for chunk in rechunk_batches(batches):
                shingle_sets = self.sets(chunk["text"])
                buckets = [
                    (
                        self.buckets(self.signature(hashes, probes))
                        if len(hashes)
                        else hashes
                    )
                    for hashes in shingle_sets
                ]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "size": pa.array(map(len, shingle_sets), pa.int64()),
                        "digest": pa.array(
                            [
                                hashlib.blake2b(hashes, digest_size=16).digest()
                                for hashes in shingle_sets
                            ]
                        ),
                        "buckets": _to_list_array(buckets),
                    }
                )

        schema = "doc_id bigint, size bigint, digest binary, buckets array<bigint>"
        return map_texts(texts.select("doc_id", "text"), compute_sketches, schema)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = WordSpans.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        return [
            (
                value_counts(shingles[start : end - self.shingle_words + 1])[0]
                if end - start >= self.shingle_words
                else ngram_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def probe_table(self) -> np.ndarray:
        """Build the probe order table used for densification.

        Each entry is ``attempt * num_bins + donor``, where ``attempt`` is the step at which a bin (column) probes the
        donor bin (row). Each bin probes itself first, then the others in its own pseudo-random order, which is the
        same for all documents.
        """
        num_bins = self.bands * self.rows
        sort_keys = splitmix64_finalize(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        attempts = sort_keys.argsort(axis=0).argsort(axis=0)
        return (attempts * num_bins + np.arange(num_bins)[:, None]).astype(
            np.min_scalar_type(num_bins * num_bins)
        )

    def signature(self, shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per equal-width bin. An empty bin copies the first non-empty bin it probes."""
        num_bins = len(probes)
        nonempty_bins, first_indices = np.unique(
            (shingles >> 32) * num_bins >> 32, return_index=True
        )
        min_hashes = np.zeros(num_bins, np.uint64)
        min_hashes[nonempty_bins] = shingles[first_indices]
        return min_hashes[probes[nonempty_bins].min(axis=0) % num_bins]

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band, derived from the band's rows and index."""
        return ngram_hashes(signature, self.rows)[:: self.rows] + np.arange(
            self.bands, dtype=np.uint64
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays]))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(arrays).view(np.int64)
    )
