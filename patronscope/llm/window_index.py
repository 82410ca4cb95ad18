"""Broadcast side of the benchmark join: an index of one block's windows, and the logic tasks use to probe it.

Words are mapped to IDs in the block's vocabulary, and each shingle packs its word IDs into one integer, so
comparisons are exact and cannot be affected by hash collisions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronscope.llm.words import (
    LOWER_CASE_OR_DIGIT,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_size,
    value_counts,
)

# Words per shingle. Shorter windows use their own length as the shingle width.
SHINGLE_WORDS = 3

# Number of prefix shingle matches that a task buffers and verifies per batch.
CANDIDATES_AT_ONCE = 2**18

_WORD_BITS = 63 // SHINGLE_WORDS


class PrefixPostings(NamedTuple):
    """Inverted index: prefix shingle s maps to the slice ``offsets[s]:offsets[s + 1]`` of ``windows`` and ``places``."""

    offsets: np.ndarray
    windows: np.ndarray
    places: np.ndarray


class WindowIndex:
    """Index of benchmark items' sliding windows, deduplicated so that a shared window is searched only once."""

    def __init__(self, items: pa.Table, window_words: int, containment: float) -> None:
        words = _tokenize_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.spellings().unique()
        if len(self.vocabulary) >= 2**_WORD_BITS:
            raise ValueError("A benchmark item has too many distinct words.")
        word_ids = self._numbers(words)

        item_lengths = np.diff(words.bounds)
        window_counts = np.where(
            item_lengths > 0, np.maximum(item_lengths - window_words + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(item_lengths, window_words)[item_indices]
        window_word_ids = np.zeros((len(starts), window_words), np.int32)
        for offset in range(window_words):
            window_word_ids[lengths > offset, offset] = word_ids[
                starts[lengths > offset] + offset
            ]
        _, unique_indices, window_ids = np.unique(
            window_word_ids.view(f"V{4 * window_words}").ravel(), True, True
        )
        self.items = item_indices[np.argsort(window_ids)]
        self.item_offsets = lengths_to_offsets(np.bincount(window_ids))

        self.starts = starts[unique_indices]
        self.lengths = lengths[unique_indices]
        self.widths = np.minimum(self.lengths, SHINGLE_WORDS)
        self.sizes = self.lengths - self.widths + 1
        self.allowed_misses = self.sizes - np.ceil(
            containment * self.sizes - 1e-9
        ).astype(np.int64)
        self.widths_in_use = np.unique(self.widths)
        self.keys = _shingle_keys(word_ids)
        self.shingles = pa.array(np.unique(self.keys[self.widths_in_use - 1]))
        self.shingle_count = len(self.shingles)

    def shingles_in(self, texts: pa.Array) -> np.ndarray:
        """Return the shingle ID for every occurrence of an indexed shingle in ``texts``."""
        return self._known_shingles(
            _shingle_keys(self._numbers(_tokenize_words(texts)))
        )[1]

    def prefixes(self, corpus_counts: np.ndarray) -> PrefixPostings:
        """Build prefix-filter postings from the ``allowed_misses + 1`` rarest shingles of each window."""
        shingle_ids = np.searchsorted(self.shingles, self.keys)
        frequencies = np.full(
            (len(self.starts), self.sizes.max(initial=1)), np.inf, np.float32
        )
        for offset in range(frequencies.shape[1]):
            has_shingle = self.sizes > offset
            frequencies[has_shingle, offset] = corpus_counts[
                shingle_ids[
                    self.widths[has_shingle] - 1, self.starts[has_shingle] + offset
                ]
            ]
        window_ids, ranks = np.nonzero(
            np.arange(frequencies.shape[1]) <= self.allowed_misses[:, None]
        )
        positions = frequencies.argsort(kind="stable")[window_ids, ranks]
        prefix_tokens = shingle_ids[
            self.widths[window_ids] - 1, self.starts[window_ids] + positions
        ]
        order = prefix_tokens.argsort()
        return PrefixPostings(
            lengths_to_offsets(
                np.bincount(prefix_tokens, minlength=self.shingle_count)
            ),
            window_ids[order],
            positions[order],
        )

    def search(self, texts: pa.Array, postings: PrefixPostings) -> dict[str, pa.Array]:
        """Probe the index and return each text's ``n_words``, matched ``spans`` and matched ``item_ids``."""
        words = _tokenize_words(texts)
        keys = _shingle_keys(self._numbers(words))
        text_indices = words.owners()
        positions, shingle_ids = self._known_shingles(keys)
        match_counts = postings.offsets[shingle_ids + 1] - postings.offsets[shingle_ids]
        match_ends = np.zeros(len(text_indices), np.int64)
        text_window_pairs = np.empty(0, np.int64)
        for batch_start, batch_end in split_ranges_by_size(
            match_counts, CANDIDATES_AT_ONCE
        ):
            posting_indices = concat_ranges(
                postings.offsets[shingle_ids[batch_start:batch_end]],
                match_counts[batch_start:batch_end],
            )
            match_positions = np.repeat(
                positions[batch_start:batch_end], match_counts[batch_start:batch_end]
            )
            window_ids = postings.windows[posting_indices]
            starts = match_positions - postings.places[posting_indices]
            ends = starts + self.lengths[window_ids]
            in_bounds = (starts >= words.bounds[text_indices[match_positions]]) & (
                ends <= words.bounds[text_indices[match_positions] + 1]
            )
            window_ids, starts = self._verified(
                keys, window_ids[in_bounds], starts[in_bounds]
            )
            np.maximum.at(match_ends, starts, starts + self.lengths[window_ids])
            text_window_pairs = np.union1d(
                text_window_pairs, text_indices[starts] << 32 | window_ids
            )
        return {
            "n_words": pa.array(np.diff(words.bounds)),
            "spans": _merge_spans(match_ends, text_indices, words.bounds),
            "item_ids": self._items(*np.divmod(text_window_pairs, 2**32), len(texts)),
        }

    def _numbers(self, words: WordSpans) -> np.ndarray:
        """Return each word's 1-based vocabulary ID, or 0 if it is out of vocabulary."""
        return (
            pc.index_in(words.spellings(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )

    def _known_shingles(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word positions and IDs of the indexed shingles found in ``keys``."""
        shingle_ids = (
            pc.index_in(keys[self.widths_in_use - 1].ravel(), self.shingles)
            .fill_null(-1)
            .to_numpy()
        )
        match_indices = np.flatnonzero(shingle_ids >= 0)
        return match_indices % max(keys.shape[1], 1), shingle_ids[match_indices]

    def _verified(
        self, keys: np.ndarray, window_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates shingle by shingle, pruning each as soon as it exceeds its allowed misses."""
        remaining_misses = self.allowed_misses[window_ids]
        for offset in range(self.sizes[window_ids].max(initial=0)):
            active = np.flatnonzero(self.sizes[window_ids] > offset)
            key_rows = self.widths[window_ids[active]] - 1
            remaining_misses[active] -= (
                keys[key_rows, starts[active] + offset]
                != self.keys[key_rows, self.starts[window_ids[active]] + offset]
            )
            window_ids = window_ids[remaining_misses >= 0]
            starts = starts[remaining_misses >= 0]
            remaining_misses = remaining_misses[remaining_misses >= 0]
        return window_ids, starts

    def _items(
        self, texts: np.ndarray, window_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        text_item_pairs, _ = value_counts(
            np.repeat(texts, counts) << 32
            | self.items[concat_ranges(self.item_offsets[window_ids], counts)]
        )
        texts, item_indices = np.divmod(text_item_pairs, 2**32)
        return _group_by_text(texts, self.item_ids.take(item_indices), text_count)


def _tokenize_words(texts: pa.Array) -> WordSpans:
    return WordSpans.of(pc.ascii_lower(texts), LOWER_CASE_OR_DIGIT)


def _shingle_keys(word_ids: np.ndarray) -> np.ndarray:
    """Pack word IDs into shingle keys. Row w - 1 holds the w-word shingle starting at each position."""
    padded = np.pad(word_ids, (0, SHINGLE_WORDS))
    keys = [word_ids]
    for offset in range(1, SHINGLE_WORDS):
        keys.append(
            keys[-1] | padded[offset : offset + len(word_ids)] << (offset * _WORD_BITS)
        )
    return np.stack(keys)


def _merge_spans(
    match_ends: np.ndarray, text_indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Merge overlapping matches. ``match_ends`` holds the end of the longest match starting at each word."""
    starts = np.flatnonzero(match_ends)
    ends = np.maximum.accumulate(match_ends[starts])
    is_span_start = starts >= np.concatenate([[0], ends])[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_starts = bounds[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return _group_by_text(text_indices[starts], spans, len(bounds) - 1)


def _group_by_text(texts: np.ndarray, values: pa.Array, text_count: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(texts, np.arange(text_count + 1)).astype(np.int32), values
    )
