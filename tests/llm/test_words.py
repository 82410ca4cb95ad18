"""Tests for word splitting, word hashing and variable-byte encoding. These do not require Spark."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronscope.llm import varbyte
from patronscope.llm.words import (
    LOWER_CASE_OR_DIGIT,
    NON_WHITESPACE,
    WordSpans,
    rechunk_batches,
)
from tests.llm.corpus import words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(" \n\tabAB0.\x00é漢", max_size=40), max_size=6
)


@given(TEXT_LIST_STRATEGY, st.sampled_from([NON_WHITESPACE, LOWER_CASE_OR_DIGIT]))
def test_word_spans_match_regex_and_hash_without_collisions(texts, char_class):
    spans = WordSpans.of(pa.array(["sliced off", *texts], pa.string())[1:], char_class)
    tokens = [word.decode() for word in spans.spellings().to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(spans.bounds)] == [
        words(t, char_class) for t in texts
    ]
    assert (
        len(set(tokens))
        == len(set(spans.hashes()))
        == len(set(zip(tokens, spans.hashes())))
    )


def test_rechunk_preserves_rows_and_splits_after_value_reaching_limit():
    batch = pa.record_batch({"text": ["aa", None, "b" * 9, "c", "dd", "e"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rechunk_batches([batch, batch[:0]], limit=4)
    ]
    assert chunks == [["aa", None, "b" * 9], ["c"], ["dd", "e"]]


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "01 00 01 00 00 01 ff ff ff ff ff"
    with pytest.raises(ValueError, match="do not match"):
        varbyte.decode(control, data[:-1], 5)


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )
