"""Tests that queries without a SQL definition return no rows or raise a clear error on empty input."""

import pytest

from patronscope.operators.kmeans import TooFewPointsError
from patronscope.queries import ingest
from tests.support import rows


def test_approximate_summary_of_empty_input_is_all_zeros(spark, empty_dir):
    assert rows(ingest.data_summary_approx(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0, 0)
    ]
