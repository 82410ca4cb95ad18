"""Spark settings that make small test tables exercise the same code paths as large ones."""

import pytest


@pytest.fixture
def spread_out(setting) -> None:
    """Disable shuffle partition coalescing and use small Arrow batches."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
