"""Registry of predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronscope.queries import (
    clustering,
    ingest,
    jobs,
    rfm,
    segments,
    stability,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: function
        for module in (ingest, rfm, clustering, segments, stability, jobs, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
