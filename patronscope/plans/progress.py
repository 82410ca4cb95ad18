"""Step-level checkpointing that lets an interrupted job resume after its last completed step."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from patronscope.runtime import run_concurrently
from patronscope.sources.files import exists, list_names, read_marker, write_marker

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track the completed steps of a run attempt using marker files in the run folder.

    An incomplete attempt with the same settings is resumed. Otherwise a new attempt starts and runs every step.
    """

    def __init__(
        self, spark: SparkSession, run_folder: str, settings: Mapping[str, Any]
    ) -> None:
        self.spark = spark
        settings_json = json.dumps(settings, sort_keys=True, default=repr)
        attempt = max(
            map(int, list_names(spark, f"{run_folder}/_progress", r"\d+")), default=0
        )
        self.folder = f"{run_folder}/_progress/{attempt}"
        if read_marker(spark, f"{self.folder}/_settings") != settings_json or exists(
            spark, f"{self.folder}/_finished"
        ):
            self.folder = f"{run_folder}/_progress/{attempt + 1}"
            write_marker(spark, f"{self.folder}/_settings", settings_json)

    def step(self, action: Callable[[], Any]) -> Any:
        """Run ``action`` unless already completed in this attempt; return its result (must be JSON-serializable)."""
        marker_path = f"{self.folder}/{action.__name__}"
        result_json = read_marker(self.spark, marker_path)
        if result_json is None:
            result_json = json.dumps(action())
            write_marker(self.spark, marker_path, result_json)
        else:
            log.info("Step %s is already done.", action.__name__)
        return json.loads(result_json)

    def steps(self, *actions: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently."""
        return run_concurrently(
            self.spark, *[lambda action=action: self.step(action) for action in actions]
        )

    def finish(self) -> None:
        """Mark the attempt as finished, so that the next invocation reruns every step."""
        write_marker(self.spark, f"{self.folder}/_finished")
