"""The run log for all jobs, partitioned by experiment and run period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronscope.sources.tables import replace_partitions


def log_run(
    record: DataFrame, output: str, experiment: str, run_period: str
) -> DataFrame:
    """Overwrite the run's partition in ``run_log`` with ``record`` and return the saved record."""
    keyed_df = record.withColumns(
        {"experiment": lit(experiment), "run_period": lit(run_period)}
    )
    log_df = replace_partitions(
        keyed_df.coalesce(1), f"{output}/run_log", ["experiment", "run_period"]
    )
    return log_df.filter(
        (log_df.experiment == experiment) & (log_df.run_period == run_period)
    ).select(*record.columns)
