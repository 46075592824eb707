"""Lineage truncation for multi-step operators, freeing disk space as early as possible."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import stage, staged

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Most tasks process 1 MB of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


class Workspace(ExitStack):
    """Staging tables on shared cluster storage, so completed steps survive executor loss.

    Applies ``_STEP_SETTINGS`` to the session on entry and restores the previous values on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._conf = spark.conf

    def __enter__(self) -> Workspace:
        for name, value in _STEP_SETTINGS.items():
            self.callback(self._conf.set, name, self._conf.get(name))
            self._conf.set(name, value)
        return self

    def hold(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame to a table that is deleted when the ``with`` block exits."""
        return self.enter_context(staged(df, label))

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame to a table that is retained until the application ends."""
        return stage(df, label)
