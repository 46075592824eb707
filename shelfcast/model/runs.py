"""The runs table: one row per completed forecast evaluation."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, posexplode

from shelfcast.errors import DataError
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import create_summary_df
from shelfcast.sources.tables import Table

_SCHEMA = (
    "run_id string, predictor string, model_version int, "
    "settings map<string, string>, metrics map<string, double>, "
    "train_curve array<double>, valid_curve array<double>"
)


class Run(NamedTuple):
    predictor: str
    settings: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    model_version: int | None = None
    train_curve: Sequence[float] = ()
    valid_curve: Sequence[float] = ()
    run_id: str | None = None


def new_run_id() -> str:
    return uuid.uuid4().hex


def runs_table(output_dir: Location) -> Table:
    return Table(output_dir / "runs")


def log_runs(output_dir: Location, *runs: Run) -> list[str]:
    """Append the runs and return their ids. Call this last, so an interrupted job logs none."""
    rows = [
        (
            run.run_id or new_run_id(),
            run.predictor,
            run.model_version,
            {name: str(value) for name, value in run.settings.items()},
            dict(run.metrics),
            list(run.train_curve),
            list(run.valid_curve),
        )
        for run in runs
    ]
    runs_df = create_summary_df(output_dir.spark, rows, _SCHEMA).withColumn(
        "logged_at", current_timestamp()
    )
    runs_table(output_dir).append(runs_df)
    return [run_id for run_id, *_ in rows]


def is_logged(output_dir: Location, run_id: str) -> bool:
    table = runs_table(output_dir)
    return table.exists() and not table.read().filter(col("run_id") == run_id).isEmpty()


def read_run(output_dir: Location, run_id: str) -> Run:
    """Load a logged run. Setting values are returned as strings."""
    return Run(*_filter_by_run_id(output_dir, run_id).select(*Run._fields).first())


def read_curve(output_dir: Location, run_id: str) -> DataFrame:
    """Return a run's RMSE per boosting round, with its main settings and metrics on each row."""
    run_df = _filter_by_run_id(output_dir, run_id)
    return run_df.select(
        "*", posexplode("valid_curve").alias("place", "valid_rmse")
    ).selectExpr(
        "place + 1 AS round_no",
        "get(train_curve, place) AS train_rmse",
        "valid_rmse",
        "int(settings.max_rounds) AS max_rounds",
        "int(settings.patience) AS patience",
        "bigint(metrics.train_rows) AS train_rows",
        "bigint(metrics.valid_rows) AS valid_rows",
        "metrics.mean_rmse AS mean_rmse",
        "int(metrics.rounds) AS logged_rounds",
        "metrics.rmse AS logged_rmse",
    )


def _filter_by_run_id(output_dir: Location, run_id: str) -> DataFrame:
    if not is_logged(output_dir, run_id):
        raise DataError(f"{runs_table(output_dir).location.path} holds no run {run_id}")
    return runs_table(output_dir).read().filter(col("run_id") == run_id)
