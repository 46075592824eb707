"""Jobs that evaluate simple baseline forecasts, which a model should outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfcast.columns import PANEL_KEY, UNITS
from shelfcast.functions.metrics import error_metrics
from shelfcast.functions.numeric import clip
from shelfcast.functions.periods import in_months
from shelfcast.model.additive import fit_additive_effects
from shelfcast.model.evaluation import baseline_errors
from shelfcast.model.runs import Run, log_runs
from shelfcast.operators.grid import Grid
from shelfcast.operators.lags import lag_column
from shelfcast.plans.reading import read_features, read_monthly_totals
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.scratch import stage, create_summary_df
from shelfcast.sources.tables import resolve_output_folder


def last_month_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the naive last-month forecast on the validation month and log it to the runs table."""
    month = settings.validation_month
    totals = read_monthly_totals(spark, data_dir, settings).filter(
        in_months([month - 1, month])
    )
    cells = Grid(_stage_labels(totals, settings)).lagged_cells(UNITS, [1], [month])
    metric_exprs = error_metrics(col(UNITS), col(lag_column(UNITS, 1)))
    metrics = cells.agg(count("*").alias("cell_count"), *metric_exprs).first()
    run = Run("last_month", {"validation_month": month}, metrics.asDict())
    log_runs(resolve_output_folder(spark, out_dir), run)
    return create_summary_df(
        spark, [metrics], "cell_count bigint, rmse double, mae double, r2 double"
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest four naive baselines on every labelled month."""
    return baseline_errors(
        read_features(spark, data_dir, settings, settings.labelled_months)
    )


def additive_effects_baseline(
    spark: SparkSession, data_dir: str, sweeps: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an additive model of item, shop and season effects to the training labels."""
    totals = read_monthly_totals(spark, data_dir, settings).filter(
        in_months(settings.train_months)
    )
    return fit_additive_effects(
        _stage_labels(totals, settings), settings.train_months, sweeps
    )


def _stage_labels(totals: DataFrame, settings: Settings) -> DataFrame:
    label = clip(col(UNITS), settings.unit_cap).alias(UNITS)
    return stage(totals.select(*PANEL_KEY, label), "labels")
