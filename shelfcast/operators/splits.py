"""Time-based splits of feature rows, so a model is evaluated on months after its training period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from shelfcast.functions.periods import in_months
from shelfcast.settings import Settings

TRAIN = "train"
VALIDATION = "validation"
HORIZON = "horizon"


def split_months(settings: Settings) -> dict[str, range]:
    return {
        TRAIN: settings.train_months,
        VALIDATION: settings.validation_months,
        HORIZON: range(settings.forecast_month, settings.forecast_month + 1),
    }


def split_name(settings: Settings) -> Column:
    """Return the name of the split that a row's month belongs to."""
    splits = split_months(settings).items()
    return coalesce(*(when(in_months(months), name) for name, months in splits))
