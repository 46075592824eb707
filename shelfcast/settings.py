"""Feature and model configuration, with defaults for the retail chain."""

from __future__ import annotations

from ast import literal_eval
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace

from shelfcast.columns import CATEGORICAL_FEATURES, feature_column_names

# Maps duplicate shop IDs to their canonical IDs.
SHOP_ALIASES = {0: 57, 1: 58, 10: 11, 39: 40}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Settings:
    """Feature engineering settings. Months are zero-indexed from January of ``first_year``.

    Attributes:
        price_bounds: Exclusive bounds on unit price, used to filter sales.
        unit_bounds: Exclusive bounds on quantity, used to filter sales.
        shop_aliases: Shop ID mapping, applied in a single pass to sales and forecast pairs.
        pooling: Strategy for selecting major categories to pool: short words (``"length"``) or
            words that start few category names (``"frequency"``).
        pooling_threshold: Minimum length or frequency for a word to remain its own category.
        lag_offsets: Offset of each lag feature, in months.
        unit_cap: Upper bound for the label, features measured in units, and forecasts.
        warmup_months: Number of initial months used only to compute lag features.
        validation_month: The first month held out from training.
        forecast_month: The month to forecast, which follows the last month with sales.
        first_year: The year of month 0.
    """

    price_bounds: tuple[float, float] = (0, 50000)
    unit_bounds: tuple[float, float] = (0, 1000)
    shop_aliases: Mapping[int, int] = field(default_factory=SHOP_ALIASES.copy)
    pooling: str = "length"
    pooling_threshold: int = 5
    lag_offsets: tuple[int, ...] = (1, 3, 6)
    unit_cap: float = 20.0
    warmup_months: int = 3
    validation_month: int = 33
    forecast_month: int = 34
    first_year: int = 2021

    def __post_init__(self) -> None:
        _require(
            self.pooling in ("length", "frequency"),
            "pooling is 'length' or 'frequency'",
        )
        _require(
            min(self.lag_offsets, default=0) > 0,
            "lags must look back at least one month",
        )
        _require(self.unit_cap > 0, "unit_cap must be positive")
        for low, high in (self.price_bounds, self.unit_bounds):
            _require(low < high, "bounds are given as (low, high)")
        _require(
            0 <= self.warmup_months <= self.validation_month < self.forecast_month,
            "months must satisfy 0 <= warmup_months <= validation_month < forecast_month",
        )

    def forecasting(self, month: int) -> Settings:
        """Return a copy that forecasts ``month`` and validates on the preceding month."""
        return replace(self, validation_month=month - 1, forecast_month=month)

    @property
    def train_months(self) -> range:
        return range(self.warmup_months, self.validation_month)

    @property
    def validation_months(self) -> range:
        return range(self.validation_month, self.forecast_month)

    @property
    def labelled_months(self) -> range:
        return range(self.warmup_months, self.forecast_month)

    @property
    def feature_months(self) -> range:
        return range(self.warmup_months, self.forecast_month + 1)

    @property
    def features(self) -> list[str]:
        """The model's feature column names, in table order."""
        return feature_column_names(len(self.lag_offsets))

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.features if name not in CATEGORICAL_FEATURES]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    Attributes:
        max_rounds: Maximum number of trees to fit.
        patience: Rounds without improvement in validation error before training stops and
            reverts to the best round. ``None`` disables early stopping and best-round selection.
        max_leaves: Maximum number of leaves per tree.
        learning_rate: Shrinkage factor applied to each tree after the first.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features considered at each split.
        min_leaf_rows: Minimum number of rows per leaf.
        max_bins: Maximum number of candidate split thresholds per numeric feature.
        seed: Random seed for row and feature sampling.
        save_every: Checkpoint interval, in rounds. An interrupted fit loses at most this many
            rounds.
        joint_step: Maximum total learning rate for a batch of rounds between checkpoints. A batch
            is fitted to the same residuals from a single read of the data, but each tree still
            samples its own rows and features. Set to 0 to fit every round separately.
    """

    max_rounds: int = 1500
    patience: int | None = 150
    max_leaves: int = 255
    learning_rate: float = 0.005
    row_fraction: float = 0.75
    feature_fraction: float = 0.75
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42
    save_every: int = 25
    joint_step: float = 0.125

    def __post_init__(self) -> None:
        _require(self.max_rounds >= 1, "max_rounds must be at least 1")
        _require(
            self.patience is None or self.patience >= 1, "patience must be at least 1"
        )
        _require(self.save_every >= 1, "save_every must be at least 1")
        _require(self.max_leaves >= 2, "max_leaves must be at least 2")
        _require(self.min_leaf_rows >= 1, "min_leaf_rows must be at least 1")
        for name in ("learning_rate", "row_fraction", "feature_fraction"):
            _require(0 < getattr(self, name) <= 1, f"{name} must lie in (0, 1]")
        _require(0 <= self.joint_step <= 1, "joint_step must lie in [0, 1]")

    @property
    def joint_rounds(self) -> int:
        """Maximum number of rounds fitted to the same residuals."""
        return max(1, int(self.joint_step / self.learning_rate))


def serialize_settings(settings: Settings | Boosting) -> dict[str, str]:
    """Serialize each setting to a string. Lists from a config file are formatted as tuples."""
    items = asdict(settings).items()
    return {
        name: str(tuple(value) if isinstance(value, list) else value)
        for name, value in items
    }


def deserialize_settings[Kind: (Settings, Boosting)](
    cls: type[Kind], serialized: Mapping[str, str]
) -> Kind:
    """Parse serialized settings into an instance of ``cls``, ignoring unknown keys."""
    parsers = {f.name: str if f.type == "str" else literal_eval for f in fields(cls)}
    return cls(**{name: parse(serialized[name]) for name, parse in parsers.items()})


DEFAULTS = Settings()
FULL_BOOSTING = Boosting()

# Lightweight preset for reports and trial runs: a few small trees with a high learning rate.
QUICK_BOOSTING = Boosting(max_rounds=10, patience=3, max_leaves=16, learning_rate=0.3)
