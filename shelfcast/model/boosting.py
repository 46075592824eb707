"""Gradient-boosted trees that predict a cell's capped units from its features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfcast.columns import PANEL_KEY, MONTH, PREDICTION, UNITS
from shelfcast.errors import DataError
from shelfcast.functions.numeric import clip
from shelfcast.model.encoder import FeatureEncoder
from shelfcast.model.ensembles import LABEL, Ensemble
from shelfcast.model.growth import Booster, BoostingState, fixed_order, part_count
from shelfcast.model.parts import (
    label_mean,
    build_partition_index,
    pack_parts,
    pack_without_shuffle,
)
from shelfcast.operators.codes import Dictionaries
from shelfcast.operators.features import RangePartitionedRows
from shelfcast.parallel import run_concurrently
from shelfcast.settings import Boosting
from shelfcast.sources.files import Location, TemporaryFolder
from shelfcast.sources.scratch import (
    with_shuffle_cleanup,
    get_shared_folder,
    stage,
    stage_sequentially,
    stage_large,
)

# Use single-precision features so floating-point rounding error in a sum cannot change a split.
_PRECISION = "float"


@dataclass(frozen=True)
class DemandModel:
    """A fitted tree ensemble and the categorical encoding it was trained with."""

    encoder: FeatureEncoder
    trees: GBTRegressionModel

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees

    def predict(
        self,
        df: DataFrame,
        output_col: str = PREDICTION,
        cap: float | None = None,
        leaves: str = "",
    ) -> DataFrame:
        """Add a prediction column, clipped to [0, cap] if ``cap`` is set.

        If ``leaves`` is set, also add a vector column of that name with each tree's leaf index.
        """
        trees = self.trees.copy().setPredictionCol(output_col).setLeafCol(leaves)
        scored = trees.transform(self.encoder.transform(df, _PRECISION))
        prediction = col(output_col) if cap is None else clip(col(output_col), cap)
        return scored.select(
            *df.columns, prediction.alias(output_col), *filter(None, [leaves])
        )

    def error_curve(self, df: DataFrame) -> Sequence[float]:
        """Compute the RMSE after each boosting round in a single pass over labelled rows."""
        return Ensemble.of(self.trees).error_curve(_build_examples(self.encoder, df))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared error reduction from splits."""
        scores = self.trees.featureImportances.toArray().tolist()
        return dict(zip(self.encoder.features, scores, strict=True))

    def first_rounds(self, rounds: int) -> DemandModel:
        """Return the model truncated to its first ``rounds`` trees."""
        return replace(self, trees=Ensemble.of(self.trees)[:rounds].model)

    def save(self, folder: Location) -> None:
        trees_dir = folder / "trees"
        run_concurrently(
            lambda: self.trees.save(trees_dir.path), lambda: self.encoder.save(folder)
        )

    @classmethod
    def load(cls, folder: Location) -> DemandModel:
        return cls(
            FeatureEncoder.load(folder),
            GBTRegressionModel.load((folder / "trees").path),
        )


@dataclass(frozen=True)
class FitResult:
    """The model from the best round, with its settings, training set and learning curves.

    The curves hold the RMSE after each round up to the stopping round. ``valid_curve`` is empty if
    the fit had no validation rows.
    """

    model: DemandModel
    boosting: Boosting
    train: TrainingSet
    train_curve: Sequence[float]
    valid_curve: Sequence[float]

    @property
    def figures(self) -> dict[str, int]:
        """Summary metrics recorded for every fit."""
        return {
            "train_rows": self.train.row_count,
            "last_train_month": self.train.last_month,
            "rounds": self.model.rounds,
        }


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows that have been counted, indexed and ordered for reuse across fits.

    ``examples`` holds the packed, staged parts, and is not needed when resuming from residuals.
    Call ``release`` after the last fit to delete them; fitted models remain usable.
    """

    examples: DataFrame | None
    encoder: FeatureEncoder
    row_count: int
    label_mean: float
    last_month: int
    release: Callable[[], None] = lambda: None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        dictionaries: Dictionaries | None = None,
        folder: TemporaryFolder | None = None,
    ) -> TrainingSet:
        """Create a training set from one row per cell; ``dictionaries`` maps its codes to values."""
        (row_count, mean, last_month), encoder = run_concurrently(
            lambda: df.agg(F.count("*"), avg(UNITS), F.max(MONTH)).first(),
            lambda: FeatureEncoder.fit(df, features, dictionaries),
        )
        _require_enough_rows(row_count, encoder)
        feature_cols = encoder.slot_columns(_PRECISION)
        label = col(UNITS).cast("double")
        parts = pack_parts(
            encoder.with_indexes(df), fixed_order(row_count), feature_cols, label
        )
        examples, release = stage_large(parts, "examples", folder)
        return cls(examples, encoder, row_count, mean, last_month, release)

    @classmethod
    def build(
        cls,
        partitioned: RangePartitionedRows,
        features: Sequence[str],
        dictionaries: Dictionaries | None = None,
        folder: TemporaryFolder | None = None,
    ) -> TrainingSet:
        """Like ``prepare``, for unmaterialized rows. Only the packed parts are written to disk."""
        with with_shuffle_cleanup(partitioned.outline.sparkSession):
            (row_count, last_month), encoder = run_concurrently(
                lambda: partitioned.outline.agg(F.count("*"), F.max(MONTH)).first(),
                lambda: FeatureEncoder.fit(partitioned.outline, features, dictionaries),
            )
        _require_enough_rows(row_count, encoder)
        feature_cols = encoder.slot_columns(_PRECISION)
        label = col(UNITS).cast("double")
        indexed = partitioned._replace(
            waves=[encoder.with_indexes(df) for df in partitioned.waves]
        )
        parts = pack_without_shuffle(
            indexed, fixed_order(row_count), feature_cols, label
        )
        examples, release = stage_sequentially(parts, "examples", folder)
        return cls(
            examples, encoder, row_count, label_mean(examples), last_month, release
        )

    def fit(
        self, boosting: Boosting, validation_df: DataFrame | None = None
    ) -> FitResult:
        """Train the trees. If patience is set, stop early on ``validation_df`` and keep the best round."""
        scratch_dir = get_shared_folder(self.examples.sparkSession)
        state = self.booster(boosting, validation_df).run(
            BoostingState(self.examples), scratch_dir
        )
        return self.finish(boosting, state)

    def booster(
        self,
        boosting: Boosting,
        validation_df: DataFrame | None,
        residuals: DataFrame | None = None,
    ) -> Booster:
        """Create a booster that trains on the examples or resumes from ``residuals``."""
        examples = (
            None
            if validation_df is None or validation_df.isEmpty()
            else _build_examples(self.encoder, validation_df)
        )
        if examples is None and boosting.patience is not None:
            raise DataError(
                "there are no validation rows to choose the number of rounds with"
            )
        counts = self.encoder.category_counts
        cardinalities = tuple(counts.get(name, 0) for name in self.encoder.features)
        parts = self.examples if residuals is None else residuals
        partition_index = None
        if parts is not None:
            partition_index = stage(
                build_partition_index(parts, part_count(self.row_count)), "lanes"
            )
        return Booster(
            boosting, self.row_count, partition_index, cardinalities, examples
        )

    def finish(self, boosting: Boosting, state: BoostingState) -> FitResult:
        model = DemandModel(
            self.encoder, state.trees[: state.best_round(boosting)].model
        )
        return FitResult(model, boosting, self, state.train_curve, state.valid_curve)


def _require_enough_rows(row_count: int, encoder: FeatureEncoder) -> None:
    if not row_count:
        raise DataError("there are no rows to train on")
    for name, count in encoder.category_counts.items():
        if count > row_count:
            raise DataError(
                f"Spark's trees need more training rows than {name} has values"
            )


def _build_examples(encoder: FeatureEncoder, df: DataFrame) -> DataFrame:
    vector = encoder.vector(encoder.slots(_PRECISION))
    return encoder.with_indexes(df).select(
        vector, col(UNITS).cast("double").alias(LABEL)
    )
