"""A time-based train/validation split of labelled feature rows, reusable across fits."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from shelfcast.functions.periods import in_months
from shelfcast.model.boosting import FitResult, TrainingSet
from shelfcast.model.runs import Run
from shelfcast.operators.codes import CodeBook, Dictionaries
from shelfcast.operators.features import FeatureBuilder
from shelfcast.settings import Boosting, Settings
from shelfcast.sources.files import TemporaryFolder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import stage_large

# Key in a run's settings that records the number of shuffle partitions.
PARALLELISM = "parallelism"


@dataclass
class Study:
    """Feature ``rows``, with the settings and encoding dictionaries (``names``) used to build them.

    ``release`` deletes only data staged by the study itself, never data supplied by the caller.
    """

    rows: DataFrame
    settings: Settings
    names: Dictionaries | None = None
    release: Callable[[], None] = lambda: None
    # Fast paths to the same data. A copy of the study with different rows must not inherit them.
    _builder: FeatureBuilder | None = field(default=None, init=False)
    _validation: DataFrame | None = field(default=None, init=False)

    @classmethod
    def build(cls, builder: FeatureBuilder) -> Study:
        """Stage the validation rows. Training rows are built directly into each fit's parts.

        If the retail chain is so large that an item's rows span several tasks, all rows are staged.
        """
        settings = builder.settings
        dictionaries = builder.dimensions.names
        features_df = builder.rows(settings.labelled_months)
        if not builder.history.fits_strips:
            features_df, release = stage_large(features_df, "features")
            return cls(features_df, settings, dictionaries, release)
        validation_df, release = stage_large(
            builder.rows(settings.validation_months), "features"
        )
        study = cls(features_df, settings, dictionaries, release)
        study._builder, study._validation = builder, validation_df
        return study

    @classmethod
    def from_inputs(
        cls, inputs: Inputs, settings: Settings, codebook: CodeBook | None = None
    ) -> Study:
        months = settings.labelled_months
        return cls.build(FeatureBuilder.from_inputs(inputs, settings, months, codebook))

    @property
    def validation(self) -> DataFrame:
        if self._validation is not None:
            return self._validation
        return self.months(self.settings.validation_months)

    def months(self, months: Collection[int]) -> DataFrame:
        return self.rows.filter(in_months(months))

    def training_set(
        self, before: int | None = None, folder: TemporaryFolder | None = None
    ) -> TrainingSet:
        """Build a training set, in ``folder`` if given.

        ``before`` is the exclusive end month and defaults to the validation month.
        """
        end_month = self.settings.validation_month if before is None else before
        months = range(self.settings.warmup_months, end_month)
        features = self.settings.features
        if self._builder and (
            train_months := set(months) & set(self.settings.labelled_months)
        ):
            return TrainingSet.build(
                self._builder.ranged_rows(train_months), features, self.names, folder
            )
        return TrainingSet.prepare(self.months(months), features, self.names, folder)

    def fit(self, boosting: Boosting) -> FitResult:
        """Fit on the training months, using the validation rows only for early stopping."""
        return self.training_set().fit(boosting, self.validation)

    def run(
        self,
        fit_result: FitResult,
        metrics: dict,
        version: int | None = None,
        **extra_settings: object,
    ) -> Run:
        """Build the runs table record for a fit, including every setting that affected it."""
        extra_settings[PARALLELISM] = self.rows.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        settings = asdict(self.settings) | asdict(fit_result.boosting) | extra_settings
        return Run(
            "boosted_trees",
            settings,
            metrics,
            version,
            fit_result.train_curve,
            fit_result.valid_curve,
        )


def fit_once(builder: FeatureBuilder, boosting: Boosting) -> FitResult:
    """Fit one model on the builder's labelled rows, then delete the staged data."""
    study = Study.build(builder)
    fit_result = study.fit(boosting)
    fit_result.train.release()
    study.release()
    return fit_result
