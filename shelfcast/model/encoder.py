"""Encode feature rows as Spark ML feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from shelfcast.columns import CATEGORICAL_FEATURES
from shelfcast.operators.codes import CodeBook, Dictionaries
from shelfcast.operators.encoding import build_sorted_dictionary
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.files import Location

VECTOR_COLUMN = "features"

INDEX_COLUMNS = {
    "shop_id": "shop_index",
    "city": "city_index",
    "item_category_id": "category_index",
    "major_category": "major_index",
    "month": "month_index",
}

# A null item age becomes the sentinel -1. Other numeric nulls default to 0, meaning no sales.
_NULL_FILL_VALUES = {"passed_month": -1}

_DICTIONARY_SCHEMA = "feature_name string, value bigint, code int"


@dataclass(frozen=True)
class FeatureEncoder:
    """Indexes categorical features using the values seen in the training data.

    Attributes:
        features: Feature names, in vector order.
        dictionary: Lookup table of ``feature_name``, ``value`` and ``code`` (0-based per feature).
        sizes: Cardinality of each feature, also used as the index for null and unseen values.
        names: City and major category names for those features' values, where known.
    """

    features: tuple[str, ...]
    dictionary: DataFrame
    sizes: Mapping[str, int]
    names: Dictionaries

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        names: Dictionaries | None = None,
    ) -> FeatureEncoder:
        distinct_df = train_df.select(*CATEGORICAL_FEATURES).distinct()
        columns = [
            col(name).cast("bigint").alias(name) for name in CATEGORICAL_FEATURES
        ]
        values_df = distinct_df.unpivot([], columns, "feature_name", "value")
        codes_df = build_sorted_dictionary(values_df, "code")
        counts = dict(codes_df.groupBy("feature_name").count().collect())
        sizes = {name: counts.get(name, 0) for name in CATEGORICAL_FEATURES}
        code_offset = sum(
            when(col("feature_name") > name, size).otherwise(0)
            for name, size in sizes.items()
        )
        dictionary_df = codes_df.withColumn("code", col("code") - code_offset)
        return cls(tuple(features), dictionary_df, sizes, names or {})

    @property
    def category_counts(self) -> dict[str, int]:
        """Number of indexes per categorical feature, including the null/unseen index."""
        return {name: size + 1 for name, size in self.sizes.items()}

    def transform(self, df: DataFrame, precision: str = "double") -> DataFrame:
        """Add the index columns and feature vector, keeping rows with null or unseen values."""
        return self.with_indexes(df).select("*", self.vector(self.slots(precision)))

    def with_indexes(self, df: DataFrame) -> DataFrame:
        for name, index_col in INDEX_COLUMNS.items():
            entries_df = self.dictionary.filter(col("feature_name") == name)
            lookup_df = entries_df.selectExpr(
                f"value AS {name}", f"code AS {index_col}"
            )
            df = df.join(broadcast_if_small(lookup_df, self.sizes[name]), name, "left")
        return df.fillna(
            {index_col: self.sizes[name] for name, index_col in INDEX_COLUMNS.items()}
        )

    def slots(self, precision: str) -> Column:
        """Return an indexed row's features as a ``float`` or ``double`` array, filling nulls."""
        return array(*self.slot_columns(precision))

    def slot_columns(self, precision: str) -> list[Column]:
        """Return the same values as ``slots``, as one column per feature."""
        return [expr(self.slot_sql(name, precision)) for name in self.features]

    @staticmethod
    def slot_sql(name: str, precision: str) -> str:
        source_col = INDEX_COLUMNS.get(name, name)
        fill_value = _NULL_FILL_VALUES.get(name, 0)
        return f"{precision}(coalesce(double({source_col}), {fill_value}))"

    def vector(self, feature_array: Column) -> Column:
        vector = array_to_vector(feature_array.cast("array<double>"))
        return vector.alias(VECTOR_COLUMN, metadata=self._slot_attributes())

    def save(self, folder: Location) -> None:
        self.dictionary.hint("rebalance").write.parquet((folder / "dictionary").path)
        self.code_book(folder).start(self.names)
        (folder / "encoder.json").create_json(
            {"features": self.features, "sizes": self.sizes}
        )

    @classmethod
    def load(cls, folder: Location) -> FeatureEncoder:
        metadata = (folder / "encoder.json").read_json()
        reader = folder.spark.read.schema(_DICTIONARY_SCHEMA)
        dictionary_df = reader.parquet((folder / "dictionary").path)
        names = cls.code_book(folder).dictionaries()
        return cls(tuple(metadata["features"]), dictionary_df, metadata["sizes"], names)

    @staticmethod
    def code_book(folder: Location) -> CodeBook:
        """Return the code book of the encoder saved in ``folder``, including names added since."""
        return CodeBook(folder / "names")

    def _slot_attributes(self) -> dict:
        """Build the Spark ML column metadata that trees use to identify categorical features."""
        counts = self.category_counts
        attrs = {"numeric": [], "nominal": []}
        for idx, name in enumerate(self.features):
            if name in counts:
                attrs["nominal"].append(
                    {"idx": idx, "name": name, "num_vals": counts[name]}
                )
            else:
                attrs["numeric"].append({"idx": idx, "name": name})
        return {"ml_attr": {"attrs": attrs, "num_attrs": len(self.features)}}
