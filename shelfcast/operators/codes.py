"""Label encoding for cities and major categories that stays consistent with a saved model.

Assigning codes in sorted order works for a single run. But a model stores only the codes, so a new
city that sorts first would silently shift the code of every other city.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.columns import CITY, MAJOR_CATEGORY
from shelfcast.errors import DataError
from shelfcast.operators.encoding import build_sorted_dictionary
from shelfcast.parallel import run_concurrently
from shelfcast.sources.files import Location
from shelfcast.sources.tables import BatchCommit, Table

# Maps each encoded feature to its source name column.
NAME_COLUMNS = {CITY: "city_name", MAJOR_CATEGORY: "major_name"}

# Maps each encoded feature to its (name, code) lookup table.
Dictionaries = Mapping[str, DataFrame]

_ADDITIONS = "additions"


@dataclass(frozen=True)
class CodeBook:
    """Persisted, append-only encoding dictionaries. Codes are never changed or reused."""

    folder: Location

    def start(self, dictionaries: Dictionaries) -> None:
        def write_dictionary(feature: str) -> None:
            self._table(feature).append(dictionaries[feature], BatchCommit(_ADDITIONS))

        run_concurrently(
            *(partial(write_dictionary, feature) for feature in dictionaries)
        )

    def dictionaries(self) -> dict[str, DataFrame]:
        """Return the stored dictionaries, including names that are no longer in use."""
        tables = {feature: self._table(feature) for feature in NAME_COLUMNS}
        return {
            feature: table.read() for feature, table in tables.items() if table.exists()
        }

    def recode(self, df: DataFrame, feature: str) -> DataFrame:
        """Re-encode a feature using this codebook, preserving nulls.

        Unseen names are appended first and get the next available codes in code point order.
        Nothing is written if all names are already known.
        """
        name_col = NAME_COLUMNS[feature]
        table = self._table(feature)
        if not table.exists():
            raise DataError(
                f"the model has no names for {feature} in {self.folder.path}"
            )
        while True:
            # Optimistic concurrency: if another job commits first, this append is skipped and recomputed.
            commit = BatchCommit(_ADDITIONS, table.deliveries()[_ADDITIONS] + 1)
            dictionary_df = table.read()
            unseen_df = (
                df.select(name_col).dropna().join(dictionary_df, name_col, "left_anti")
            )
            if unseen_df.isEmpty():
                return (
                    df.drop(feature)
                    .join(dictionary_df, name_col, "left")
                    .select(*df.columns)
                )
            next_code = dictionary_df.agg(F.max(feature) + 1).first()[0] or 0
            new_entries_df = build_sorted_dictionary(unseen_df, feature)
            table.append(
                new_entries_df.withColumn(feature, col(feature) + next_code), commit
            )

    def _table(self, feature: str) -> Table:
        return Table(self.folder / feature)
