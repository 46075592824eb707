"""A streaming job that enriches incoming shop-item pairs with their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PAIR_ID
from shelfcast.operators.cleaning import merge_shops
from shelfcast.operators.codes import CodeBook
from shelfcast.operators.features import FeatureBuilder, finalize_features
from shelfcast.operators.stored_history import StoredHistory
from shelfcast.plans.reading import read_category_encodings
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.files import Journal, Location
from shelfcast.sources.inputs import Inputs, DimensionTables, read_input, stream_input
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import BatchCommit, Table, resolve_output_folder
from shelfcast.streaming.runner import FILES_PER_BATCH, drain


def stream_pair_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    refresh: bool = False,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Append forecast-month features for each incoming pair, computed from stored history.

    The history is built from the sales and dimension tables on the first run, and rebuilt only on
    ``refresh`` or when the settings or encodings change. Previously processed pairs keep their
    rows. A batch reads only the history shards that contain its items. With ``model_dir``, cities
    and major categories use the encodings of the production model in that directory.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    month = settings.forecast_month
    encodings = read_category_encodings(spark, model_dir)
    history = _load_or_build_history(
        output_folder / "history", data_dir, settings, encodings, refresh
    )
    feature_table = Table(output_folder / "pair_features")

    def process_batch(batch_df: DataFrame, batch_commit: BatchCommit) -> None:
        with staged(batch_df, "pairs") as pairs:
            features_df = finalize_features(
                history.of_items(pairs).pair_rows(pairs, month), settings
            )
            feature_table.append(
                features_df.select(PAIR_ID, *settings.features), batch_commit
            )

    pairs_stream = stream_input(spark, data_dir, "forecast_pairs", files_per_batch)
    drain(merge_shops(pairs_stream, settings), feature_table, process_batch)
    return feature_table.read()


def _load_or_build_history(
    folder: Location,
    data_dir: str,
    settings: Settings,
    encodings: CodeBook | None,
    refresh: bool,
) -> StoredHistory:
    spark = folder.spark
    journal = Journal(folder / "_journal")
    version, entry = journal.latest()
    cache_key = [repr(settings), encodings and encodings.folder.path]
    if refresh or entry.get("recipe") != cache_key:
        inputs = Inputs(
            read_input(spark, data_dir, "daily_sales"),
            DimensionTables.read(spark, data_dir),
        )
        builder = FeatureBuilder.from_inputs(
            inputs, settings, [settings.forecast_month], encodings
        )
        StoredHistory.write(builder.history, target := folder.new_child("history"))
        entry = {"folder": target.name, "recipe": cache_key}
        journal.add(version + 1, entry)
    return StoredHistory.open(folder / entry["folder"])
