"""Decompose predictions into feature contributions along each row's decision paths.

A node's value is what its tree would add to the prediction if the node were a leaf. Each split on
a path attributes the change in value to the split feature. Contributions therefore depend only on
the leaf reached, and are computed once per leaf rather than once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from shelfcast.columns import PREDICTION
from shelfcast.errors import DataError
from shelfcast.model.boosting import DemandModel
from shelfcast.operators.joins import fan_out
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import stage

TOLERANCE = 1e-6
# Approximate width of a contribution row, relative to the row width the broadcast limit assumes.
_CONTRIBUTION_ROW_WIDTH = 3


def explain(model_folder: Location, df: DataFrame, key: str) -> DataFrame:
    """Explain the saved model's unclipped ``prediction``, with one row per ``key`` and feature.

    Raises ``DataError`` unless ``base_value`` plus a key's ``contribution`` values matches its
    prediction. ``feature_value`` is the input value, with nulls preserved. ``key`` must be unique.
    """
    model = DemandModel.load(model_folder)
    features = model.encoder.features
    contrib_cols = [f"credit_{i}" for i in range(len(features))]
    bias, contribs = _leaf_contributions(
        model_folder, model.trees.treeWeights, contrib_cols
    )

    scored_df = stage(
        model.predict(df.select(key, *features), leaves="leaves"), "paths"
    )
    leaf_ids = vector_to_array("leaves").cast("array<int>")
    leaves_df = scored_df.select(key, posexplode(leaf_ids).alias("tree", "leaf"))
    contribs_df = df.sparkSession.createDataFrame(contribs)
    size = _CONTRIBUTION_ROW_WIDTH * len(contribs)
    # A row's leaves stay in one task, so contributions are aggregated map-side before the shuffle.
    sums = fan_out(leaves_df, contribs_df, ["tree", "leaf"], size).groupBy(key)
    sums = sums.agg(*(F.sum(name).alias(name) for name in contrib_cols))
    explained_df = stage(
        scored_df.drop("leaves").join(sums, key, "left"), "explanations"
    )

    total = sum(map(col, contrib_cols), lit(bias))
    within_tolerance = (F.abs(total - col(PREDICTION)) <= TOLERANCE).eqNullSafe(True)
    if mismatch := explained_df.filter(~within_tolerance).first():
        raise DataError(
            f"the contributions for {key} {mismatch[key]} miss its prediction"
        )
    feature_structs = [
        struct(
            lit(name).alias("feature_name"),
            col(name).cast("double").alias("feature_value"),
            col(contrib_col).alias("contribution"),
        )
        for name, contrib_col in zip(features, contrib_cols, strict=True)
    ]
    base_value = lit(bias).alias("base_value")
    return explained_df.select(
        key, inline(array(*feature_structs)), base_value, PREDICTION
    )


def _leaf_contributions(
    model_folder: Location, weights: Sequence[float], contrib_cols: Sequence[str]
) -> tuple[float, pa.Table]:
    """Return the sum of the root values and the feature contributions per ``tree`` and ``leaf``.

    Spark saves a tree's nodes as a table, with IDs assigned in pre-order. Leaves are numbered in
    the same order. The table's size depends only on the model, not on the data being scored.
    """
    nodes_df = model_folder.spark.read.parquet((model_folder / "trees" / "data").path)
    fields = ("id", "prediction", "leftChild", "rightChild", "split.featureIndex")
    nodes = sorted(
        nodes_df.select("treeID", *(f"nodeData.{name}" for name in fields)).collect()
    )
    values = {
        (tree, node): weights[tree] * prediction for tree, node, prediction, *_ in nodes
    }

    pending = {}
    leaves = []
    contribs = []
    leaf_counts = [0] * len(weights)
    for tree, node, _, left, right, feature_idx in nodes:
        path_contribs = pending.pop(node) if node else np.zeros(len(contrib_cols))
        if left < 0:
            leaves.append((tree, leaf_counts[tree]))
            contribs.append(path_contribs)
            leaf_counts[tree] += 1
            continue
        for child in (left, right):
            pending[child] = path_contribs.copy()
            pending[child][feature_idx] += values[tree, child] - values[tree, node]
    columns = [*np.array(leaves, np.int32).T, *np.array(contribs).T]
    bias = sum(values[tree, 0] for tree in range(len(weights)))
    return bias, pa.table(columns, ["tree", "leaf", *contrib_cols])
