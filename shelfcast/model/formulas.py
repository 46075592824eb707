"""Inline small models as SQL expressions, avoiding joins and per-row feature vectors."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfcast.model.boosting import DemandModel
from shelfcast.model.ensembles import Ensemble

# Spark sums multiple trees with a BLAS routine that SQL expressions cannot match bit for bit.
_MAX_TREES = 1
# Above these limits, compiling the expression costs more than it saves.
_MAX_NODES, _MAX_CATEGORIES = 1_000, 1_000

# The JVM does not JIT-compile methods over this many bytes, so Spark must generate smaller ones.
SHORT_METHODS_CONF = {"spark.sql.codegen.hugeMethodLimit": 8_000}


def can_inline_model(model: DemandModel) -> bool:
    return (
        model.rounds <= _MAX_TREES
        and model.trees.totalNumNodes <= _MAX_NODES
        and max(model.encoder.sizes.values()) <= _MAX_CATEGORIES
    )


def build_prediction_expr(model: DemandModel) -> Column:
    """Build an expression for the unclipped prediction that references feature columns by name."""
    encoder = model.encoder
    ensemble = Ensemble.of(model.trees)
    values = {
        (row.feature_name, row.code): row.value for row in encoder.dictionary.collect()
    }

    def to_sql(node: JavaObject) -> str:
        if not node.numDescendants():
            return f"{node.prediction()!r}D"
        split = node.split()
        left = to_sql(node.leftChild())
        right = to_sql(node.rightChild())
        if (name := encoder.features[split.featureIndex()]) not in encoder.sizes:
            feature_sql = encoder.slot_sql(name, "float")
            return f"if({feature_sql} <= {split.threshold()!r}D, {left}, {right})"
        # Null and unseen values share the last index, so that side must be the else branch.
        if encoder.sizes[name] in (codes := list(split.leftCategories())):
            codes, left, right = list(split.rightCategories()), right, left
        in_list = ", ".join(f"{values[name, code]}L" for code in codes)
        return f"if({name} IN ({in_list}), {left}, {right})"

    trees = zip(ensemble.trees, ensemble.weights, strict=True)
    return expr(
        " + ".join(f"{weight!r}D * {to_sql(tree.rootNode())}" for tree, weight in trees)
    )
