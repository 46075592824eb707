"""Build, concatenate and slice ensembles of Spark ML regression trees."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.model.trees import Node, Tree

LABEL = "label"


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts the weighted sum of its trees' predictions."""

    trees: tuple[JavaObject, ...] = ()
    weights: tuple[float, ...] = ()

    @classmethod
    def of(cls, model: GBTRegressionModel) -> Ensemble:
        return cls(tuple(model._java_obj.trees()), tuple(model.treeWeights))

    @classmethod
    def assemble(cls, trees: Sequence[Tree], arities: Sequence[int]) -> Ensemble:
        """Convert fitted trees to Spark ML trees, given each feature's number of categories."""
        models = tuple(_to_spark_tree(tree.root, arities) for tree in trees)
        return cls(models, tuple(tree.weight for tree in trees))

    def __len__(self) -> int:
        return len(self.trees)

    def __add__(self, other: Ensemble) -> Ensemble:
        return Ensemble(self.trees + other.trees, self.weights + other.weights)

    def __getitem__(self, rounds: slice) -> Ensemble:
        return Ensemble(self.trees[rounds], self.weights[rounds])

    @cached_property
    def model(self) -> GBTRegressionModel:
        """The equivalent Spark ML model, built in the JVM because PySpark has no API for it."""
        gateway = SparkSession.active().sparkContext._gateway
        package = gateway.jvm.org.apache.spark.ml.regression
        trees = gateway.new_array(package.DecisionTreeRegressionModel, len(self))
        weights = gateway.new_array(gateway.jvm.double, len(self))
        for i, (tree, weight) in enumerate(zip(self.trees, self.weights, strict=True)):
            trees[i], weights[i] = tree, float(weight)
        uid = f"boosted_{uuid.uuid4().hex[:12]}"
        num_features = self.trees[0].numFeatures()
        return GBTRegressionModel(
            package.GBTRegressionModel(uid, trees, weights, num_features)
        )

    def error_curve(self, labeled_df: DataFrame) -> tuple[float, ...]:
        """Compute the RMSE after each tree in a single pass over labeled feature vectors."""
        return tuple(
            map(math.sqrt, self.model.evaluateEachIteration(labeled_df, "squared"))
        )


def _to_spark_tree(root: Node, arities: Sequence[int]) -> JavaObject:
    gateway = SparkSession.active().sparkContext._gateway

    def new_java(class_name: str, *args: object) -> JavaObject:
        return getattr(gateway.jvm, f"org.apache.spark.{class_name}")(*args)

    def to_double_array(values: Sequence[float]) -> JavaObject:
        array = gateway.new_array(gateway.jvm.double, len(values))
        for i, value in enumerate(values):
            array[i] = float(value)
        return array

    def to_java(node: Node) -> JavaObject:
        moments = node.moments
        stats = new_java(
            "mllib.tree.impurity.VarianceCalculator",
            to_double_array(moments),
            int(moments[0]),
        )
        if not node.children:
            return new_java("ml.tree.LeafNode", node.mean, node.variance, stats)
        feature_idx, split_value = node.split
        if arities[feature_idx]:
            split = new_java(
                "ml.tree.CategoricalSplit",
                feature_idx,
                to_double_array(split_value),
                arities[feature_idx],
            )
        else:
            split = new_java("ml.tree.ContinuousSplit", feature_idx, split_value)
        metrics = (node.mean, node.variance, node.gain)
        return new_java(
            "ml.tree.InternalNode", *metrics, *map(to_java, node.children), split, stats
        )

    uid = f"tree_{uuid.uuid4().hex[:12]}"
    return new_java(
        "ml.regression.DecisionTreeRegressionModel", uid, to_java(root), len(arities)
    )
