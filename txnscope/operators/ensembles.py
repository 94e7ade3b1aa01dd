"""Models of many trees, loaded quickly.

PySpark reads every attribute of a model when it is made, and so wraps each tree of an ensemble, which takes minutes for
a thousand trees. Here the trees are a property, which is read only when asked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BoostedModel(GBTClassificationModel):
    @property
    def trees(self) -> list:
        return GBTClassificationModel.trees.func(self)


class ForestModel(RandomForestClassificationModel):
    """Scores with the nodes of all trees in a few arrays; as objects, those of full-depth trees take each task minutes to read."""

    @property
    def trees(self) -> list:
        return RandomForestClassificationModel.trees.func(self)

    def transform(self, dataset: DataFrame, params: dict | None = None) -> DataFrame:
        """Add ``rawPrediction``, ``probability`` and ``prediction``."""
        if params:
            return self.copy(params).transform(dataset)
        if not hasattr(self, "scorer"):
            self.scorer = _forest_scorer(dataset.sparkSession, self.path, self.numClasses)
        chances = dataset.withColumn("_chances", self.scorer(vector_to_array(self.getFeaturesCol())))
        return chances.withColumns({
            self.getRawPredictionCol(): array_to_vector(F.transform("_chances", lambda x: x * self.getNumTrees)), self.getProbabilityCol(): array_to_vector("_chances"),
            self.getPredictionCol(): (F.array_position("_chances", F.array_max("_chances")) - 1).cast("double"),
        }).drop("_chances")


def _forest_scorer(spark: SparkSession, path: str, classes: int) -> Callable[[Column], Column]:
    """A function from an array of features to the mean chance of each class over the trees of the forest saved under ``path``."""
    node, split = F.col("nodeData"), F.col("nodeData.split")
    stats = [F.get(node["impurityStats"], k).alias(f"s{k}") for k in range(classes)]
    kept = ["treeID", node["id"].alias("id"), node["leftChild"].alias("left"), split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], 0).alias("most"), *stats]
    found = spark.read.parquet(f"{path}/data").select(*kept).toArrow()
    column = lambda name: found[name].to_numpy()
    order = np.lexsort((column("id"), column("treeID")))
    roots = np.flatnonzero(column("id")[order] == 0)
    feature, most = column("feature")[order], column("most")[order]
    left = column("left")[order] + np.repeat(roots, np.diff(np.append(roots, len(order))))
    chances = np.stack([column(f"s{k}")[order] for k in range(classes)], axis=1)
    chances = (chances / np.maximum(chances.sum(axis=1, keepdims=True), 1e-300)).astype("f8")

    @F.pandas_udf("array<double>")
    def scored(given: pd.Series) -> pd.Series:
        if not len(given):
            return pd.Series([], dtype=object)
        values, total = np.stack(given.to_list()), np.zeros((len(given), classes))
        flat, start = values.reshape(-1), np.arange(len(values)) * values.shape[1]
        for root in roots:
            node, rows = np.full(len(values), root), np.arange(len(values))
            while len(rows := rows[feature[node[rows]] >= 0]):
                at = node[rows]
                node[rows] = left[at] + (flat[start[rows] + feature[at]] > most[at])
            total += chances[node]
        return pd.Series(list(total / len(roots)))

    return scored


ENSEMBLES = {"GBTClassificationModel": BoostedModel, "RandomForestClassificationModel": ForestModel}


def load_ensemble(path: str, kind: type[BoostedModel] | type[ForestModel]) -> BoostedModel | ForestModel:
    """One saved ensemble of class ``kind``, which keeps its ``path``."""
    name = next(name for name, found in ENSEMBLES.items() if found is kind)
    model = kind(getattr(SparkContext._active_spark_context._jvm.org.apache.spark.ml.classification, name).load(path))
    model.path = path
    return model


def copy_ensemble(spark: SparkSession, source: str, path: str, trees: int | None = None) -> None:
    """Write the files of a saved ensemble, or of its first ``trees`` trees, under ``path``. The trees don't pass through the driver."""
    about, each, nodes = spark.read.text(f"{source}/metadata"), spark.read.parquet(f"{source}/treesMetadata"), spark.read.parquet(f"{source}/data")
    if trees is not None:
        about = about.select(F.regexp_replace("value", r'"numTrees": ?\d+', f'"numTrees":{trees}'))
        each, nodes = each.where(F.col("_1") < trees), nodes.where(F.col("treeID") < trees)
    about.write.text(f"{path}/metadata")
    each.coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes.write.parquet(f"{path}/data")
