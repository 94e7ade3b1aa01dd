"""Random forests: the same by sums of many tasks or by single tasks, whole, and what the stored model predicts."""

import pickle
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnscope.operators.boosting import bin_edges
from txnscope.operators.forests import Planting, as_forest, binned_blocks, grow_forest

FEATURES = ["x", "y", "flag"]
PLAN = Planting(trees=6, depth=30, tried=2, seed=42, bins=64, weights=(0.6, 3.0))


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    made = [(f"t{k}", rng.gauss(0, 1), float(rng.randint(0, 9)), float(rng.random() < 0.2)) for k in range(900)]
    labelled = [(*r, int(r[1] + 0.3 * r[2] + rng.gauss(0, 0.5) > 2.5), 3 * r[1] + r[3] if k % 9 else None) for k, r in enumerate(made)]
    return spark.createDataFrame(labelled, "id string, x double, y double, flag double, label int, amount double").cache()


def grown(rows, plan, label, **more):
    edges = bin_edges(rows, FEATURES)
    trees = grow_forest(binned_blocks(rows, FEATURES, edges, ["id"], [label]), label, 3, rows.count(), plan, **more)
    return edges, trees, {r["tree"]: pickle.loads(r["branches"]) for r in trees.collect()}


def by_path(tree):
    return {p: (f, b, tuple(s)) for p, f, b, s in zip(tree.path.tolist(), tree.feature.tolist(), tree.last_bin.tolist(), tree.sums.tolist(), strict=True)}


@pytest.mark.parametrize("depth", [4, 30])
def test_trees_do_not_depend_on_where_they_grow(rows, depth):
    plan = replace(PLAN, depth=depth)
    one = grown(rows, plan, "label")[2]
    assert len(one) == 6 and len({len(t.feature) for t in one.values()}) > 1
    for task_rows in (0, 200):
        other = grown(rows.repartition(3, "x"), plan, "label", task_rows=task_rows)[2]
        assert [by_path(one[k]) for k in range(6)] == [by_path(other[k]) for k in range(6)]
    assert max(int(t.path.max()).bit_length() for t in one.values()) <= depth + 1


def test_unlimited_trees_grow_until_leaves_are_pure(rows):
    odd = rows.withColumn("label", (F.col("y") % 2).cast("int"))
    for tree in grown(odd, replace(PLAN, tried=3), "label")[2].values():
        leaves = tree.sums[tree.feature < 0]
        assert ((leaves > 0).sum(axis=1) == 1).all()
        assert leaves.sum(axis=0).tolist() == tree.sums[0].tolist()
        assert 700 < tree.sums[0].sum() < 1100


def test_stored_forest_predicts_the_mean_of_its_leaves(rows):
    edges, trees, found = grown(rows, PLAN, "label", task_rows=200)
    scored = as_forest(trees, edges, PLAN).transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    for r in scored.select(*FEATURES, vector_to_array("probability")[1].alias("chance")).limit(50).collect():
        bins = np.array([[np.searchsorted(e, r[c]) for c, e in zip(FEATURES, edges, strict=True)]], dtype="u1")
        leaves = [tree.sums[tree.nodes(bins)[0]] * np.array(PLAN.weights) for tree in found.values()]
        assert r["chance"] == pytest.approx(np.mean([leaf[1] / leaf.sum() for leaf in leaves]))
