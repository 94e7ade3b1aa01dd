"""Boosted trees: the same by one task or many, stopped or not, cut short or fitted short; and what they predict."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnscope.operators import boosting
from txnscope.operators.boosting import Growth, as_model, boost
from txnscope.operators.feature_table import FeatureSpec
from txnscope.operators.models import Candidate, fit, probability, shortened

FEATURES = ["x", "y", "flag", "same"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    made = [(f"t{k}", rng.gauss(0, 1), float(rng.randint(0, 9)), float(rng.random() < 0.2), 1.0) for k in range(600)]
    labelled = [(*r, int(r[1] + 0.3 * r[2] + 2 * r[3] + rng.gauss(0, 0.5) > 3), 1.0 + (k % 3)) for k, r in enumerate(made)]
    return spark.createDataFrame(labelled, "transaction_id string, x double, y double, flag double, same double, is_fraud int, w double").cache()


def trees_of(found):
    return [(r["round"], r["loss"], r["nodes"]) for r in found.orderBy("round").collect()]


def test_many_tasks_grow_the_trees_of_one(rows):
    one = trees_of(boost(rows, FEATURES, "is_fraud", "w", Growth(4, 0.3, leaves=7), 3))
    many = trees_of(boost(rows, FEATURES, "is_fraud", "w", Growth(4, 0.3, leaves=7), 3, task_rows=0))
    assert [r for r, _, _ in one] == [1, 2, 3] and [loss for _, loss, _ in one] == pytest.approx([loss for _, loss, _ in many])
    for (_, _, a), (_, _, b) in zip(one, many, strict=True):
        assert [n["split"] for n in json.loads(a)] == [n["split"] for n in json.loads(b)]
        assert sum(n["leftChild"] < 0 for n in json.loads(a)) <= 7


def test_trees_do_not_depend_on_how_rows_are_dealt(rows):
    uneven = rows.withColumn("w", F.col("w") / 7)
    fitted = lambda found, **more: trees_of(boost(found, FEATURES, "is_fraud", "w", Growth(4, 0.3), 3, **more))
    assert fitted(uneven) == fitted(uneven.orderBy("x")) == fitted(uneven.repartition(3, "y"), task_rows=0)


def test_features_that_exclude_each_other_share_a_column():
    bins = np.array([[1, 0, 3, 0], [0, 2, 3, 0], [0, 0, 0, 1], [1, 0, 1, 0]], dtype="u1")
    columns, places = boosting.packed_bins(bins)
    assert columns.shape == (4, 2)
    for row, packed in zip(bins, columns, strict=True):
        held = {k * boosting.BINS + value for k, value in enumerate(packed.tolist())}
        assert [k for k, value in enumerate(row) if value and places[k, value] in held] == np.flatnonzero(row).tolist()


def test_a_stopped_fit_goes_on_and_equals_one_that_was_not_stopped(spark, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(boosting, "SAVED_ROUNDS", 4)
    fitted = lambda rounds, path: boost(rows, FEATURES, "is_fraud", "w", Growth(3, 0.2), rounds, str(tmp_path / path))
    whole = trees_of(fitted(10, "whole"))

    grown, starts = boosting._in_one_task, []

    def failing(state, edges, growth, first, last):
        starts.append(first)
        if first == 5 and len(starts) == 2:
            raise RuntimeError("stopped")
        return grown(state, edges, growth, first, last)

    monkeypatch.setattr(boosting, "_in_one_task", failing)
    with pytest.raises(RuntimeError):
        fitted(10, "stopped")
    assert trees_of(fitted(10, "stopped")) == whole and starts == [1, 5, 5, 9]
    assert trees_of(fitted(6, "stopped")) == whole[:6] == trees_of(fitted(6, "short"))
    assert len(starts) == 6  # the shorter model needed no further rounds, only the new one did


def test_model_predicts_what_the_losses_say(rows):
    trees = boost(rows, FEATURES, "is_fraud", "w", Growth(3, 0.3), 5)
    losses = [loss for _, loss, _ in trees_of(trees)]
    assert losses == sorted(losses, reverse=True) and losses[0] < math.log(2)
    scored = as_model(trees, len(FEATURES)).transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    chance = vector_to_array("probability")[F.col("is_fraud")]
    assert scored.agg(F.sum(-F.log(chance) * F.col("w")) / F.sum("w")).first()[0] == pytest.approx(losses[-1])


@pytest.mark.parametrize("cand", [Candidate("b", "gbt", None, trees=6, depth=3), Candidate("f", "forest", None, trees=6, depth=3)])
def test_shortened_models_hold_the_first_trees(rows, cand):
    spec = FeatureSpec(FEATURES, {}, {})
    model = fit(cand, rows, spec, {0: 300, 1: 300})
    short = shortened(model, 2)
    assert short.stages[-1].getNumTrees == 2
    assert [t.toDebugString.split("\n", 1)[1] for t in short.stages[-1].trees] == [t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees[:2]]
    if cand.kind == "gbt":
        refitted = fit(Candidate("b", "gbt", None, trees=2, depth=3), rows, spec, {0: 300, 1: 300})
        chances = [dict(map(tuple, probability(m, rows).collect())) for m in (short, refitted)]
        assert chances[0] == pytest.approx(chances[1])


def test_no_rows_give_no_trees(rows):
    assert trees_of(boost(rows.limit(0), FEATURES, "is_fraud", "w", Growth(3, 0.3), 2)) == []
