import os
import random

import pytest

from txnscope.operators import models
from txnscope.plans import modelling
from txnscope.schema import IDENTIFIERS, LABEL, TIMESTAMP


def test_saved_model_scores_the_same(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    ctx = modelling.training_context(spark, data_dir)
    assert not {LABEL, TIMESTAMP, *IDENTIFIERS} & set(ctx.spec.features)
    cand = models.candidate("logistic_regression")
    model = models.fit(cand, ctx.rows("train"), ctx.spec, ctx.counts)
    before = {r[0]: r[1] for r in models.probability(model, ctx.rows("test")).collect()}
    path = str(tmp_path / "model")
    models.save(spark, model, ctx.spec, path)
    loaded, spec = models.load(spark, path)
    assert spec.features == ctx.spec.features
    after = {r[0]: r[1] for r in models.probability(loaded, ctx.rows("test")).collect()}
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in after.values())


def test_missing_model_raises(spark, tmp_path):
    try:
        models.load(spark, str(tmp_path / "absent"))
    except FileNotFoundError:
        return
    raise AssertionError("loading an absent model must fail")
