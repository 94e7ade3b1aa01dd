"""Thresholds, explanations, drift, dummies, late payments and strict loads against brute force, on small made-up rows."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from txnscope.operators.cleaning import apply_corrections, corrections_map
from txnscope.operators.drift import column_drift
from txnscope.operators.encoding import active_levels
from txnscope.operators.feature_table import FeatureSpec
from txnscope.operators.metrics import best_threshold
from txnscope.operators.models import Candidate, explain, fit, load, probability, save, saved_setting
from txnscope.plans.arrivals import load_strictly
from txnscope.sources.sinks import current_stage, replace_stage


def test_best_threshold_equals_trying_every_score(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 12) / 12, int(rng.random() < 0.3)) for _ in range(80)] + [(None, 1), (0.5, None)]
    known = [r for r in rows if None not in r]

    def f1(t):
        hits, flagged = sum(y for s, y in known if s >= t), sum(s >= t for s, _ in known)
        return 2 * hits / (flagged + sum(y for _, y in known))

    found = best_threshold(spark.createDataFrame(rows, "score double, is_fraud int")).first()
    assert (found.f1, found.threshold) == max((f1(t), t) for t, _ in known)
    assert best_threshold(spark.createDataFrame([], "score double, is_fraud int")).count() == 0


def test_drift_equals_its_definition(spark):
    schema = "x double, kind string, flag boolean, empty double"
    old = [(1.0, "a", True, None), (2.0, "a", None, None), (3.0, "b", False, None), (4.0, None, True, None), (float("nan"), "b", True, None)]
    new = [(3.0, "b", True, 1.0), (4.0, "c", True, 2.0)]
    found = {r[0]: r[1:] for r in column_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["x", "empty"], ["kind", "flag"]).collect()}
    assert found["x"] == pytest.approx((0.5, 0.2, 0)) and found["kind"] == pytest.approx((0.5, 0.2, 0)) and found["flag"] == pytest.approx((0.25, 0.2, 0))
    assert found["empty"] == (None, 1, 0)
    same = column_drift(spark.createDataFrame(old, schema), spark.createDataFrame(old, schema), ["x"], ["kind"]).collect()
    assert [r.distance for r in same] == [0, 0]


def test_every_level_has_its_own_dummy(spark):
    vocab = spark.createDataFrame([("c", "a b"), ("c", "a-b"), ("b", "z")], "column_name string, value string")
    rows = spark.createDataFrame([("1", "a-b", "z"), ("2", "a b", None), ("3", "new", "new")], "id string, c string, b string")
    assert {r.id: (r.width, r.active) for r in active_levels(rows, vocab, ["b", "c"], "id").collect()} == {"1": (3, [0, 2]), "2": (3, [1]), "3": (3, [])}


def test_long_lists_of_corrections_are_joined(spark):
    known = spark.range(20_000).select(F.lit("channel").alias("column_name"), F.concat(F.lit("w"), "id").alias("wrong_value"), F.concat(F.lit("r"), "id").alias("right_value"))
    rows = spark.createDataFrame([("w7", 1), ("w19999", 2), ("web", 3), (None, 4), ("w7", 5)], "channel string, right int")
    fixes = corrections_map(known)
    assert sorted(map(tuple, apply_corrections(rows.withColumnRenamed("right", "n"), fixes).collect()), key=lambda r: r[1]) == [("r7", 1), ("r19999", 2), ("web", 3), (None, 4), ("r7", 5)]


PAYMENT = "transaction_id string, customer_id string, timestamp timestamp, amount_usd double, device_id string, ip_address string, is_fraud int, batch_file string, line_no long, received_at timestamp"


def test_files_with_a_bad_time_are_refused_whole(spark):
    rows = [("a", 1, "2025-07-01"), ("a", 2, "N/A"), ("a", 3, ""), ("b", 4, " 12:30:00"), ("b", 2, "2025-02-30 10:00:00"), ("b", 1, "2025-07-01"), ("c", 1, None), ("c", 1, "NaT")]
    report, accepted = load_strictly(spark.createDataFrame(rows, "batch_file string, line_no long, timestamp string"))
    assert {tuple(r) for r in report.collect()} == {("a", 3, None, None), ("b", 3, 2, "2025-02-30 10:00:00"), ("c", 2, None, None)}
    assert Counter(r.batch_file for r in accepted.collect()) == {"a": 3, "c": 2}


def test_explanations_equal_scoring_again(spark, tmp_path):
    rng = random.Random(6)
    rows = [(f"t{k}", rng.gauss(0, 1), rng.gauss(0, 1), float(k % 2)) for k in range(300)]
    table = spark.createDataFrame([(*r, int(r[1] + r[2] > 1)) for r in rows], "transaction_id string, x double, y double, z double, is_fraud int")
    spec, cand = FeatureSpec(["x", "y", "z"], {}, {}), Candidate("b", "gbt", None, trees=20, depth=3, rate=0.3)
    save(spark, fit(cand, table, spec, {0: 200, 1: 100}), spec, str(tmp_path / "model"), cand)
    model, _ = load(spark, str(tmp_path / "model"))
    assert saved_setting(spark, str(tmp_path / "model")) == cand
    means = {"x": 0.1, "y": -0.2, "z": 0.5}
    scored = probability(model, table, ("transaction_id", "x", "y", "z")).where("fraud_probability >= 0.5")
    expected = {(r.transaction_id, c): r.fraud_probability for r in scored.collect() for c in means}
    for c, mean in means.items():
        for r in probability(model, table.withColumn(c, F.lit(mean))).collect():
            if (r.transaction_id, c) in expected:
                expected[r.transaction_id, c] -= r.fraud_probability
    found = explain(model, scored, means, most=2).collect()
    best = {t: sorted(((-e, c) for (u, c), e in expected.items() if u == t and e > 0))[:2] for t, _ in expected}
    assert {(r.transaction_id, r["rank"], r.feature, r.effect) for r in found} == {(t, k + 1, c, -e) for t, top in best.items() for k, (e, c) in enumerate(top)}
    with pytest.raises(FileNotFoundError):
        saved_setting(spark, str(tmp_path / "none"))


def test_a_replaced_stage_table_is_the_newest_whole_one(spark):
    replace_stage(spark.range(3), "replaced")
    replace_stage(spark.range(5), "replaced")
    with pytest.raises(Exception):
        replace_stage(spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id")), "replaced")
    assert current_stage(spark, "replaced").count() == 5
