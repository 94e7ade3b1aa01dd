import math

from pyspark.sql import functions as F

from txnscope.operators import encoding, metrics, profiling, splitting
from txnscope.operators.splitting import time_cuts

EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def scored(spark):
    return spark.createDataFrame(EXAMPLE, "score double, is_fraud int")


def test_ranking_metrics_example(spark):
    r = metrics.ranking_metrics(scored(spark)).first()
    assert (r.positives, r.negatives) == (3, 3)
    assert math.isclose(r.roc_auc, 13 / 18)
    assert math.isclose(r.average_precision, 34 / 45)


def test_threshold_metrics_example(spark):
    r = metrics.threshold_metrics(scored(spark), threshold=0.8).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    assert math.isclose(r.precision, 2 / 3) and math.isclose(r.recall, 2 / 3) and math.isclose(r.f1, 2 / 3)
    r = metrics.threshold_metrics(scored(spark), threshold=0.95).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "score double, is_fraud int")
    r = metrics.ranking_metrics(df).first()
    assert r.roc_auc is None and r.average_precision is None


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(x), 0) for x in (1, 2, 3, 4, 100)], "v double, is_fraud int")
    r = profiling.box_stats(df, ["v"]).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers, r.n) == (2.0, 3.0, 4.0, 1.0, 4.0, 1, 5)


def test_time_cuts():
    assert time_cuts(90) == (62, 76)
    assert time_cuts(9940) == (6958, 8449)


def test_chronological_split_sizes_and_order(spark):
    rows = [(f"t{i:03d}", i // 3, i % 2) for i in range(90)]
    df = spark.createDataFrame(rows, "transaction_id string, ts long, is_fraud int").withColumn("timestamp", F.timestamp_seconds("ts"))
    out = splitting.chronological_split(df.repartition(7))
    counts = {r[0]: r[1] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 14, "test": 14}
    bounds = {r[0]: (r[1], r[2]) for r in out.groupBy("split").agg(F.min("ts"), F.max("ts")).collect()}
    assert bounds["train"][1] <= bounds["validation"][0] <= bounds["validation"][1] <= bounds["test"][0]


def test_time_split_breaks_ties_by_id_and_takes_small_tables(spark):
    def split(n):
        df = spark.createDataFrame([(f"t{i}",) for i in range(n)], "transaction_id string").withColumn("timestamp", F.timestamp_seconds(F.lit(7)))
        return [r["split"] for r in splitting.chronological_split(df).orderBy("transaction_id").collect()]

    assert split(0) == []
    assert split(1) == ["test"]
    assert split(2) == ["train", "test"]
    assert split(10) == ["train"] * 7 + ["validation"] + ["test"] * 2


def test_stratified_split_and_sample(spark):
    rows = [(f"t{i:04d}", 1 if i % 50 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud int")
    a = {r[0]: r[1] for r in splitting.stratified_split(df.repartition(3)).select("transaction_id", "split").collect()}
    b = {r[0]: r[1] for r in splitting.stratified_split(df.repartition(5)).select("transaction_id", "split").collect()}
    assert a == b
    sizes = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validation", "test")}
    assert sizes == {"train": 700, "test": 150, "validation": 150}
    frauds = {s: sum(1 for k, v in a.items() if v == s and int(k[1:]) % 50 == 0) for s in sizes}
    assert abs(frauds["test"] - 3) <= 1 and abs(frauds["train"] - 14) <= 1
    sample = splitting.exact_sample(df, 0.30)
    assert sample.count() == 300


def test_scaler_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    r = encoding.fit_scaler(df, ["x"]).first()
    assert math.isclose(r["mean"], 2.0) and math.isclose(r["std"], math.sqrt(2 / 3))
    z = [(x - 2.0) / r["scale"] for x in (1, 2, 3)]
    assert [round(v, 4) for v in z] == [-1.2247, 0.0, 1.2247]


def test_summary_text_rounding(spark):
    df = spark.createDataFrame([(3, 1, 0.01945), (0, 0, None)], "total long, fraud_count long, fraud_rate double")
    lines = profiling.format_summary(df.limit(1)).collect()
    assert [r.text for r in lines] == ["Total transactions: 3", "Fraud count: 1", "Fraud rate: 0.0194"]
    lines = profiling.format_summary(df.where("total = 0")).collect()
    assert lines[2].text == "Fraud rate: n/a"


def test_ranking_metrics_need_both_classes(spark):
    only_fraud = spark.createDataFrame([(1, 0.9), (1, 0.2)], "is_fraud int, score double")
    report = metrics.evaluate(only_fraud).first()
    assert (report.ROC_AUC, report.PR_AUC, report.Precision) == (None, None, 1.0)
