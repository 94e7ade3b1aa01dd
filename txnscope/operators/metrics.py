"""Exact rare-class metrics: ROC AUC, average precision and threshold metrics.

ROC AUC and average precision group rows by distinct score, then accumulate
positives and negatives from the highest score down, so tied scores form a
single threshold. The accumulation is a distributed prefix sum; no binning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ranking import prefix_sums
from txnscope.schema import LABEL


def _labelled(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def ranking_metrics(df: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """One row: positives, negatives, roc_auc and average_precision (null when undefined)."""
    rows = _labelled(df, label, score)
    by_score = rows.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("p"), F.count_if(F.col(label) != 1).cast("long").alias("n")
    )
    acc = prefix_sums(by_score, [F.col("_s").desc()], {"tp": F.col("p"), "fp": F.col("n")})
    agg = acc.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2.0)).alias("_roc"),
        F.sum(F.col("p") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
    )
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(
        "positives",
        "negatives",
        F.when((P > 0) & (N > 0), F.col("_roc") / (P.cast("double") * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_ap") / P).alias("average_precision"),
    )


def threshold_metrics(df: DataFrame, label: str = LABEL, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 of class 1 with ``score >= threshold`` (0 when undefined)."""
    rows = _labelled(df, label, score)
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    agg = rows.agg(
        F.count_if(pred & pos).cast("long").alias("tp"),
        F.count_if(pred & ~pos).cast("long").alias("fp"),
        F.count_if(~pred & pos).cast("long").alias("fn"),
        F.count_if(~pred & ~pos).cast("long").alias("tn"),
    )

    def ratio(num, den):
        return F.when(den > 0, num / den.cast("double")).otherwise(F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def best_threshold(df: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """One row with the ``threshold`` of the highest ``f1`` among all distinct scores, the highest on ties; none without labelled rows."""
    rows = _labelled(df, label, score)
    counts = rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(F.count_if(F.col(label) == 1).alias("p"), F.count("*").alias("n"))
    positives = rows.where(F.col(label) == 1).count()
    flagged = prefix_sums(counts, [F.col("threshold").desc()], {"tp": F.col("p"), "flagged": F.col("n")})
    f1 = 2 * F.col("tp") / (F.col("flagged") + F.lit(positives)).cast("double")
    return flagged.select("threshold", f1.alias("f1")).orderBy(F.desc("f1"), F.desc("threshold")).limit(1)


def evaluate(df: DataFrame, label: str = LABEL, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """The one-row report: ROC_AUC, PR_AUC, Precision, Recall, F1."""
    r = ranking_metrics(df, label, score)
    t = threshold_metrics(df, label, score, threshold)
    # Both sides are single rows.
    both_classes = (F.col("tp") + F.col("fn") > 0) & (F.col("fp") + F.col("tn") > 0)
    return r.crossJoin(t).select(
        F.when(both_classes, F.col("roc_auc")).alias("ROC_AUC"),
        F.when(both_classes, F.col("average_precision")).alias("PR_AUC"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1"),
    )


def flag_predictions(df: DataFrame, probability: str = "fraud_probability", threshold: float = 0.5) -> DataFrame:
    """``fraud_prediction`` 1 when the probability is at least ``threshold``, 0 below, null when null."""
    return df.withColumn("fraud_prediction", (F.col(probability) >= F.lit(threshold)).cast("int"))


def scoring_summary(scored: DataFrame) -> DataFrame:
    """Total, predicted fraud and predicted rate (0 with none flagged, null with no rows)."""
    agg = scored.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("fraud_prediction") == 1).alias("predicted_fraud"))
    return agg.select(
        F.col("total").cast("long"),
        F.col("predicted_fraud").cast("long"),
        F.when(F.col("total") > 0, F.col("predicted_fraud") / F.col("total").cast("double")).alias("predicted_rate"),
    )


def prediction_distribution(scored: DataFrame) -> DataFrame:
    """Rows per predicted class, null included as its own group."""
    return scored.groupBy("fraud_prediction").agg(F.count(F.lit(1)).cast("long").alias("count"))
