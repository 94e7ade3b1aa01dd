"""Evaluation and scoring-report jobs, with the legacy rules score standing in for a
model probability so the metrics can be checked without a fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import metrics
from txnscope.plans.features import labelled_split
from txnscope.plans.inputs import prepared
from txnscope.schema import CUSTOMER_ID, DEVICE_ID, IP_ADDRESS, LABEL, TIMESTAMP, TRANSACTION_ID
from txnscope.sources.sinks import new_output_path, write_report

SCORE = "risk_score_internal"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the rules score against the label (ties count half)."""
    return metrics.ranking_metrics(prepared(spark, data_dir), LABEL, SCORE).select("positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact average precision of the rules score against the label."""
    return metrics.ranking_metrics(prepared(spark, data_dir), LABEL, SCORE).select("positives", "average_precision")


def threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at a threshold."""
    return metrics.threshold_metrics(prepared(spark, data_dir), LABEL, SCORE, threshold)


def test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row test-split report of the rules score; written as the metrics table."""
    test = labelled_split(spark, data_dir).where(F.col("split") == "test")
    report = metrics.evaluate(test, LABEL, SCORE, 0.5)
    write_report(report, new_output_path(spark, "metrics"))
    return report


def flagged_inbox(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    df = prepared(spark, data_dir, "payments_inbox")
    scored = df.select(TRANSACTION_ID, CUSTOMER_ID, DEVICE_ID, IP_ADDRESS, TIMESTAMP, F.col(SCORE).alias("fraud_probability"))
    return metrics.flag_predictions(scored, "fraud_probability", threshold)


def flag_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction per prepared inbox payment at threshold 0.5, with its metadata."""
    return flagged_inbox(spark, data_dir)


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after scoring the inbox batch."""
    return metrics.scoring_summary(flagged_inbox(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored inbox payments per predicted class."""
    return metrics.prediction_distribution(flagged_inbox(spark, data_dir))
