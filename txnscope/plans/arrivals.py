"""Batch view of arrivals: merge prepared inbox payments into the prepared history, and restate what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parse import parse_iso_timestamp
from txnscope.functions.text import normalize_text
from txnscope.operators.late_arrivals import restate_windows
from txnscope.plans.features import customer_trailing_windows
from txnscope.plans.inputs import fingerprint, inbox_payments, prepared
from txnscope.schema import BATCH_FILE, CUSTOMER_ID, LINE_NO, SENTINELS, TIMESTAMP, TRANSACTION_ID, WINDOW_FEATURES
from txnscope.sources.sinks import checkpointed, new_output_path, replace_stage, reuse_or_write, write_stage
from txnscope.streaming.jobs import merge_into_history


def merge_arrivals_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with inbox arrivals upserted by transaction id (first landed wins); rerunning changes nothing."""
    merged = merge_into_history(prepared(spark, data_dir), prepared(spark, data_dir, "payments_inbox"))
    return write_stage(merged, new_output_path(spark, "history"))


def restate_late_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier payments whose trailing windows the inbox changes, with new and old values.

    The stage table ``window_features`` then holds the restated windows of the history.
    """
    columns = [TRANSACTION_ID, CUSTOMER_ID, TIMESTAMP, *WINDOW_FEATURES]
    history = reuse_or_write(spark, "prepared_history", fingerprint(spark, data_dir), lambda: prepared(spark, data_dir))
    stored = reuse_or_write(spark, "window_features", fingerprint(spark, data_dir), lambda: customer_trailing_windows(spark, data_dir))
    merged = checkpointed(merge_into_history(history, prepared(spark, data_dir, "payments_inbox")))
    restated = write_stage(restate_windows(history, merged, stored), new_output_path(spark, "restated"))
    unchanged = stored.join(restated, TRANSACTION_ID, "left_anti")
    replace_stage(unchanged.union(restated.select(*columns)), "window_features")
    return restated


def load_strictly(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each landed file, and the lines of the files without a timestamp text that does not parse.

    The report has the number of ``rows``, and the first offending line with its text, ``bad_line`` and ``bad_text``, or
    nulls. Missing timestamps do not offend. Accepted lines are as landed, with their time parsed.
    """
    text = normalize_text(TIMESTAMP)
    given = F.col(TIMESTAMP).isNotNull() & ~text.isin(*SENTINELS, "nat")
    offends = given & parse_iso_timestamp(TIMESTAMP).isNull()
    first = F.min(F.when(offends, F.struct(F.col(LINE_NO).alias("line"), F.col(TIMESTAMP).alias("text"))))
    report = checkpointed(landed.groupBy(BATCH_FILE).agg(F.count("*").alias("rows"), first.alias("first")))
    accepted = landed.join(report.where("first IS NULL"), BATCH_FILE, "left_semi").withColumn(TIMESTAMP, parse_iso_timestamp(TIMESTAMP))
    return report.select(BATCH_FILE, "rows", F.col("first.line").alias("bad_line"), F.col("first.text").alias("bad_text")), accepted


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox files whose timestamps all parse into the stage table ``strict_load``; report on every file."""
    report, accepted = load_strictly(inbox_payments(spark, data_dir))
    replace_stage(accepted, "strict_load")
    return report
