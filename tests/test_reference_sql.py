"""Spark jobs against their reference SQL in DuckDB, over the sf0.01 tables and the odd tables."""

import math
import os

import duckdb
import pytest

from txnscope.plans import arrivals, evaluation, features, preparation, profiling
from txnscope.plans import reference_sql as R

PAIRS = {
    "prepare_transactions": (preparation.prepare_transactions, R.PREPARED_SQL),
    "clean_transactions": (preparation.clean_transactions, R.CLEAN_SQL),
    "dedupe_transactions": (preparation.dedupe_transactions, R.DEDUPE_SQL),
    "ingestion_audit": (preparation.ingestion_audit, R.INGESTION_AUDIT_SQL),
    "duplicate_count": (preparation.duplicate_count, R.DUPLICATE_COUNT_SQL),
    "label_summary": (profiling.label_summary, R.LABEL_SUMMARY_SQL),
    "class_balance": (profiling.class_balance, R.CLASS_BALANCE_SQL),
    "rate_by_category": (profiling.rate_by_category, R.RATE_BY_CATEGORY_SQL),
    "rate_by_hour": (profiling.rate_by_hour, R.RATE_BY_HOUR_SQL),
    "rate_by_weekday": (profiling.rate_by_weekday, R.RATE_BY_WEEKDAY_SQL),
    "roc_auc": (evaluation.roc_auc, R.ROC_AUC_SQL),
    "average_precision": (evaluation.average_precision, R.AVERAGE_PRECISION_SQL),
    "threshold_metrics": (evaluation.threshold_metrics, R.THRESHOLD_METRICS_SQL),
    "customer_trailing_windows": (features.customer_trailing_windows, R.TRAILING_WINDOWS_SQL),
    "channel_velocity_rates": (profiling.channel_velocity_rates, R.CHANNEL_VELOCITY_SQL),
    "normalize_text_fields": (preparation.normalize_text_fields, R.NORMALIZE_TEXT_SQL),
    "fix_category_values": (preparation.fix_category_values, R.FIX_CATEGORY_SQL),
    "parse_timestamps": (preparation.parse_timestamps, R.PARSE_TIMESTAMPS_SQL),
    "coerce_numeric_fields": (preparation.coerce_numeric_fields, R.COERCE_NUMERIC_SQL),
    "read_dictionary": (preparation.read_dictionary, R.READ_DICTIONARY_SQL),
    "sanitize_column_names": (preparation.sanitize_column_names, R.SANITIZE_NAMES_SQL),
    "time_parts": (features.time_parts, R.TIME_PARTS_SQL),
    "amount_ratios": (features.amount_ratios, R.AMOUNT_RATIOS_SQL),
    "missing_report": (profiling.missing_report, R.MISSING_REPORT_SQL),
    "numeric_summary": (profiling.numeric_summary, R.NUMERIC_SUMMARY_SQL),
    "box_stats": (profiling.box_stats, R.BOX_STATS_SQL),
    "label_codes": (features.label_codes, R.LABEL_CODES_SQL),
    "rate_by_trailing_count": (profiling.rate_by_trailing_count, R.RATE_BY_TRAILING_COUNT_SQL),
    "channel_rate_export": (profiling.channel_rate_export, R.CHANNEL_RATE_EXPORT_SQL),
    "customer_timeline": (features.customer_timeline, R.CUSTOMER_TIMELINE_SQL),
    "chronological_split": (features.chronological_split, R.CHRONOLOGICAL_SPLIT_SQL),
    "fraud_rate_by_split": (features.fraud_rate_by_split, R.FRAUD_RATE_BY_SPLIT_SQL),
    "class_weights": (features.class_weights, R.CLASS_WEIGHTS_SQL),
    "category_vocabulary": (features.category_vocabulary, R.CATEGORY_VOCABULARY_SQL),
    "rejected_rows": (preparation.rejected_rows, R.REJECTED_ROWS_SQL),
    "flag_by_threshold": (evaluation.flag_by_threshold, R.FLAG_BY_THRESHOLD_SQL),
    "scoring_summary": (evaluation.scoring_summary, R.SCORING_SUMMARY_SQL),
    "prediction_distribution": (evaluation.prediction_distribution, R.PREDICTION_DISTRIBUTION_SQL),
    "merge_arrivals_into_history": (arrivals.merge_arrivals_into_history, R.MERGE_ARRIVALS_SQL),
}


def norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    got = [tuple(norm(v) for v in r) for r in job(spark, data_dir).collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payments_raw", "value_corrections", "payments_inbox", "column_dictionary"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (name, g, w)
            else:
                assert a == b, (name, g, w)
