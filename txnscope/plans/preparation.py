"""Preparation jobs: read, gate, normalize, parse, audit and deduplicate landed payments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parse import parse_iso_timestamp, parse_plain_decimal, finite_double
from txnscope.operators import cleaning, schema_checks
from txnscope.plans.inputs import dictionary, fixes, inbox_payments, raw_payments
from txnscope.schema import BATCH_FILE, LABEL, NUMERIC_INPUTS, TIMESTAMP, TRANSACTION_ID
from txnscope.sources.sinks import new_output_path, replace_stage, write_stage
from txnscope.sources.tables import expected_names, read_dictionary as dictionary_columns
from txnscope.sources.tables import read_transactions as apply_declared_types

log = logging.getLogger(__name__)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transactions with standard CSV null tokens as null and declared types applied."""
    return apply_declared_types(raw_payments(spark, data_dir))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected input columns: stripped name, position and declared type."""
    return dictionary_columns(dictionary(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the inbox batch missing from, or extra to, the data dictionary."""
    batch = inbox_payments(spark, data_dir)
    return schema_checks.schema_diff(spark, batch, expected_names(dictionary(spark, data_dir)))


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe model feature names for the dictionary's column names, as stored."""
    names = [r[0] for r in dictionary(spark, data_dir).select("column_name").collect()]
    return spark.createDataFrame(schema_checks.sanitize_names(names), "column_name string, safe_name string")


def type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that do not fit the type the dictionary declares, per column."""
    declared = {r["column_name"]: r["data_type"] for r in read_dictionary(spark, data_dir).collect()}
    return schema_checks.type_anomalies(raw_payments(spark, data_dir), declared)


def promote_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns would be cast to numbers: all non-null values must parse."""
    return schema_checks.promote_numeric(raw_payments(spark, data_dir))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with text trimmed, lower-cased and sentinels turned into null."""
    return cleaning.normalize_text_fields(raw_payments(spark, data_dir))


def fix_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-time category normalization with the known typo corrections."""
    return cleaning.fix_category_values(raw_payments(spark, data_dir), fixes(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed timestamp text with its parsed UTC instant (or null)."""
    texts = raw_payments(spark, data_dir).select(F.col(TIMESTAMP).alias("timestamp_text")).where(
        F.col("timestamp_text").isNotNull()
    )
    return texts.distinct().select("timestamp_text", parse_iso_timestamp("timestamp_text").alias("parsed"))


def coerce_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven numeric model inputs as doubles; unparsable text and NaN become null."""
    raw = raw_payments(spark, data_dir)
    types = dict(raw.dtypes)
    exprs = [
        (parse_plain_decimal(c) if types[c] == "string" else finite_double(c)).alias(c) for c in NUMERIC_INPUTS
    ]
    return raw.select(BATCH_FILE, "line_no", *exprs)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized, typed rows with an id and a valid time, repeats kept; written as a stage table."""
    clean = cleaning.clean_transactions(raw_payments(spark, data_dir), fixes(spark, data_dir))
    return write_stage(clean, new_output_path(spark, "cleaned"))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction id: its first landed line and how many copies it had."""
    typed = cleaning.normalize_and_type(raw_payments(spark, data_dir), fixes(spark, data_dir))
    return cleaning.dedupe_report(typed)


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated, normalized row per payment, written as the prepared stage table.

    Rows lost to bad times and missing ids are counted while the table is
    written (an ``Observation`` on the typed rows, no extra pass); duplicates
    are the rest of the difference.
    """
    typed = cleaning.normalize_and_type(raw_payments(spark, data_dir), fixes(spark, data_dir))
    obs = Observation("preparation")
    typed = typed.observe(
        obs,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(TIMESTAMP).isNull()).alias("bad_timestamp"),
        F.count_if(F.col(TIMESTAMP).isNotNull() & F.col(TRANSACTION_ID).isNull()).alias("missing_id"),
    )
    path = new_output_path(spark, "prepared")
    cleaning.prepare_typed(typed).write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    counts = dict(obs.get)
    counts["rows_out"] = out.count()
    counts["duplicate"] = counts["rows_in"] - counts["bad_timestamp"] - counts["missing_id"] - counts["rows_out"]
    log.info("prepared payments: %s", counts)
    return out


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: landed rows and columns, rows lost per reason and rows kept."""
    return cleaning.ingestion_audit(raw_payments(spark, data_dir), fixes(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of every rejected landed row with its reason, written as a stage table."""
    rejected = cleaning.rejected_rows(raw_payments(spark, data_dir), fixes(spark, data_dir))
    return write_stage(rejected, new_output_path(spark, "quarantine"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated transaction ids among rows with a valid timestamp."""
    return cleaning.duplicate_count(raw_payments(spark, data_dir), fixes(spark, data_dir))


def ingest_batch(batch: DataFrame, expected: list[str], stage: str) -> DataFrame:
    """Gate a landed batch against the expected names, drop the label and make it the stage table ``stage``.

    Raises ``MissingColumnsError`` (listing the names, sorted) before any job runs.
    """
    schema_checks.require_columns(batch, expected)
    return replace_stage(batch.drop(LABEL), stage)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated, unlabelled batch, which replaces the stage table ``ingested`` (empty, with a log line, when rejected)."""
    batch = raw_payments(spark, data_dir)
    expected = expected_names(dictionary(spark, data_dir))
    try:
        return ingest_batch(batch, expected, "ingested")
    except schema_checks.MissingColumnsError as err:
        log.error("batch rejected; %s", err)
        return batch.drop(LABEL).limit(0)


def prepared_imputed(spark: SparkSession, data_dir: str, targets: tuple[str, ...] | None = None) -> DataFrame:
    """Prepared payments with missing inputs filled, or only those of ``targets``."""
    from txnscope.operators.imputation import impute
    from txnscope.plans.inputs import prepared

    base = write_stage(prepared(spark, data_dir), new_output_path(spark, "prepared"))
    return write_stage(impute(base, targets=targets), new_output_path(spark, "prepared_imputed"))


def prepare_transactions_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared payments with missing numeric and category inputs filled by forests; written, nulls reported."""
    from txnscope.operators.profiling import total_missing
    from txnscope.schema import CATEGORY_COLUMNS

    out = prepared_imputed(spark, data_dir)
    left = total_missing(out.select(*NUMERIC_INPUTS, *CATEGORY_COLUMNS)).first()
    log.info("null cells left in imputed inputs: %s", left["missing_cells"])
    return out


def impute_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven numeric inputs per payment with nulls filled by forest regressions."""
    return prepared_imputed(spark, data_dir, tuple(NUMERIC_INPUTS)).select(TRANSACTION_ID, *NUMERIC_INPUTS)


def impute_category_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five category inputs per payment with nulls filled by forest classifiers."""
    from txnscope.schema import CATEGORY_COLUMNS

    return prepared_imputed(spark, data_dir, tuple(CATEGORY_COLUMNS)).select(TRANSACTION_ID, *CATEGORY_COLUMNS)
