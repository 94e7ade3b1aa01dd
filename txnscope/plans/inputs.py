"""Shared inputs of the jobs: landed tables, corrections and the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.cleaning import corrections_map, prepare
from txnscope.sources.tables import load_table

RAW = "payments_raw"
INBOX = "payments_inbox"
DICTIONARY = "column_dictionary"
CORRECTIONS = "value_corrections"


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, RAW)


def inbox_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, INBOX)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, DICTIONARY)


def fixes(spark: SparkSession, data_dir: str) -> dict[str, dict[str, str]]:
    return corrections_map(load_table(spark, data_dir, CORRECTIONS))


def prepared(spark: SparkSession, data_dir: str, table: str = RAW) -> DataFrame:
    """Prepared (validated, normalized, deduplicated) rows of a landed table."""
    return prepare(load_table(spark, data_dir, table), fixes(spark, data_dir))


def fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = (RAW, CORRECTIONS)) -> str:
    """Identity of the input files a derived table depends on."""
    from txnscope.sources.sinks import input_fingerprint

    return input_fingerprint(spark, [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables])
