"""Readers for landed payment tables and the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from txnscope.functions.parse import parse_bool, parse_plain_decimal, with_parsed_timestamp
from txnscope.functions.text import strip_ws
from txnscope.schema import BATCH_FILE, CSV_NULL_TOKENS, FLAG_COLUMNS, LANDING_COLUMNS, LINE_NO, RECEIVED_AT, TEXT_NUMERIC_COLUMNS, TIMESTAMP


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landed_csv(spark: SparkSession, paths: list[str], header: list[str], columns: list[str]) -> DataFrame:
    """Read ``columns`` of CSV files that all begin with ``header`` as text, with the landing columns.

    Values may hold commas, doubled quotes and line breaks. Where the files have no landing columns, ``batch_file`` is the
    file's path, ``received_at`` its modification time and ``line_no`` the record's position in it, from 1. Of several
    columns with one name, the first is read.
    """
    schema = ", ".join(f"_c{k} string" for k in range(len(header)))
    raw = spark.read.options(header=True, multiLine=True, escape='"').schema(schema).csv(paths)
    found = {BATCH_FILE: F.col("_metadata.file_path"), RECEIVED_AT: F.col("_metadata.file_modification_time").cast("string")}
    found |= {name: F.col(f"_c{header.index(name)}") for name in (*columns, *LANDING_COLUMNS) if name in header}
    if LINE_NO in found:
        return raw.select(*[c.alias(name) for name, c in found.items()])
    rows = raw.select(*[c.alias(name) for name, c in found.items()], F.monotonically_increasing_id().alias("_position"))
    # A file whose records may span lines is read by one task anyway, so ranking in it makes no larger group.
    place = F.row_number().over(Window.partitionBy(BATCH_FILE).orderBy("_position"))
    return rows.withColumn(LINE_NO, place.cast("string")).drop("_position")


def null_csv_tokens(df: DataFrame) -> DataFrame:
    """Text equal to one of ``CSV_NULL_TOKENS`` (exact, case-sensitive, untrimmed) becomes null, except in ``batch_file``."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != BATCH_FILE]
    return df.withColumns({name: F.when(~F.col(name).isin(*CSV_NULL_TOKENS), F.col(name)) for name in text})


def read_transactions(df: DataFrame) -> DataFrame:
    """Apply standard CSV null tokens and the declared types to landed text.

    After ``null_csv_tokens``, ``amount_usd`` and ``fee`` become doubles,
    the two flags booleans and ``timestamp`` a UTC instant; other text keeps
    its case and padding, typed columns pass unchanged.
    """
    return typed_transactions(null_csv_tokens(df))


def typed_transactions(df: DataFrame) -> DataFrame:
    """Cast the text-typed model inputs of a landed frame to their declared types."""
    casts = {}
    for name in TEXT_NUMERIC_COLUMNS:
        if name in df.columns:
            casts[name] = parse_plain_decimal(name)
    for name in FLAG_COLUMNS:
        if name in df.columns:
            casts[name] = parse_bool(name)
    out = df.withColumns(casts)
    if TIMESTAMP in df.columns:
        out = with_parsed_timestamp(out, TIMESTAMP, TIMESTAMP)
    return out


def read_dictionary(dictionary: DataFrame) -> DataFrame:
    """Expected input columns: names stripped of surrounding white space, case kept."""
    return dictionary.select(
        strip_ws("column_name").alias("column_name"),
        F.col("position").cast("int").alias("position"),
        F.col("data_type"),
    )


def expected_names(dictionary: DataFrame) -> list[str]:
    """The dictionary's stripped column names, one for each column that a batch should have."""
    return [r[0] for r in read_dictionary(dictionary).select("column_name").collect()]


__all__ = ["expected_names", "load_table", "null_csv_tokens", "read_dictionary", "read_landed_csv", "read_transactions", "typed_transactions", "LINE_NO"]
