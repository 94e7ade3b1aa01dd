"""Uploaded CSV files, ingested as they arrive.

The stream itself carries only file names. Each micro-batch reads the first line of its files, refuses those without all
columns of the data dictionary, and hands the lines of the others to the arrival job, which cleans, deduplicates and
stores them. The files may order their columns differently.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.schema import BATCH_FILE, LABEL, LINE_NO, RECEIVED_AT, TEXT_NUMERIC_COLUMNS
from txnscope.sources.tables import null_csv_tokens, read_dictionary, read_landed_csv
from txnscope.streaming.arrivals import ArrivalJob, read_output, run_arrivals

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def upload_stream(spark: SparkSession, folder: str, files_per_trigger: int) -> DataFrame:
    """The path of each CSV file under ``folder`` as it arrives; contents are not read."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(
        pathGlobFilter="*.csv", recursiveFileLookup=True, maxFilesPerTrigger=files_per_trigger)
    return files.load(folder).select(F.col("_metadata.file_path").alias("file"))


def readable_path(file: str) -> str:
    """A path as readers take it: not URL-encoded, and with pattern characters escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file))


def read_headers(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """The column names in the first line of every file; a blank line has none.

    One line per file reaches Spark's driver. A byte order mark is left out, and so are names after a line break.
    """
    lines = spark.read.text([readable_path(f) for f in files]).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    first = {r.file: r.header for r in lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()}
    return {f: next(csv.reader([first.get(f, "").removeprefix("\ufeff")]), []) for f in files}


def column_types(dictionary: DataFrame) -> dict[str, str]:
    """The type in which each dictionary column enters cleaning, which parses times, flags and amounts from text itself."""
    numbers = {"float": "double", "int": "bigint"}
    declared = {r.column_name: numbers.get(r.data_type, "string") for r in read_dictionary(dictionary).orderBy("position").collect()}
    text, label = dict.fromkeys(TEXT_NUMERIC_COLUMNS, "string"), {LABEL: "int"}
    return {name: (text | label).get(name, kind) for name, kind in declared.items()} | {BATCH_FILE: "string", LINE_NO: "bigint", RECEIVED_AT: "timestamp"}


def read_uploads(spark: SparkSession, headers: dict[str, list[str]], types: dict[str, str]) -> DataFrame:
    """The lines of uploaded files with the columns and types of ``types``; a value that does not fit its type is null."""
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers.items():
        alike.setdefault(tuple(header), []).append(readable_path(file))
    parts = [null_csv_tokens(read_landed_csv(spark, paths, list(header), list(types))) for header, paths in alike.items()]
    empty = spark.createDataFrame([], ", ".join(f"`{name}` string" for name in types))
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)
    return lines.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in types.items()])


def ingest_uploads(
    spark: SparkSession, folder: str, dictionary: DataFrame, fixes: dict, out: str, checkpoint: str, files_per_trigger: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Ingest the CSV files under ``folder`` that have not been ingested yet.

    Returns all payments accepted so far, each from the line that landed first, and the refused files with the
    dictionary columns that each lacks (the label may be absent); files without any content are passed over. Rejected lines are in the table ``quarantine``
    under ``out``. A restart with the same ``out`` and ``checkpoint`` goes on after the last finished micro-batch;
    a batch that was cut off is written anew.
    """
    types = column_types(dictionary)
    required = set(types) - {LABEL, BATCH_FILE, LINE_NO, RECEIVED_AT}

    class UploadJob(ArrivalJob):
        def process(self, batch: DataFrame, batch_id: int) -> None:
            headers = read_headers(spark, [r.file for r in batch.collect()])
            missing = {file: sorted(required.difference(header)) for file, header in headers.items()}
            refused = [(file, names) for file, names in missing.items() if names]
            spark.createDataFrame(refused, "file string, missing array<string>").write.mode("overwrite").parquet(self.path("refused", batch_id))
            super().process(read_uploads(spark, {f: h for f, h in headers.items() if not missing[f]}, types), batch_id)

    job = UploadJob(spark, None, fixes, out)
    run_arrivals(job, upload_stream(spark, folder, files_per_trigger), checkpoint)
    return read_output(spark, job, "accepted"), spark.read.parquet(job.path("refused")).drop("batch")
