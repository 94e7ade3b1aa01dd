"""Writers for stage tables and small reports, and the job output location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "txnscope.output.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for stage tables, reports and models.

    Uses ``txnscope.output.dir`` when set, else a folder under the checkpoint folder. That is the folder as
    ``spark.checkpoint.dir`` names it, not the session's own folder in it, so later sessions find what earlier ones left.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/txnscope-output"
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first where it is unset.

    ``spark.checkpoint.dir`` wins; then a folder under ``txnscope.output.dir``. A local-mode
    session without either gets a fresh local folder, a cluster without either is refused.
    """
    context = spark.sparkContext
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and root:
        folder = f"{root.rstrip('/')}/checkpoints"
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or txnscope.output.dir) to a shared folder")
        folder = tempfile.mkdtemp(prefix="txnscope-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, which cuts its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a stage table and return it read back (which also cuts the lineage). An existing ``path`` is an error."""
    writer = df.write
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
        return df.sparkSession.read.option("header", True).option("escape", '"').csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def replace_stage(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the stage table ``name`` and return it read back.

    The new table is written beside the earlier one and becomes current only once it is complete, so readers never
    see half of it. Earlier versions are not removed.
    """
    spark = df.sparkSession
    path = new_output_path(spark, f"stages/{name}")
    table = write_stage(df, path)
    add_entry(spark, f"{output_root(spark)}/current/{name}", path=path)
    return table


def current_stage(spark: SparkSession, name: str) -> DataFrame:
    """The stage table ``name`` as last replaced; ``AnalysisException`` if there is none."""
    return spark.read.parquet(newest_entry(spark, f"{output_root(spark)}/current/{name}")["path"])


def write_report(df: DataFrame, path: str) -> str:
    """Write a small aggregate as one headered CSV file; returns the folder."""
    df.coalesce(1).write.option("header", True).csv(path)
    return path


def write_text(df: DataFrame, column: str, path: str) -> str:
    """Write one text column of a small, ordered report as a single text file."""
    df.select(column).coalesce(1).write.text(path)
    return path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files behind ``paths``: their names, lengths and modification times."""
    import hashlib

    from txnscope import __version__

    # The library version is part of the key, so a new release never reuses stages of an older one.
    files = [f"txnscope {__version__}"]
    for p in paths:
        found = spark.read.parquet(p).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files.extend(sorted(str(tuple(r)) for r in found.collect()))
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


def reuse_or_write(spark: SparkSession, name: str, fingerprint: str, build) -> DataFrame:
    """Read the stage table ``name`` written earlier for the same inputs, or build and write it.

    Jobs that share an expensive intermediate (the time split, the training
    table, the leaderboard) read one written copy instead of recomputing it. Each
    copy has its own folder, listed only once it is complete, so broken ones are never read.
    """
    from pyspark.errors import AnalysisException

    finished = f"{output_root(spark)}/shared/{name}-{fingerprint}"
    try:
        return spark.read.parquet(newest_entry(spark, finished)["path"])
    except AnalysisException:
        path = new_output_path(spark, f"stages/{name}")
        table = write_stage(build(), path)
        add_entry(spark, finished, path=path)
        return table


def add_entry(spark: SparkSession, listing: str, **values: str) -> None:
    """Add one row of texts to the small table ``listing``, with the time."""
    row = spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()], F.current_timestamp().alias("written_at"))
    row.write.mode("append").parquet(listing)


def newest_entry(spark: SparkSession, listing: str) -> Row:
    """The row added last; a missing listing raises ``AnalysisException``."""
    return spark.read.parquet(listing).orderBy(F.desc("written_at")).first()
