"""Exact duplicates by sorting the contents.

Texts are compared without ASCII white space. Sampled splitters range-partition the rows on the head of
the normalised text, then its digest, so splitters stay short however long the texts are. Spark's external
sort puts equal texts side by side, and each text is compared in full with its neighbour. Length and id end
the sort key: they put the row to keep first, and let one text with very many copies spread over several
ranges. Only the first and last text of a range can go on in another one; those few are matched afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnscope.llm.text import without_spaces
from txnscope.sources.sinks import checkpointed

HEAD_CHARS = 24


def sorted_contents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as ``row`` with id, length, digest and normalised text, equal texts adjacent, the row to keep first."""
    text = F.col(text_col)
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"),
        F.length(F.coalesce(text, F.lit(""))).cast("long").alias("n_chars"), without_spaces(text).alias("content"),
    )
    keyed = keyed.withColumns({"head": F.substring("content", 1, HEAD_CHARS), "sha256": F.sha2("content", 256)})
    order = [F.col("head"), F.col("sha256"), F.col("n_chars").desc(), F.col("id").asc_nulls_last()]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def equals_previous(content: pa.Array, last: pa.Scalar | None) -> np.ndarray:
    """For each text, whether it equals the one before it; ``last`` stands before the first."""
    same = np.zeros(len(content), dtype=bool)
    same[1:] = pc.equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    same[:1] = last is not None and last.equals(content[0])
    return same


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find for every row the row that stays in its place.

    Texts are equal if they are identical without ASCII white space; null counts as empty. Of equal texts
    the one with the most characters stays, then the smallest id, nulls last. Returns one row per input row:
    the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Of repeated
    rows with the same id, one is kept. Other columns are not read; an empty table gives an empty result.
    """
    ordered = sorted_contents(docs.select(id_col, text_col), id_col, text_col).select("id", "n_chars", "sha256", "content")
    fields = [ordered.schema[c] for c in ("id", "n_chars", "sha256")]
    named = [StructField(name, kind) for name, kind in (("keep_id", fields[0].dataType), ("keep_chars", LongType()), ("run_size", LongType()), ("place", LongType()), ("range_edge", LongType()), ("range", LongType()))]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts pass through; ids and digests of the range stay until the size of its groups is known."""
        narrow, flags, last = [], [], None
        for batch in batches:
            if batch.num_rows:
                content = batch.column("content")
                flags.append(equals_previous(content, last))
                last = content[-1]
                narrow.append(batch.select(["id", "n_chars", "sha256"]))
        if not narrow:
            return
        table = pa.Table.from_batches(narrow)
        starts = np.flatnonzero(~np.concatenate(flags))
        run = np.cumsum(~np.concatenate(flags)) - 1
        first = starts[run]
        columns = {
            "keep_id": table["id"].take(first), "keep_chars": table["n_chars"].take(first),
            "run_size": np.diff(np.append(starts, table.num_rows))[run], "place": np.arange(table.num_rows) - first,
            "range_edge": ((run == 0) | (run == run[-1])).astype("int64"), "range": np.full(table.num_rows, TaskContext.get().partitionId()),
        }
        for name, values in columns.items():
            table = table.append_column(name, values if isinstance(values, pa.ChunkedArray) else pa.array(values))
        yield from table.to_batches(max_chunksize=10_000)

    found = checkpointed(ordered.mapInArrow(runs, StructType(fields + named)))
    # At most two texts per range stand at an edge, so this table has at most that many rows.
    better = F.struct(-F.col("keep_chars"), F.col("keep_id").isNull(), F.col("keep_id"), F.col("range"))
    across = found.where("range_edge = 1").groupBy("sha256").agg(F.min(better).alias("best"), F.count("*").alias("total"))
    across = across.select("sha256", F.col("best.keep_id").alias("best_id"), F.col("best.range").alias("best_range"), "total")
    joined = found.join(F.broadcast(across), "sha256", "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        ((F.col("place") == 0) & F.coalesce(F.col("range") == F.col("best_range"), F.lit(True))).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``group_copies``, all columns kept."""
    ordered = sorted_contents(docs, id_col, text_col).select("row", "n_chars", "sha256", "content")
    fields = [ordered.schema[c] for c in ("row", "n_chars", "sha256")]

    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, run = None, 0
        for batch in batches:
            if batch.num_rows:
                content = batch.column("content")
                heads = ~equals_previous(content, last)
                last = content[-1]
                place = pa.array(run + np.cumsum(heads)[heads])
                run += int(heads.sum())
                kept = batch.select(["row", "n_chars", "sha256"]).filter(pa.array(heads))
                partition = pa.array(np.full(kept.num_rows, TaskContext.get().partitionId()))
                yield pa.RecordBatch.from_arrays([*kept.columns, place, partition], names=["row", "n_chars", "sha256", "place", "range"])

    schema = StructType([*fields, StructField("place", LongType()), StructField("range", LongType())])
    firsts = checkpointed(ordered.mapInArrow(first_of_each, schema))
    # A text that began in an earlier range is the first of its own range: one digest per range at most.
    begun = firsts.where("place = 1").select("sha256").distinct()
    earliest = firsts.join(F.broadcast(begun), "sha256", "left_semi").groupBy("sha256").agg(F.min("range").alias("keep_range"))
    kept = firsts.join(F.broadcast(earliest), "sha256", "left").where("keep_range is null or range = keep_range")
    return kept.select("row.*")
