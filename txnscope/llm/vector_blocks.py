"""Vectors of a table, and comparisons of queries with rows in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and queries that meet in one block.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024
LARGEST_DOUBLE = float(np.finfo("f8").max)


def finite_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """``id``, ``vector`` and, if wanted, ``label`` of the rows that have them all, with finite numbers only.

    Of rows with one id, that with the smallest label and vector counts. Other columns are not read.
    """
    columns = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *([F.col(label_col).alias("label")] if label_col else [])]
    rows = df.select(*columns).dropna().where(F.forall("vector", lambda x: F.abs(x.cast("double")) <= LARGEST_DOUBLE))
    names = rows.columns[:0:-1]
    return rows.groupBy("id").agg(F.min(F.struct(*names)).alias("first")).select("id", "first.*")


def matrix(vectors: pd.Series, width: int, kind: str = "f8") -> np.ndarray:
    """The vectors as rows of one matrix, those shorter than ``width`` filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=kind)
    for k, vector in enumerate(vectors):
        out[k, : len(vector)] = vector
    return out


def compare_in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` returns for blocks that bring every query together with every row of the same ``bucket``.

    Both tables have columns ``id`` and ``bucket``. A large bucket is dealt to many blocks by its ids, so no task
    holds more than a block of it. Sizes are kept for each bucket, whose number must not grow with the data.
    """
    blocks = lambda table, size, name: table.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = F.broadcast(blocks(queries, BLOCK_QUERIES, "query_blocks").join(blocks(rows, BLOCK_ROWS, "row_blocks"), "bucket"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), f"{own}_blocks").cast("int").alias(f"{own}_block")
        every_other = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        # The aliases tell the columns apart if both tables come from one.
        return table.join(sizes, "bucket").select(*[F.col(c).alias(c) for c in table.columns], own_block, every_other)

    def compared(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if some.empty or others.empty else compare(some, others)

    block = ["bucket", "query_block", "row_block"]
    return dealt(queries, "query", "row").groupBy(*block).cogroup(dealt(rows, "row", "query").groupBy(*block)).applyInPandas(compared, schema)
