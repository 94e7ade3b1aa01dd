"""Nearest neighbours by largest inner product, found through cross-polytope hashing.

A table of the index turns all vectors by random sign flips and fast Hadamard transforms, and files each under the
signed axis that it then points to most. Near vectors often share an axis. A query looks under its nearest axes in
every table and takes exact scores with all vectors that it finds there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.llm.vector_blocks import compare_in_blocks, finite_vectors, matrix
from txnscope.sources.sinks import checkpointed

SEED = 42
#: Sign flips and transforms of one pseudo-rotation.
TURNS = 3
#: Lengths that differ by less are taken as equal.
SAME_LENGTH = 1e-4
#: Matrix products may be off by this share of the largest possible score; candidates within it are scored again.
ROUNDING = 1e-12
EXACT_PAIRS = 1 << 16


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; rows have a power of two as length, which the transform keeps."""
    count, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(count, -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """Numbers of the ``count`` signed axes nearest to each turned vector, nearest first."""
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (TURNS, x.shape[1]))
    for flips in signs:
        x = hadamard(x * flips)
    return np.argsort(-np.concatenate((x, -x), axis=1), axis=1, kind="stable")[:, :count]


def find_nearest(
    df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 20, tables: int = 8, probes: int = 20
) -> DataFrame:
    """The ``count`` other rows with the largest inner product for each query, as far as the index finds them.

    More ``tables`` and ``probes`` (axes that a query looks under in each table) find more of them and cost more: for
    random vectors of 64 dimensions, the defaults examine two thirds of all rows and find at least 0.95 of the
    neighbours. Vectors need not have one length; the index then adds a dimension that makes the lengths equal.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``id`` and its ``score``, ties in order of ids. Rows with a null
    id or vector, with null or non-finite components or with zeros only take no part. Repeated rows count once. Vectors
    may differ in their number of components; missing ones count as zero. An empty table gives an empty result.
    """
    query_ids = df.where(is_query).select(F.col(id_col).alias("id")).distinct()
    rows = checkpointed(finite_vectors(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    components, longest, shortest = rows.agg(F.max(F.size("vector")), F.max(F.sqrt(squares)), F.min(F.sqrt(squares))).first()
    components, longest, shortest = components or 1, longest or 1.0, shortest or 1.0
    levelled = shortest < (1 - SAME_LENGTH) * longest
    width = 1 << (components + levelled - 1).bit_length()
    id_type, vector_type = (dict(rows.dtypes)[c] for c in ("id", "vector"))

    def filed(first: int, last: int, as_query: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Each vector once for each of its axes from ``first`` to ``last`` in every table, under the axis' bucket."""

        def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = matrix(batch["vector"], width) / longest
                if levelled and not as_query:
                    x[:, components] = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
                for table in range(tables):
                    axes = nearest_axes(x, table, last)[:, first:]
                    for k in range(axes.shape[1]):
                        yield batch.assign(bucket=(2 * width * table + axes[:, k]).astype("i4"))

        return file

    def score(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        q, r = matrix(queries["vector"], components), matrix(others["vector"], components)
        query_ids, ids = queries["id"].to_numpy(), others["id"].to_numpy()
        rough = np.where(query_ids[:, None] == ids, -np.inf, q @ r.T)
        least = np.partition(rough, -count, axis=1)[:, -count] if len(r) > count else np.full(len(q), -np.inf)
        least = np.maximum(least, queries["floor"].to_numpy())
        row, column = np.nonzero((rough >= least[:, None] - ROUNDING * longest * longest) & (rough > -np.inf))
        parts = range(0, len(row), EXACT_PAIRS)
        exact = np.concatenate([(q[row[k : k + EXACT_PAIRS]] * r[column[k : k + EXACT_PAIRS]]).sum(axis=1) for k in parts] or [np.zeros(0)])
        order = np.lexsort((ids[column], -exact, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < count]
        return pd.DataFrame({"query_id": query_ids[row[order]], "id": ids[column[order]], "score": exact[order]})

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        looked = queries.mapInPandas(filed(first, last, True), f"id {id_type}, vector {vector_type}, floor double, bucket int")
        return compare_in_blocks(looked, index, score, f"query_id {id_type}, id {id_type}, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    index = checkpointed(rows.mapInPandas(filed(0, 1, False), f"id {id_type}, vector {vector_type}, bucket int"))
    queries = rows.join(query_ids, "id", "left_semi")
    # What the nearest axes give sets a floor, below which the other axes report nothing.
    near = checkpointed(best(search(queries.withColumn("floor", F.lit(float("-inf"))), 0, 1)))
    floors = near.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    rest = search(queries.join(floors, "id", "left").fillna(float("-inf"), "floor"), 1, probes)
    return best(near.drop("rank").union(rest)).select("query_id", "rank", "id", "score")
