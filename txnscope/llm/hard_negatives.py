"""Hard negatives: rows of another label that an anchor scores nearly as high as a row of its own.

Scores are exact integers, though the matrices are multiplied in single precision. Every component is replaced by its
remainders modulo a few small primes. A product of such matrices stays below 2**24, so float32 holds it exactly, and
the Chinese remainder theorem turns the remainders of a score back into the signed score.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.llm.vector_blocks import compare_in_blocks, finite_vectors, matrix
from txnscope.sources.sinks import checkpointed

#: The six largest primes below 1024: products of remainders summed over 64 components stay below 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
SUMMED_COMPONENTS = 64
#: Scores up to this size, positive or negative, can be told apart by the remainders.
LARGEST_SCORE = prod(PRIMES) // 2
NO_SCORE = np.iinfo("i8").min


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime // 2) to prime // 2."""
    return (x + prime // 2) % prime - prime // 2


def exact_scores(queries: np.ndarray, rows: np.ndarray, largest: int) -> np.ndarray:
    """Inner products of integer vectors, all of which lie within ``largest`` of zero."""
    score, scale = np.zeros((len(queries), len(rows)), dtype="i8"), 1
    for prime in PRIMES:
        if scale > 2 * largest:
            break
        q, r = (_centred(x, prime).astype("f4") for x in (queries, rows))
        parts = range(0, queries.shape[1], SUMMED_COMPONENTS)
        found = sum((_centred((q[:, k : k + SUMMED_COMPONENTS] @ r[:, k : k + SUMMED_COMPONENTS].T).astype("i8"), prime) for k in parts), np.int64(0))
        # The next digit of the score in the mixed system of the primes so far.
        score += scale * _centred((found - score) % prime * pow(scale, -1, prime), prime)
        scale *= prime
    return score


def highest(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``count`` highest allowed scores of each row, ties to the smaller id."""
    score = np.where(allowed, score, NO_SCORE)
    least = np.partition(score, -count, axis=1)[:, -count, None] if score.shape[1] > count else NO_SCORE
    row, column = np.nonzero((score >= least) & allowed)
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each group, with their ``rank``; each block gives a group at most ``count`` rows."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels inside a window.

    Components count as ``floor(scale * x)``, and scores are their inner products. An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label. Negatives have a score between ``window[0]`` and
    ``window[1]`` percent of the positive's. Ties go to the smaller id. ``is_anchor`` is read from the columns of ``df``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores. Rows with a null id, label
    or vector, or a component that is null, not finite or too large for an exact score, take no part. Repeated rows
    count once, missing components as zero. An anchor without positives or negatives gives no rows, as does an empty table.
    """
    anchor_ids = df.where(is_anchor).select(F.col(id_col).alias("id")).distinct()
    whole = lambda x: F.floor(x.cast("double") * scale)
    rows = finite_vectors(df, id_col, vector_col, label_col)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    most = isqrt(LARGEST_SCORE // longest)
    rows = rows.where(F.forall("vector", lambda x: F.abs(x.cast("double") * scale) < most))
    rows = checkpointed(rows.select("id", "label", F.transform("vector", whole).alias("vector"), F.lit(0).alias("bucket")))
    size = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1
    largest = longest * size * size

    def scored(anchors: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, which pairs are of different rows, and which of those have one label."""
        score = exact_scores(matrix(anchors["vector"], longest, "i8"), matrix(others["vector"], longest, "i8"), largest)
        differ = anchors["id"].to_numpy()[:, None] != others["id"].to_numpy()
        return score, differ, anchors["label"].to_numpy()[:, None] == others["label"].to_numpy()

    def own_label(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        score, differ, same = scored(anchors, others)
        ids = others["id"].to_numpy()
        row, column = highest(score, differ & same, ids, positives)
        return pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[row], "id": ids[column], "score": score[row, column]})

    def other_labels(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        score, _, same = scored(anchors, others)
        ids, limits, found = others["id"].to_numpy(), matrix(anchors["positive_scores"], positives, "i8"), []
        for k in range(positives):
            limit = limits[:, k, None]
            hundreds, rest = np.divmod(limit, 100)  # 100 * score might not fit into a long
            inside = (score >= window[0] * hundreds - (-window[0] * rest // 100)) & (score <= window[1] * hundreds + window[1] * rest // 100)
            row, column = highest(score, ~same & inside & (anchors["known"].to_numpy()[:, None] > k), ids, negatives)
            found.append(pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[row], "place": k + 1, "id": ids[column], "score": score[row, column]}))
        return pd.concat(found)

    id_type = dict(rows.dtypes)["id"]
    anchors = rows.join(anchor_ids, "id", "left_semi")
    chosen = _first(compare_in_blocks(anchors, rows, own_label, f"anchor_id {id_type}, id {id_type}, score long"), ["anchor_id"], positives)
    chosen = checkpointed(chosen.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    in_order = F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(in_order.alias("positive_scores"), F.count("*").alias("known"))
    near = compare_in_blocks(anchors.join(limits, "id"), rows, other_labels, f"anchor_id {id_type}, place int, id {id_type}, score long")
    return _first(near, ["anchor_id", "place"], negatives).join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
