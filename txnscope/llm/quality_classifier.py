"""A quality classifier trained without hand-made labels.

Overlapping heuristic labellers vote on all documents. Expectation-maximisation estimates how accurate they are, and
the resulting probabilities of a sample train a linear scorer on hashed character trigrams. The scorer then judges
every document by its text alone, also where the labellers abstain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.quality_rules import RULES, vote_on_texts
from txnscope.llm.weak_supervision import fit_label_model

#: About so many different texts, chosen by hash, are learned from. Every document is scored.
TRAINING_DOCUMENTS = 8_000

TRIGRAM_FEATURES = 2048
#: How often the same trigrams return, by length of the text: 16 lengths times 16 degrees.
REPETITION_FEATURES = 256
FEATURES = TRIGRAM_FEATURES + REPETITION_FEATURES
#: Bytes hashed in one numpy call.
CHUNK = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, then one feature for length and repetition together."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype="uint8")
    counts = np.zeros(TRIGRAM_FEATURES)
    for k in range(0, max(0, len(data) - 2), CHUNK):
        part = data[k : k + CHUNK + 2].astype("uint32")
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(21), minlength=TRIGRAM_FEATURES)
    total = counts.sum()
    features = np.zeros(FEATURES, dtype="float32")
    if total:
        features[:TRIGRAM_FEATURES] = np.sqrt(counts / total)
        effective = total**2 / (counts**2).sum()  # of so many equally frequent trigrams the text could consist
        features[TRIGRAM_FEATURES + 16 * min(15, int(np.log2(total))) + min(15, int(1.5 * np.log2(effective)))] = 1
    return features


def train_scorer(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model for the probabilities ``good``, by accelerated gradient descent.

    All is kept in single precision, so that no step copies the features.
    """
    good = good.astype("float32")
    weights, offset = np.zeros(features.shape[1], dtype="float32"), 0.0
    if not len(features):
        return weights, offset
    # A quarter of the greatest squared length bounds how fast the gradient changes.
    rate = np.float32(1 / (0.25 * (1 + np.einsum("ij,ij->i", features, features).max()) + penalty))
    ahead, ahead_offset, momentum = weights, offset, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(features @ ahead + ahead_offset))) - good
        moved = ahead - rate * (features.T @ error / len(good) + np.float32(penalty) * ahead)
        moved_offset = ahead_offset - rate * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = np.float32((momentum - 1) / following)
        ahead, ahead_offset = moved + pull * (moved - weights), moved_offset + pull * (moved_offset - offset)
        weights, offset, momentum = moved, moved_offset, following
    return weights, offset


def training_sample(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """About ``size`` texts at most, chosen by hash. Copies are chosen together, so each text is taken once."""
    share = min(1.0, size / max(1, docs.count()))
    texts = docs.select(F.col(text_col).alias("text"))
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < int(1_000_000_000 * share)).distinct()


def labelled_sample(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """``features`` (compressed) and ``good_probability`` of a sample, by labellers whose accuracy all of ``docs`` show."""

    @F.pandas_udf("binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([zlib.compress(text_features(t).tobytes(), 1) for t in texts], dtype="object")

    model = fit_label_model(vote_on_texts(docs, text_col, text_col), len(RULES))
    sample = training_sample(docs, text_col, size).select("text", hashed("text").alias("features"))
    return vote_on_texts(sample, "features").select(F.col("id").alias("features"), model.probability(F.col("votes")).alias("good_probability"))


def fit_classifier(docs: DataFrame, text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> Column:
    """Learn from a sample of ``docs``; returns the probability of good quality as a column of ``text_col``."""
    text = F.col(text_col)
    learned = labelled_sample(docs, text_col, training_documents).toPandas()
    features = np.empty((len(learned), FEATURES), dtype="float32")
    for row, packed in zip(features, learned["features"], strict=True):
        row[:] = np.frombuffer(zlib.decompress(packed), dtype="float32")
    weights, offset = train_scorer(features, learned["good_probability"].to_numpy())
    del features, learned

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-(text_features(t) @ weights + offset))) for t in texts], dtype="float64")

    return score(text)


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Return the id, ``quality`` (the scorer's probability) and ``kept`` (at or above ``threshold``) of every row.

    Null and empty texts have no features and get the score of an average text. Equal texts score alike, so copies
    and repeated rows stand or fall together. Other columns are not read; an empty table gives an empty result.
    """
    scored = docs.select(F.col(id_col), fit_classifier(docs, text_col).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= threshold)


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``classify_quality`` rejects, all columns kept."""
    return docs.where(fit_classifier(docs, text_col) >= threshold)
