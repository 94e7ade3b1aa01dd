"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Candidates come from pigeonring filtering. The fingerprint is cut into a ring of 2 * distance + 1 segments.
If two fingerprints differ in at most ``distance`` bits, then from some segment on, the differences summed
over the next 1, 2, 3, ... segments never exceed their proportional share of ``distance``. The share of the
first two segments is below one bit, so those two must be equal: they are the join key. The longer chains are
checked on each candidate before the full Hamming distance.

Many near copies of one text can share a key. Where a key holds more than ``DENSE_KEY`` fingerprints, comparing
them all would cost their square; they meet at shared keys of their neighbourhoods instead, a fixed number of
rows per fingerprint, which finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.components import connected_components
from txnscope.sources.sinks import checkpointed

BITS = 64
DENSE_KEY = 128
HASH_SEED = 42
#: Shingles whose bits are counted in one numpy call.
COUNT_CHUNK = 1 << 16

_BYTE_PLACE = np.arange(8) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1).astype("int64")


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of UTF-8 text; 0 for text without words."""
    words = (text or b"").lower().split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)], strict=False))
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles]), dtype="uint8").reshape(-1, 8)
    ones = np.zeros((8, 8), dtype="int64")
    for k in range(0, len(digests), COUNT_CHUNK):
        seen = np.bincount((digests[k : k + COUNT_CHUNK] + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
        ones += seen @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(digests)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of lower-cased (A-Z) words without ASCII white space, over shingles of ``shingle_words``."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def ring_chains(distance: int) -> list[list[int]]:
    """For each start on the ring, the bit masks of its chains of 1, 2, ... segments, as signed numbers."""
    segments = 2 * distance + 1
    cuts = [BITS * k // segments for k in range(segments + 1)]
    masks = [(1 << cuts[k + 1]) - (1 << cuts[k]) for k in range(segments)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [[signed(sum(masks[(start + k) % segments] for k in range(length))) for length in range(1, segments + 1)] for start in range(segments)]


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints ``fp`` within ``distance`` bits into the same groups."""
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    chains = ring_chains(distance)
    keyed = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.col("fp").bitwiseAND(F.lit(chain[1])).alias("key")) for start, chain in enumerate(chains)
    ])).alias("k")).select("fp", "k.*")
    keyed = checkpointed(keyed)
    crowded = keyed.groupBy("start", "key").count().where(F.col("count") > DENSE_KEY).drop("count")

    sparse = keyed.join(crowded, ["start", "key"], "left_anti")
    pairs = sparse.alias("x").join(sparse.alias("y"), ["start", "key"]).where("x.fp < y.fp")
    differing = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    for length in range(3, len(chains) + 1):
        masks = F.lit([chain[length - 1] for chain in chains])
        pairs = pairs.where(F.bit_count(differing.bitwiseAND(F.get(masks, F.col("start")))) <= length * distance // len(chains))
    pairs = pairs.where(F.bit_count(differing) <= distance).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    dense = keyed.join(crowded, ["start", "key"], "left_semi").select("fp").distinct()
    meeting = dense.select("fp", F.explode(_neighbourhood(F.col("fp"), distance)).alias("at"))
    hubs = meeting.groupBy("at").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = meeting.join(hubs, "at").where("fp != hub").select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    return pairs.union(stars).distinct()


def _neighbourhood(fp: Column, distance: int) -> Column:
    """Keys that two fingerprints share if, and only if, they differ in at most ``distance`` bits.

    Distance 2: each fingerprint and all those one bit away, as two flips always have a middle. Distance 1: the
    fingerprint with one bit left out.
    """
    bits = [1 << k if k < BITS - 1 else -(1 << k) for k in range(BITS)]
    if distance == 2:
        return F.array(*[F.struct(F.lit(0).alias("bit"), fp.bitwiseXOR(F.lit(b)).alias("value")) for b in [0, *bits]])
    return F.array(*[F.struct(F.lit(k).alias("bit"), fp.bitwiseAND(F.lit(~b)).alias("value")) for k, b in enumerate(bits)])


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``distance`` bits.

    Returns one row per input row: the id, ``fp`` (signed), ``text_hash`` of the exact text and ``component_id``,
    the smallest id of the group. Texts with fewer words than a shingle are hashed whole; null and blank texts
    have fingerprint 0, linked like any other. Repeated rows fall into one group; null ids are ignored in the
    smallest id. Other columns are not read; an empty table gives an empty result.
    """
    text = F.col(text_col)
    found = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(text, shingle_words).alias("fp"), F.xxhash64(text).alias("text_hash")))
    prints = found.groupBy("fp").agg(F.min("id").alias("first_id"))
    grouped = connected_components(similar_fingerprints(prints.select("fp"), distance))
    linked = prints.join(grouped, F.col("fp") == F.col("node")).select("fp", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = prints.join(linked.join(smallest, "root").select("fp", "component_id"), "fp", "left")
    named = named.select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(named, "fp").select(F.col("id").alias(id_col), "fp", "text_hash", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns kept.

    Rows are told apart by id and text, so repeats of a kept row stay, as do rows without an id.
    """
    grouped = group_near_copies(docs, id_col, text_col, shingle_words, distance)
    gone = grouped.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone_id"), F.col("text_hash").alias("gone_text")).distinct()
    return docs.join(gone, (docs[id_col] == gone["gone_id"]) & (F.xxhash64(docs[text_col]) == gone["gone_text"]), "left_anti")
