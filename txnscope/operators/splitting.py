"""Exact, deterministic splits and samples.

Sizes are exact (not the approximate sizes of ``randomSplit`` or
``sampleBy``), and the draws depend only on the seed and the row key,
never on partitioning: rows are ranked by ``md5(seed:key)`` with the key as
tiebreak, using the distributed ranking of ``txnscope.operators.ranking``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ranking import global_position
from txnscope.schema import LABEL, SEED, TIMESTAMP, TRANSACTION_ID

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def seeded_hash(key: str, seed: int = SEED) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def time_cuts(n: int, cuts: tuple[float, float] = (0.70, 0.85)) -> tuple[int, int]:
    """Train and train+validation sizes: floors of the products taken in double precision."""
    return int(math.floor(cuts[0] * n)), int(math.floor(cuts[1] * n))


def chronological_split(
    df: DataFrame, ts: str = TIMESTAMP, key: str = TRANSACTION_ID, cuts: tuple[float, float] = (0.70, 0.85)
) -> DataFrame:
    """Add ``split``: first 70% by (time, key) train, next 15% validation, the rest test.

    Only times and keys are ranked. The rows at the two cuts are looked up, and every row is compared with them.
    Times and keys must not be null.
    """
    ends = time_cuts(df.count(), cuts)
    keys = df.select(F.unix_micros(ts).alias("time"), F.col(key).alias("key"))
    ranked = global_position(keys, [F.col("time").asc(), F.col("key").asc()], "place")
    last = {r["place"]: r for r in ranked.where(F.col("place").isin(*ends)).collect()}

    def up_to(end: int) -> Column:
        if end not in last:
            return F.lit(False)
        time, at_key = F.lit(last[end]["time"]), F.lit(last[end]["key"])
        return (F.unix_micros(ts) < time) | ((F.unix_micros(ts) == time) & (F.col(key) <= at_key))

    return df.withColumn("split", F.when(up_to(ends[0]), TRAIN).when(up_to(ends[1]), VALIDATION).otherwise(TEST))


def _allocate(counts: dict, sizes: dict[str, int]) -> dict:
    """Per-class split sizes that add up exactly, each within about 1 of its proportional share."""
    n = sum(counts.values())
    alloc = {c: {} for c in counts}
    for split in (TEST, VALIDATION):
        total = sizes[split]
        shares = {c: total * counts[c] / n for c in counts}
        base = {c: math.floor(v) for c, v in shares.items()}
        rest = total - sum(base.values())
        for c in sorted(counts, key=lambda c: (-(shares[c] - base[c]), str(c)))[:rest]:
            base[c] += 1
        for c in counts:
            alloc[c][split] = base[c]
    for c in counts:
        alloc[c][TRAIN] = counts[c] - alloc[c][TEST] - alloc[c][VALIDATION]
    return alloc


def stratified_split(
    df: DataFrame, label: str = LABEL, key: str = TRANSACTION_ID, seed: int = SEED, holdout: float = 0.30
) -> DataFrame:
    """Seeded label-stratified split: ``ceil(0.30 n)`` held out, half of it (rounded up) test."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    m = math.ceil(holdout * n)
    test = math.ceil(0.5 * m)
    alloc = _allocate(counts, {TEST: test, VALIDATION: m - test})
    ranked = global_position(df, [F.col(label).asc(), seeded_hash(key, seed).asc(), F.col(key).asc()], "_pos")
    start, split = 0, None
    for c in sorted(counts):
        a = alloc[c]
        lo, t_end, v_end = start, start + a[TEST], start + a[TEST] + a[VALIDATION]
        in_class = F.col(label) == F.lit(c)
        cond = (
            F.when(in_class & (F.col("_pos") <= t_end), F.lit(TEST))
            .when(in_class & (F.col("_pos") <= v_end), F.lit(VALIDATION))
            .when(in_class, F.lit(TRAIN))
        )
        split = cond if split is None else F.coalesce(split, cond)
        start = lo + counts[c]
    return ranked.withColumn("split", split).drop("_pos")


def exact_sample(df: DataFrame, fraction: float = 0.30, key: str = TRANSACTION_ID, seed: int = SEED) -> DataFrame:
    """``round(fraction * n)`` rows (half to even) without replacement, chosen by seeded hash rank."""
    k = round(fraction * df.count())
    ranked = global_position(df, [seeded_hash(key, seed).asc(), F.col(key).asc()], "_pos")
    return ranked.where(F.col("_pos") <= k).drop("_pos")
