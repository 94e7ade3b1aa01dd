"""Mixing sources to target weights by repeating or thinning whole documents.

Each source gets a target number of tokens; target over size is its repetition rate. A document is emitted
floor(rate) times, plus once more with a probability of the rate's fraction. That draw is seeded by the document's id and
by a seed of its source: of several, the one that brings the source nearest its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import words
from txnscope.operators.ranking import global_position, prefix_sums
from txnscope.sources.sinks import checkpointed

#: Seeds tried for each source. Long documents make a single draw stray by a tenth of a small source; the best of 32
#: strays about 25 times less.
SEEDS = 32
#: Up to this many sources, their rates (about 50 bytes each) are broadcast; beyond it they are joined.
BROADCAST_SOURCES = 200_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_rate: float) -> DataFrame:
    """Add the tokens to take from each source, ``target``, to a table of ``source`` and ``source_size``.

    Sources by code point, null last, carry ``weights`` in turn and share ``share`` times all tokens. A target
    stops at ``max_rate`` times its source's size; the excess goes to the others by weight, until none is above.
    """
    name = [F.col("source").isNull(), F.col("source")]
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighed = global_position(sizes, name, "place").withColumn("weight", turn)
    # Sources fill up in this order as the tokens per weight rise; what the full ones leave is shared by the rest.
    filling = [F.col("source_size") / F.col("weight"), *name]
    summed = checkpointed(prefix_sums(weighed, filling, {"sizes": F.col("source_size"), "weights": F.col("weight")}))
    whole = summed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = share * F.lit(whole["size"]) - max_rate * (F.col("sizes") - F.col("source_size"))
    per_weight = left / (F.lit(whole["weight"]) - F.col("weights") + F.col("weight"))
    open_ = summed.withColumn("per_weight", per_weight).where(F.col("weight") * F.col("per_weight") <= max_rate * F.col("source_size"))
    level = open_.agg(F.min_by("per_weight", "weights")).first()[0]
    # Least skips a null, which stands for all sources being full.
    target = F.least(max_rate * F.col("source_size"), F.col("weight") * F.lit(level).cast("double"))
    return summed.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_rate: float = 2.0, seed: int = 42) -> DataFrame:
    """Decide how often each document goes into the mix.

    Returns one row per input row: the id, ``source``, ``size`` (words of the text; null or blank: 0),
    ``source_size``, ``target`` of its source and ``copies``. Null is a source of its own. Rows with one id in a source are
    drawn alike. The same rows give the same copies again; an empty table gives an empty result.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    return _with_copies(sized, _rates(sized, weights, share, max_rate, seed)).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_rate: float = 2.0, seed: int = 42) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as ``plan_mix`` says, all columns kept."""
    rates = _rates(_sized(docs, id_col, text_col, source_col), weights, share, max_rate, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    return _with_copies(rows, rates).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.size(words(F.col(text_col))).cast("long")
    return checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))


def _rates(sized: DataFrame, weights: tuple[float, ...], share: float, max_rate: float, seed: int) -> DataFrame:
    """For each source: ``of_source``, ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_rate)
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    rates = checkpointed(targets.withColumnRenamed("source", "of_source").withColumn("rate", rate))
    seeds = range(seed * SEEDS, (seed + 1) * SEEDS)
    drawn = _join_rates(sized, rates).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(F.lit(s))).alias(f"taken_{s}") for s in seeds], F.first("target").alias("aim"))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("aim")).alias("off"), F.lit(s).alias("seed")) for s in seeds]))
    chosen = drawn.select("source", nearest["seed"].alias("seed"))
    return checkpointed(rates.join(chosen, F.col("of_source").eqNullSafe(F.col("source"))).drop("source"))


def _join_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    few = rates.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("of_source")))


def _with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return _join_rates(rows, rates).withColumn("copies", _copies(F.col("seed")))


def _copies(seed: Column) -> Column:
    """The whole part of the rate, and one more by a draw of the document."""
    draw = F.pmod(F.xxhash64("id", seed), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
