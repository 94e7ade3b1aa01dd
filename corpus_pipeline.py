"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.llm.exact_dedup import drop_copies
from txnscope.llm.quality_classifier import keep_good
from txnscope.llm.queries import pack_texts
from txnscope.llm.simhash_dedup import drop_near_copies
from txnscope.llm.source_mixing import mix_documents
from txnscope.sources.sinks import new_output_path, write_stage
from txnscope.sources.tables import load_table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the trained quality classifier keeps."""
    return keep_good(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by fingerprints of 3-word shingles within 2 bits."""
    return drop_near_copies(docs, shingle_words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in sequences of 4096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("exact dedup", drop_equal_texts),
    ("near dedup", drop_similar_texts),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each reads what the one before it wrote."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), new_output_path(spark, name.replace(" ", "_")))
    return docs
