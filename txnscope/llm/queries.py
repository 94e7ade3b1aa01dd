"""Jobs over whole tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.chat_format import ChatTemplate, format_chats, read_chat
from txnscope.llm.exact_dedup import group_copies
from txnscope.llm.html_extraction import extract_main_text
from txnscope.llm.nearest_neighbours import find_nearest
from txnscope.llm.quality_classifier import classify_quality
from txnscope.llm.quality_rules import score_quality
from txnscope.llm.secret_scan import scan_secrets
from txnscope.llm.sequence_packing import pack_pieces, tokenize_documents
from txnscope.llm.simhash_dedup import group_near_copies
from txnscope.llm.source_mixing import plan_mix
from txnscope.llm.url_filters import UrlRule, judge_urls
from txnscope.sources.tables import load_table

SITE_RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]
#: Pages of any host that carry no article.
PAGE_RULES = [UrlRule("block", "*/login/"), UrlRule("block", "*/cart/"), UrlRule("block", "*/wp-admin/"), UrlRule("block", "*/cgi-bin/")]

SEQUENCE_TOKENS = 4096
WORD_TOKENIZER = "word_bpe_49k.json"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, whether it fails the basic limits, and whether it is kept."""
    scored = score_quality(load_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "good_probability",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page."""
    judged = judge_urls(load_table(spark, data_dir, "pages"), SITE_RULES + PAGE_RULES)
    return judged.withColumn("rule", F.when(~F.startswith("rule", F.lit("*")), F.col("rule")))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained classifier's quality score of every document, and whether it is kept."""
    return classify_quality(load_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return group_copies(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to the mix of sources, with its source's target."""
    plan = plan_mix(load_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_copies(load_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return pack_texts(load_table(spark, data_dir, "documents"), keep_ids=False)


def pack_texts(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Tokenize ``docs``, pack the pieces, and return their places with a checksum of their ids, and the ids if wanted."""
    pieces = tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), SEQUENCE_TOKENS)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), *["token_ids"] * keep_ids)
    return pack_pieces(summed, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_secrets(load_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of the turns and of the text under the loss mask."""
    whole = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    chats = format_chats(conversations)
    read = chats.withColumn("formatted", whole(F.col("segments"))).withColumn("turns", read_chat(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: ChatTemplate().unescape(s["text"])), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by inner product."""
    found = find_nearest(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
