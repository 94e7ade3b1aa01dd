"""Spelling variants: words that differ by one inserted, deleted or replaced character, led to their most frequent form.

Each word gets an end mark and is turned through all its rotations. An edited character then stands last in one of them:
words that differ there share the rotation up to that character, and a word without the character has just that as a
rotation of its own. Sorting the rotations and their shortened copies puts such words side by side. As a group's words
differ in a single character, no group is larger than the alphabet.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.sources.sinks import checkpointed

WORD = r"[A-Za-zÀ-ÿ]+"
#: Stands at the end of a word; no word contains it.
END = "$"


def count_words(docs: DataFrame, text_col: str, least_length: int, least_count: int) -> DataFrame:
    """Every frequent ``word`` of the texts, A-Z in lower case, and how often it occurs, ``n``."""
    lowered = F.translate(F.col(text_col), ascii_uppercase, ascii_lowercase)
    found = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))
    return found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with near words: their number ``n_near``, and the most frequent, ``near`` (``near.word``, ``near.n``)."""
    length = F.length("word")
    rotation = lambda k: F.concat(F.substr("word", k + 1, length), F.lit(END), F.substr("word", F.lit(1), k))
    rotated = words.select("word", "n", F.explode(F.transform(F.sequence(F.lit(0), length), rotation)).alias("turned"))
    shortened = F.substr("turned", F.lit(1), length)
    last, before = F.substr("turned", length + 1, F.lit(1)), F.substr("turned", length, F.lit(1))
    # Leaving out either of two equal neighbours gives the same word, so only the first of them counts as left out.
    prefixes = F.array(
        F.struct(F.col("turned").alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("left_out")),
        F.struct(shortened.alias("prefix"), F.lit(False).alias("whole"), (last != before).alias("left_out")),
    )
    rows = rotated.select("word", "n", (last == END).alias("unedited"), F.explode(prefixes).alias("p")).select("word", "n", "unedited", "p.*")
    rows = rows.where(F.col("whole") | ~F.col("unedited")).withColumn("entry", F.struct((-F.col("n")).alias("less"), "word"))

    group = Window.partitionBy("prefix")
    scan = group.orderBy("whole", "entry")
    whole, left_out = F.col("whole"), F.col("left_out")
    following = F.when(~F.lead("whole").over(scan), F.lead("entry").over(scan))
    scanned = rows.select(
        "word", whole.alias("is_whole"), left_out.alias("is_left_out"),
        F.when(F.row_number().over(scan) == 1, following).otherwise(F.first("entry").over(scan)).alias("replaced"),
        (F.count_if(~whole).over(group) - 1).alias("n_replaced"),
        F.min(F.when(whole, F.col("entry"))).over(group).alias("shorter"),
        F.min(F.when(left_out, F.col("entry"))).over(group).alias("longer"),
        F.count_if(left_out).over(group).alias("n_longer"),
    )
    shorter = F.when(F.col("is_left_out"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("is_whole"), F.col("longer")).otherwise(F.least("replaced", shorter)).alias("near"),
        F.when(F.col("is_whole"), F.col("n_longer")).otherwise(F.col("n_replaced") + shorter.isNotNull().cast("int")).alias("n_near"),
    ).where("n_near > 0")
    best = found.groupBy("word").agg(F.min("near").alias("near"), F.sum("n_near").alias("n_near"))
    return best.select("word", "n_near", F.struct(F.col("near.word").alias("word"), (-F.col("near.less")).alias("n")).alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it. Each pass doubles the steps taken, and forms never lead back."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return roots


def group_spellings(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead rare spellings of the words in ``docs`` to more frequent ones.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least ``least_length``
    characters and ``least_count`` occurrences. Words are near if one insertion, deletion or replacement turns one into
    the other. A word's ``form`` is its most frequent near word, ties to the first in code-point order, if that occurs at
    least ``ratio`` times as often; ``ratio`` must be over 1.

    Returns ``word``, ``form`` (or null), ``root`` (the last form of the chain, or the word itself), ``n``, ``n_near`` and
    ``form_n``. Null and empty texts have no words; repeated rows count each time; other columns are not read. An empty
    table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = checkpointed(count_words(docs, text_col, least_length, least_count))
    frequent = F.col("near.n") >= ratio * F.col("n")
    judged = checkpointed(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near.word")).alias("form"), F.when(frequent, F.col("near.n")).alias("form_n"),
    ))
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
