"""Document quality by voting rules instead of a chain of all-must-pass filters.

Every text is measured with built-in functions, each rule votes or abstains on the measures, and
the label model turns the votes into one probability of good quality.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import WORD_CHAR, let, words
from txnscope.llm.weak_supervision import VotingRule, fit_label_model, votes_of
from txnscope.sources.sinks import checkpointed

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it as was with be by on not he at are this have from or an a "
    "der die und das ist nicht ein eine zu den mit von im sich des dem auf für "
    "de la le et les en un une du que qui est dans pour pas sur au il elle avec "
    "el y los las por con del al lo su para como"
).split()

RULES = [
    VotingRule("few symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    VotingRule("little repetition", "n_words >= 30 and n_repeat_words > 0.5 * n_words", "n_words >= 30 and n_repeat_words < 0.1 * n_words"),
    VotingRule("function words", "n_words >= 30 and n_function_words < 0.05 * n_words", "n_words >= 30 and n_function_words between 0.1 * n_words and 0.6 * n_words"),
    VotingRule("word length", "n_words >= 30 and (word_chars > 6.5 * n_words or word_chars < 3 * n_words)", "n_words >= 30 and word_chars between 4 * n_words and 6 * n_words"),
    VotingRule("varied words", "n_words >= 30 and n_distinct_words < 1.2 * power(n_words, 0.8)", "n_words >= 30 and n_distinct_words > 1.6 * power(n_words, 0.8)"),
    VotingRule("sentence ends", "n_words >= 30 and n_sentence_ends not between 0.005 * n_words and 0.5 * n_words", "n_words >= 30 and n_sentence_ends between 0.03 * n_words and 0.2 * n_words"),
]


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the list.

    Sorting brings equal windows together. A window's position takes the lowest bits of its hash, just
    as many as the text's length needs, so plain integers are sorted; neighbours are compared in full.
    """

    def covered(keys: Column) -> Column:
        place = (F.pow(F.lit(2), F.ceil(F.log2(F.size(keys) + 1))) - 1).cast("long")

        def repeated(mask: Column) -> Column:
            """Start positions of repeated windows, in order."""
            packed = F.sort_array(F.transform(keys, lambda key, start: key.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(start.cast("long"))))
            at = lambda x: x.bitwiseAND(mask).cast("int")
            same = let(packed, lambda s: neighbours(s, lambda a, b: F.when(F.get(keys, at(a)) == F.get(keys, at(b)), F.array(at(a), at(b)))))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda pair: pair.isNotNull()))))

        def span(starts: Column) -> Column:
            steps = neighbours(starts, lambda a, b: F.least(b - a, F.lit(width)))
            return F.when(F.size(starts) > 0, F.aggregate(steps, F.lit(width), lambda total, step: total + step)).otherwise(0)

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(let(let(place, repeated), span))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        keys = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return F.when(F.size(hashes) < width, 0).otherwise(let(keys, covered))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), windows)


def neighbours(items: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair(a, b)`` for each two items that stand side by side; ``items`` must not be empty."""
    return F.zip_with(F.slice(items, F.lit(1), F.size(items) - 1), F.slice(items, F.lit(2), F.size(items)), pair)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all zero for null or blank text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            F.size(F.filter(w, lambda x: x.isin(*FUNCTION_WORDS))).cast("long").alias("n_function_words"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
        )

    return F.struct(
        let(words(text), of_words).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[.!?](?=[\x20\x09-\x0D]|\z)")).cast("long").alias("n_sentence_ends"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def vote_on_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[VotingRule] = RULES) -> DataFrame:
    """The id of every row as ``id``, its text's measures, and the ``votes`` of ``rules`` on them."""
    measured = docs.select(F.col(id_col).alias("id"), text_measures(F.col(text_col)).alias("m"))
    measured = measured.select("id", "m.words.*", *[f"m.{c}" for c in ("n_symbols", "n_sentence_ends", "n_dup_lines")])
    return measured.withColumn("votes", votes_of(rules))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[VotingRule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Measure every text, let ``rules`` vote, and add the probability of good quality.

    Returns one row per input row: the id, the measures, ``votes``, ``good_probability`` and ``good``
    (probability at or above ``threshold``). Null and blank texts have zero counts; on those most
    rules abstain, so the result rests on the share of good rows. Repeated rows are scored alike,
    other input columns are not read, and an empty table gives an empty result.
    """
    # Texts are read once; the model and the scores both come from the narrow measures.
    voted = checkpointed(vote_on_texts(docs, id_col, text_col, rules))
    model = fit_label_model(voted, len(rules))
    scored = voted.withColumn("good_probability", model.probability(F.col("votes")))
    return scored.withColumn("good", F.col("good_probability") >= threshold).withColumnRenamed("id", id_col)
