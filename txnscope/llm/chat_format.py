"""Conversations as training text: segments with loss flags, from a declarative template.

A state machine over the roles tells whether the turns stand in a valid order. Control strings inside a text
get a mark after their first character, and one more if they already have some. So a text can never
start or end a turn, and reading the output back gives every text unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "~"
#: Stands for a line break in the name of a role.
ROLE_BREAK = "<|break|>"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which ("" is the start)."""

    turn_start: str = "<|im_start|>"
    text_start: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    next_roles: tuple[tuple[str, str], ...] = (("", "system"), ("", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    #: Strings that models or templates treat as control, to be escaped wherever a text holds them.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", ROLE_BREAK)

    def _after_first_character(self, found: str) -> str:
        """Matches ``found`` between the first character of a control string, however often marked, and the rest."""
        return "|".join(f"(?<={re.escape(c[0])}){found}(?={MARK}*{re.escape(c[1:])})" for c in self.control)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first_character(""), MARK)

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first_character(MARK), "")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id, ``valid_order`` and ``segments``, an array of (text, loss).

    The segments joined are the training text; loss is on for the texts of learned roles alone. Turns go by
    ``turn``, nulls first, ties by role and text; repeated rows are turns of their own. Null roles and texts count
    as empty. Conversations in an invalid order are formatted too. Other columns are not read, and an empty
    table gives an empty result. A conversation is one row, so it has to fit into memory.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, b in template.next_roles])
    step = lambda state, t: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), t["role"])), t["role"]).otherwise("invalid")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        role = F.replace(template.escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
        return F.array(
            segment(F.concat(F.lit(template.turn_start), role, F.lit(template.text_start)), F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return grouped.select(
        id_col,
        (F.aggregate("turns", F.lit(""), step) != "invalid").alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a training text, as an array of (role, text) with every escape undone."""
    turn = f"(?s){re.escape(template.turn_start)}(.*?){re.escape(template.text_start)}(.*?){re.escape(template.turn_end)}"
    part = lambda k: F.regexp_extract_all(formatted, F.lit(turn), F.lit(k))
    role = lambda r: template.unescape(F.replace(r, F.lit(ROLE_BREAK), F.lit("\n")))
    return F.zip_with(part(1), part(2), lambda r, t: F.struct(role(r).alias("role"), template.unescape(t).alias("text")))
