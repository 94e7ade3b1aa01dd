"""Column expressions shared by the text operators: words are runs without ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def without_spaces(text: Column) -> Column:
    """``text`` without any ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
