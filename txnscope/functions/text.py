"""Text normalization expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.schema import SENTINELS

# Leading or trailing Unicode white space; (?U) makes \s cover tabs and no-break spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    c = F.col(c) if isinstance(c, str) else c
    # Nearly all values begin and end with a visible ASCII character; only the others need the costly pattern.
    clean = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.regexp_replace(c, _EDGE_WS, ""))


def normalize_text(c: Column | str) -> Column:
    """Strip and lower-case; null stays null."""
    return F.lower(strip_ws(c))


def nullify_sentinels(c: Column | str, tokens: tuple[str, ...] = SENTINELS) -> Column:
    """Turn whole values that mean "missing" into null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*tokens), c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


_UNSAFE = re.compile(r"[^A-Za-z0-9_]+")


def sanitize_name(name: str) -> str:
    """Replace each run of characters outside ``[A-Za-z0-9_]`` with one underscore."""
    return _UNSAFE.sub("_", name)
