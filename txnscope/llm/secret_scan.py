"""Secrets in texts: known key shapes, then random-looking strings by sliding-window entropy.

Spans are in code points, end exclusive. Password assignments, cloud access keys and long hexadecimal runs have
fixed shapes. Any other token-like string is read through a window: the Shannon entropy of the characters in the
window, kept up to date by their counts, shows stretches that may be random. The threshold depends on the
characters that the string uses. Words reach it too, so windows spelled like words are left out, as are strings that
an allow-list knows as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))

ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes from narrow to wide, with the bits a character that 99% of windows of random ones exceed.
ENTROPY_BITS = (
    (re.compile(r"[0-9]+"), None), (re.compile(r"[0-9a-fA-F]+"), 2.9), (re.compile(r"[a-z]+|[A-Z]+"), 3.2),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.4), (re.compile(r"[A-Za-z]+"), 3.58), (CANDIDATE, 3.64),
)
#: How much likelier each letter pair is in English and its neighbours than in random letters: for every first letter,
#: a digit for every second one, which is 5 plus the binary logarithm of the ratio.
PAIR_DIGITS = (
    "16661366603868050778643340 50317000450510620332500050 70417107606611720537500020 64458433701433630455523130 76786654712768664888655755 "
    "52325412700622720536512020 62327234500424420464612000 72229201600222620636201010 64656650103669740587050304 50005000000000500010200000 "
    "31115120400202220535102000 63358512700722630356513050 74128101500342660143401010 74787583603444740478543040 45664742604568560856745210 "
    "61227502400611650636421040 00000000000000000000600000 76558453706456740666544050 64648535703444662478634140 74548429802544750766724255 "
    "46437530400667250766100500 60007000400000200000000000 50104005600203400432001000 30404000300020140015000100 32323312400333450355113000 "
    "10004000200000100000505000"
).split()
PAIR_BITS = {chr(97 + a) + chr(97 + b): int(digit) - 5 for a, row in enumerate(PAIR_DIGITS) for b, digit in enumerate(row)}
#: The same for a letter beside a digit.
MIXED_BITS = -2

#: Harmless strings that look random: UUIDs, sample values and paths.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?i:.*(?:example|sample|placeholder|changeme|your[_-]?key).*)"),
    re.compile(r"/?(?:[a-z0-9_-]{1,19}/)+[a-z0-9_-]{0,19}"),
)

_TIMES_LOG = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]
_HEX_BYTES = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))


def reads_as_words(text: str) -> bool:
    """Whether the neighbouring letters are likelier in words than in random letters; other signs part words."""
    text = text.lower()
    bits = 0
    for a, b in zip(text, text[1:]):
        if a.isalpha() and b.isalpha():
            bits += 1 if ord(b) - ord(a) == 1 else PAIR_BITS[a + b]  # alphabets are no secrets
        elif a.isalnum() and b.isalnum() and not (a.isdigit() and b.isdigit()):
            bits += MIXED_BITS
    return bits >= 0


def random_stretches(text: str, bits: float, harmless: Callable[[str], bool] = lambda window: False) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose characters have more than ``bits`` of entropy each, without ``harmless`` ones."""
    counts: dict[str, int] = {}
    total, found = 0.0, []  # total: sum of n * log2(n) over the counts n
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TIMES_LOG[n + 1] - _TIMES_LOG[n] if n < WINDOW else 0
        if end >= WINDOW:
            start = end - WINDOW
            if log2(WINDOW) - total / WINDOW > bits and not harmless(text[start:end]):
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], end)
                else:
                    found.append((start, end))
            n = counts[text[start]]
            counts[text[start]] = n - 1
            total += _TIMES_LOG[n - 1] - _TIMES_LOG[n]
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans by start, then in the order assign, access, hex, entropy."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    if b"h" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        if any(allowed.fullmatch(m[0]) for allowed in ALLOWED):
            continue
        bits = next(bits for kind, bits in ENTROPY_BITS if kind.fullmatch(m[0]))
        for start, end in random_stretches(m[0], bits, reads_as_words) if bits else ():
            start, end = start + m.start(), end + m.start()
            if not any(a < end and start < b for _, a, b in known):
                found.append(("entropy", start, end))
    return sorted(found, key=lambda span: (span[1], ("assign", "access", "hex", "entropy").index(span[0]), span[2]))


@F.pandas_udf(SPANS)
def secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in texts], dtype="object")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``secrets``, an array of (kind, start, end), for every row.

    Null texts count as empty and have an empty array. Strings found by shape are not reported again by entropy.
    Repeated rows are scanned alike, other columns are not read, and an empty table gives an empty result.
    """
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("secrets"))
