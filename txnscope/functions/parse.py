"""Strict parsers for landed text: ISO 8601 instants, plain decimals and booleans.

Each parser returns null for text it does not accept instead of raising, so a
bad value never fails a job that runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.functions.text import strip_ws

# ISO 8601 as accepted here, matched after trimming and upper-casing:
# date, optional 'T' or space plus HH:MM:SS with 1-6 fraction digits,
# optional 'Z' or +HH:MM / -HH:MM after the time.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,6})?(Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$"
)

# A plain finite decimal: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_MICROS_PER_MINUTE = 60_000_000


def with_parsed_timestamp(df, src: str, dst: str):
    """Parse column ``src`` into ``dst`` (see ``parse_iso_timestamp``), stripping the text once.

    The normalized text is its own projection; the optimizer keeps a non-cheap
    expression that is referenced several times in its own projection instead
    of inlining it into each use, so the white-space regex runs once per row.
    """
    tmp = f"_{dst}_text"
    staged = df.withColumn(tmp, F.upper(strip_ws(src)))
    return staged.withColumn(dst, _parse_upper(F.col(tmp))).drop(tmp)


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse text into a UTC instant, or null when it is not a valid ISO 8601 date-time.

    Case and surrounding white space are ignored; without a zone the time is UTC,
    a date alone is midnight, and an offset is subtracted. Impossible calendar
    dates (such as 30 February) give null. Microseconds are kept exactly.

    One full-pattern match validates the text; the fields then sit at fixed
    positions, so they are read with ``substr`` instead of one regex per field.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _parse_upper(F.upper(strip_ws(c)))


def _parse_upper(s: Column) -> Column:
    def field(start: int, length: int) -> Column:
        v = F.substring(s, start, length)
        return F.when(v == "", F.lit("0")).otherwise(v).try_cast("int")

    frac = F.when(F.substring(s, 20, 1) == ".", F.regexp_extract(s, r"^.{19}(\.\d{1,6})", 1)).otherwise("")
    seconds = F.concat(F.when(F.substring(s, 18, 2) == "", F.lit("0")).otherwise(F.substring(s, 18, 2)), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds, F.lit("UTC"))
    zone = F.substring(s, -6, 6)
    has_zone = (F.length(s) > 19) & F.substring(zone, 1, 1).isin("+", "-")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    offset_minutes = F.when(has_zone, sign * minutes).otherwise(F.lit(0))
    utc = F.timestamp_micros(F.unix_micros(local) - offset_minutes.cast("long") * _MICROS_PER_MINUTE)
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), utc).cast("timestamp")


def parse_plain_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain finite decimal after trimming, else null.

    Commas, 'nan', 'inf' and hexadecimal or suffixed forms are rejected. Numeric
    input keeps its value, with NaN and infinities turned into null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _finite(F.when(strip_ws(c).rlike(DECIMAL_PATTERN), strip_ws(c).try_cast("double")))


def _finite(d: Column) -> Column:
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def finite_double(c: Column | str) -> Column:
    """A numeric column as double, with NaN and infinities turned into null."""
    c = F.col(c) if isinstance(c, str) else c
    return _finite(c.cast("double"))


def parse_bool(c: Column | str) -> Column:
    """'true'/'false' in any case (after trimming) to boolean, anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.lower(strip_ws(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))
