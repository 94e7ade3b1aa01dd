"""Column expressions: text normalization and strict parsers, all JVM-side."""

from txnscope.functions.parse import (
    DECIMAL_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    parse_bool,
    parse_iso_timestamp,
    parse_plain_decimal,
)
from txnscope.functions.text import normalize_text, nullify_sentinels, sanitize_name, strip_ws, utc_date

__all__ = [
    "DECIMAL_PATTERN",
    "ISO_TIMESTAMP_PATTERN",
    "normalize_text",
    "nullify_sentinels",
    "parse_bool",
    "parse_iso_timestamp",
    "parse_plain_decimal",
    "sanitize_name",
    "strip_ws",
    "utc_date",
]
