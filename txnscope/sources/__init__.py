"""Table readers and writers."""

from txnscope.sources.sinks import output_root, write_report, write_stage, write_text
from txnscope.sources.tables import (
    load_table,
    read_dictionary,
    read_landed_csv,
    read_transactions,
    typed_transactions,
)

__all__ = [
    "load_table",
    "output_root",
    "read_dictionary",
    "read_landed_csv",
    "read_transactions",
    "typed_transactions",
    "write_report",
    "write_stage",
    "write_text",
]
