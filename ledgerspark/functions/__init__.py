"""Column expressions shared by the operators; all are Spark built-ins."""

from .accounts import ancestors, code_prefix, digit_count, parent_code, segment_count
from .amounts import DECIMAL, parse_amount, scale_amount, to_decimal, truncate
from .text import classify_title, iso_date, source_table, version_number

__all__ = [
    "DECIMAL",
    "ancestors",
    "classify_title",
    "code_prefix",
    "digit_count",
    "iso_date",
    "parent_code",
    "parse_amount",
    "scale_amount",
    "segment_count",
    "source_table",
    "to_decimal",
    "truncate",
    "version_number",
]
