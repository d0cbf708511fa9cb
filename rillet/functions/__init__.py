"""Column expressions shared by the operators: blank tests, strict parsing, time helpers."""

from rillet.functions.text import (
    DECIMAL_PATTERN,
    QUARTER_TIME_PATTERN,
    WHITESPACE,
    is_blank,
    is_decimal,
    parse_decimal,
    parse_quarter_time,
)
from rillet.functions.time import local_to_utc, week_monday

__all__ = [
    "DECIMAL_PATTERN",
    "QUARTER_TIME_PATTERN",
    "WHITESPACE",
    "is_blank",
    "is_decimal",
    "parse_decimal",
    "parse_quarter_time",
    "local_to_utc",
    "week_monday",
]
