"""Blank tests and strict text parsing as native Spark column expressions.

Export files deliver every value as text.  A value is *blank* when it is NULL
or consists only of whitespace; whitespace here is the set of characters that
Python's ``str.strip()`` removes, which covers tabs, line breaks, U+00A0 and
the Unicode space separators.  Blank values are never trimmed on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed by Python's str.strip(): tab, LF, VT, FF, CR,
# the four ASCII information separators, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number as exported: optional minus, digits, optional point and digits.
# The patterns end in \z, because $ would also match before a final line break.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# A quarter-hour time exactly as exported: yyyy-MM-dd HH:mm.
QUARTER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is NULL or only whitespace (never NULL itself).

    Most values start with a printable ASCII character and are decided by
    that first character alone; only the rest are scanned for a character
    outside the whitespace set.  The first-character test is a plain byte
    comparison: UTF-8 text sorts at or after ``"!"`` and before ``"\\x7f"``
    exactly when its first character is printable ASCII (every byte of a
    multi-byte character is 0x80 or above), so no character is decoded.
    """
    c = _col(c)
    printable = (c >= F.lit("!")) & (c < F.lit("\x7f"))
    return c.isNull() | (~printable & (F.length(F.translate(c, WHITESPACE, "")) == 0))


def is_decimal(c) -> Column:
    """True when the text is a plain decimal number (NULL is not)."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c) -> Column:
    """DOUBLE for plain decimal text, NULL for anything else; never raises."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def parse_quarter_time(c) -> Column:
    """TIMESTAMP_NTZ for text exactly ``yyyy-MM-dd HH:mm`` naming a real time, else NULL."""
    c = _col(c)
    return F.when(
        F.coalesce(c.rlike(QUARTER_TIME_PATTERN), F.lit(False)),
        F.concat(c, F.lit(":00")).try_cast("timestamp_ntz"),
    )
