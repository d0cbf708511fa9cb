"""Time helpers for local meter times without a zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_to_utc(ts, tz) -> Column:
    """Read a TIMESTAMP_NTZ as local wall time in zone ``tz`` and return it in UTC.

    A wall time skipped by a spring-forward change counts one hour later; a
    repeated fall-back time takes the earlier (daylight) offset.  ``tz`` may be
    a column or a zone name; NULL zones give NULL.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    tz = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(tz, F.lit("UTC"), ts)


def local_time(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal that is the same in every session and Python time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


# Letters of a date pattern, in the order in which a time is put together.
_FIELDS = "yMdHms"


def parse_time(text, pattern: str) -> Column:
    """TIMESTAMP_NTZ for text that has exactly the form of ``pattern`` and names a real time, else NULL; never raises.

    ``pattern`` is a Spark date pattern of ``y M d H m s``, signs and quoted text.  A single letter
    takes one or two digits, more letters take as many digits.  Fields that the pattern
    lacks are the first of their range.
    """
    text = F.col(text) if isinstance(text, str) else text
    expression, order = "", []
    for quoted, field, sign in re.findall(r"'([^']*)'|(y+|M+|d+|H+|m+|s+|[A-Za-z])|(.)", pattern):
        if field:
            if field[0] not in _FIELDS or field[0] in order:
                raise ValueError(f"date pattern {pattern!r}: {field!r} is not supported here")
            order.append(field[0])
            expression += f"([0-9]{{{len(field)}}})" if len(field) > 1 else "([0-9]{1,2})"
        else:
            expression += re.sub(r"([^A-Za-z0-9 ])", r"\\\1", quoted or sign)
    whole = rf"\A{expression}\z"
    first = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}
    year, month, day, hour, minute, second = (
        F.regexp_extract(text, whole, order.index(f) + 1).cast("int") if f in order else F.lit(first[f]) for f in _FIELDS
    )
    fits = F.coalesce(text.rlike(whole), F.lit(False))
    return F.when(fits, F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)))


def parse_any_time(text, patterns) -> Column:
    """The time by the first of several patterns that the text fits, else NULL."""
    return F.coalesce(*(parse_time(text, p) for p in patterns))


def week_monday(d) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(F.to_date(d), "week")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock difference of TIMESTAMP_NTZ values).

    Independent of the session time zone, so a daylight-saving change in the
    session's zone never adds or removes an hour.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)


def floor_minutes(ts, minutes: int = 15) -> Column:
    """A timestamp floored to a multiple of ``minutes`` within its hour, seconds dropped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.make_dt_interval(mins=F.minute(ts) % minutes, secs=F.date_part(F.lit("SECOND"), ts))
