"""Row and column selection: date ranges and the columns each export requested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import parse_quarter_time
from rillet.functions.time import local_time
from rillet.plans.joins import bounded
from rillet.schemas import LINE_ID_COLUMNS

# How far back the range starts when no start is given: seven weeks.
DEFAULT_LOOKBACK_DAYS = 49


def date_range_filter(
    lines: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.date | None = None,
    time_col: str = "Flow_Time",
) -> DataFrame:
    """Lines whose time (parsed strictly) falls in the half-open range [start, end).

    A missing end is ``as_of`` (today when not given) and a missing start is
    ``as_of`` minus 49 days, counted from ``as_of`` rather than from ``end``.
    Lines whose time is NULL or malformed are dropped.
    """
    as_of = as_of or dt.date.today()
    end = end or as_of
    start = start or (as_of - dt.timedelta(days=DEFAULT_LOOKBACK_DAYS))
    t = parse_quarter_time(time_col)
    # The fixed text format sorts like the times, so the scan can skip row groups by text.
    text_range = (F.col(time_col) >= start.isoformat()) & (F.col(time_col) < end.isoformat())
    return lines.where(text_range & (t >= local_time(start)) & (t < local_time(end)))


def requested_names(header_columns) -> list[str]:
    """Column names of a request's comma-separated list, each trimmed of spaces."""
    return [n.strip(" ") for n in header_columns.split(",")]


def select_requested_columns(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Per line, export_id, line_no and the values of the columns its export requested.

    The distinct requested lists are few (one per request template), so they
    are read on the driver to fix the output schema: the union of requested
    names in first-seen order.  A line's value of a column its own export did
    not request is NULL.  A requested name that the lines do not carry is an
    error.
    """
    specs = [r[0] for r in exports.select("header_columns").distinct().collect()]
    ordered: list[str] = []
    for spec in sorted(specs):
        for name in requested_names(spec):
            if name not in ordered:
                ordered.append(name)
    missing = [n for n in ordered if n not in lines.columns]
    if missing:
        raise ValueError(f"requested columns not delivered: {missing}")
    names = F.transform(F.split(F.col("header_columns"), ","), lambda x: F.trim(x, F.lit(" ")))
    req = bounded(exports.select("export_id", names.alias("_req")))
    j = lines.join(req, "export_id", "left")
    return j.select(
        *LINE_ID_COLUMNS,
        *[F.when(F.array_contains("_req", n), F.col(n)).alias(n) for n in ordered],
    )
