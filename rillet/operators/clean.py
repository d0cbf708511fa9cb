"""Cleaning of raw reading lines: leak-rate default, completeness, strict typing.

A raw line is clean when, after a blank ``Current_Leak_Rate`` is defaulted to
``0.0``, none of the 13 required columns is blank, ``Flow`` is a plain decimal
and ``Flow_Time`` is exactly ``yyyy-MM-dd HH:mm``.  Values are never trimmed.
Rejected lines get one reason, the first check they fail, so that a quarantine
table explains every dropped line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import is_blank, is_decimal, parse_decimal, parse_quarter_time
from rillet.schemas import READING_COLUMNS, REQUIRED_COLUMNS

LEAK_RATE_DEFAULT = "0.0"


def fill_leak_rate(lines: DataFrame, default: str = LEAK_RATE_DEFAULT) -> DataFrame:
    """Replace a blank ``Current_Leak_Rate`` by ``default``; other values stay as text."""
    c = F.col("Current_Leak_Rate")
    return lines.withColumn("Current_Leak_Rate", F.when(is_blank(c), F.lit(default)).otherwise(c))


def _all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [~is_blank(c) for c in columns])


def drop_incomplete(lines: DataFrame, required=None) -> DataFrame:
    """Keep lines whose required columns are all non-blank (default: the 13 of the export)."""
    required = REQUIRED_COLUMNS if required is None else list(required)
    return lines.where(_all_present(required))


def is_clean(required=None) -> Column:
    """True when a line (leak rate already defaulted) passes every check; never NULL.

    A plain conjunction, so a line stops being checked at its first failure;
    clean lines, the vast majority, pay for exactly one test per column.
    """
    required = REQUIRED_COLUMNS if required is None else list(required)
    return _all_present(required) & is_decimal("Flow") & parse_quarter_time("Flow_Time").isNotNull()


def _first_blank(required) -> Column:
    return F.coalesce(*[F.when(is_blank(c), F.lit(c)) for c in required])


def _reason_from(first_blank: Column) -> tuple[Column, Column]:
    bad_flow = ~is_decimal("Flow")
    bad_time = parse_quarter_time("Flow_Time").isNull()
    reason = (
        F.when(first_blank.isNotNull(), F.lit("blank"))
        .when(bad_flow, F.lit("bad_flow"))
        .when(bad_time, F.lit("bad_time"))
    )
    column = (
        F.when(first_blank.isNotNull(), first_blank)
        .when(bad_flow, F.lit(None).cast("string"))
        .when(bad_time, F.lit("Flow_Time"))
    )
    return reason, column


def rejection_reason(required=None) -> tuple[Column, Column]:
    """``(reason, column)`` of the first failed check, both NULL for a clean line.

    Checks in order: a blank required column (reason ``blank``, column = the
    first such name in export order), ``Flow`` not a plain decimal
    (``bad_flow``, column NULL), ``Flow_Time`` not exactly ``yyyy-MM-dd HH:mm``
    (``bad_time``, column ``Flow_Time``).
    """
    required = REQUIRED_COLUMNS if required is None else list(required)
    return _reason_from(_first_blank(required))


def with_rejection(lines: DataFrame, required=None) -> DataFrame:
    """Add ``reason`` and ``column`` (NULL for clean lines) to raw lines.

    The first blank column is computed once per line, in its own projection,
    and both outputs are derived from it.
    """
    required = REQUIRED_COLUMNS if required is None else list(required)
    staged = lines.withColumn("_first_blank", _first_blank(required))
    reason, column = _reason_from(F.col("_first_blank"))
    return staged.withColumn("reason", reason).withColumn("column", column).drop("_first_blank")


def typed_columns(lines: DataFrame) -> list[Column]:
    """The 16 reading columns cast to their typed form, unparseable values NULL."""
    out = []
    for c in READING_COLUMNS:
        if c in ("Flow", "Current_Leak_Rate"):
            out.append(parse_decimal(c).alias(c))
        elif c in ("Flow_Time", "Current_Leak_Start_Date"):
            out.append(parse_quarter_time(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def conform_readings(lines: DataFrame) -> DataFrame:
    """Cast every raw line to the typed reading shape without dropping or failing.

    Extra columns (such as ``export_id`` and ``line_no``) follow unchanged.
    """
    extra = [c for c in lines.columns if c not in READING_COLUMNS]
    return lines.select(*typed_columns(lines), *extra)


def clean_text_lines(lines: DataFrame, required=None) -> DataFrame:
    """Raw lines that pass cleaning, still as text, with the leak rate defaulted."""
    return fill_leak_rate(lines).where(is_clean(required))


def clean_lines(lines: DataFrame, required=None, keep_text=()) -> DataFrame:
    """Clean and type raw lines; rejected lines are dropped.

    The leak rate is defaulted first, then lines with a blank required column,
    a non-decimal ``Flow`` or a malformed ``Flow_Time`` are dropped, and the
    four typed columns are cast (an unparseable leak start becomes NULL).
    Extra columns pass through.  For each name in ``keep_text`` the line's
    text of that column is kept as ``text_<name>``.
    """
    text = clean_text_lines(lines, required)
    for c in keep_text:
        text = text.withColumn(f"text_{c}", F.col(c))
    return conform_readings(text)


def rejected_lines(lines: DataFrame, required=None) -> DataFrame:
    """Distinct ``(export_id, line_no)`` of rejected lines with reason and column.

    Only lines failing the cheap conjunction get a reason.  Lines equal in
    ``(export_id, line_no)`` are copies of one delivered line, so they share
    their reason and a plain ``distinct`` (a hash aggregate, combined on the
    map side) keeps one of each.
    """
    failed = fill_leak_rate(lines).where(~is_clean(required))
    return with_rejection(failed, required).select("export_id", "line_no", "reason", "column").distinct()
