"""One reading per key, chosen by delivery recency.

Every landed line knows the export that delivered it.  A line is more recent
than another when its export was requested later, then when its export_id is
larger, then when its line number is larger.  Deduplication keeps, per key,
the most recent clean line.

The winner is picked with a grouped ``max_by`` over a struct of the recency
columns, which Spark evaluates as a partial aggregate on each input partition
before the shuffle (copies of a key collapse map-side) and a final aggregate
after it; no key ever has to be sorted as one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.clean import clean_lines
from rillet.operators.merge import PARTITION_COLUMN, with_reading_date
from rillet.plans.joins import bounded
from rillet.schemas import KEY_COLUMNS, READING_COLUMNS
from rillet.session import LINES_PER_TASK

RECENCY_COLUMNS = ["requested_at", "export_id", "line_no"]


def with_recency(lines: DataFrame, exports: DataFrame, extra=()) -> DataFrame:
    """Attach ``requested_at`` (and ``extra`` export columns) to each line by export_id.

    Export requests are a small dimension (one row per request), so they are
    broadcast when their size is within the checked bound.  Lines whose export
    is unknown keep a NULL ``requested_at`` and rank as the oldest.
    """
    cols = ["export_id", "requested_at", *[c for c in extra if c != "requested_at"]]
    return lines.join(bounded(exports.select(*cols)), "export_id", "left")


def latest_per_key(
    df: DataFrame,
    key=KEY_COLUMNS,
    order=RECENCY_COLUMNS,
    values=None,
    count_as: str | None = None,
) -> DataFrame:
    """Per ``key``, the ``values`` of the row with the greatest ``order`` tuple.

    ``count_as`` adds the number of rows of the key under that name.
    """
    key = list(key)
    values = [c for c in (values or df.columns) if c not in key]
    aggs = [F.max_by(F.struct(*values), F.struct(*order)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*key, "_w.*", *extra)


def latest_by_day(clean: DataFrame, lines: DataFrame, order=RECENCY_COLUMNS, values=None) -> DataFrame:
    """``latest_per_key`` with a ``reading_date`` column, laid out to be written by date as it is.

    The rows of a date lie in one task, or in one for every ``LINES_PER_TASK`` of its lines, and in
    order of dates, so a single shuffle serves both the choice and the table.  ``lines`` are the raw
    lines that ``clean`` comes from; only their times are read, to see how many a date has.
    """
    n, days = lines.agg(F.count(F.lit(1)), F.approx_count_distinct(F.substring("Flow_Time", 1, 10))).first()
    part = F.pmod(F.hash("Account_ID", "Location_Name"), F.lit(-(-n // (max(days, 1) * LINES_PER_TASK)) or 1))
    dealt = with_reading_date(clean).withColumn("_part", part).repartition(PARTITION_COLUMN, "_part")
    return latest_per_key(dealt, [PARTITION_COLUMN, "_part", *KEY_COLUMNS], order, values).drop("_part")


def loaded_readings(lines: DataFrame, exports: DataFrame, keep=(), keep_text=(), by_day: bool = False) -> DataFrame:
    """The readings table a full load produces: clean lines, one per key, latest delivery wins.

    Returns the 16 typed reading columns plus any of ``keep`` (for example
    ``requested_at`` or ``export_id``) taken from the winning line.  For each
    column in ``keep_text`` the winning line's text is kept as ``text_<name>``.
    With ``by_day`` the rows also have their ``reading_date`` and are laid out by it.
    """
    keep = list(keep) + [f"text_{c}" for c in keep_text]
    clean = with_recency(clean_lines(lines, keep_text=keep_text), exports)
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS] + [
        c for c in keep if c not in READING_COLUMNS
    ]
    values += [c for c in RECENCY_COLUMNS if c not in values]
    winners = latest_by_day(clean, lines, values=values) if by_day else latest_per_key(clean, values=values)
    return winners.select(*READING_COLUMNS, *[c for c in keep if c not in READING_COLUMNS], *[PARTITION_COLUMN] * by_day)
