"""Loading the readings table: full loads, backfills, point-in-time views and merges.

Every job here starts from the raw export lines, cleans them, keeps one reading
per (Account_ID, Location_Name, Flow_Time) by delivery recency and writes or
returns the resulting readings table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import local_time
from rillet.operators.clean import clean_lines, rejected_lines
from rillet.operators.dedup import RECENCY_COLUMNS, latest_by_day, latest_per_key, with_recency
from rillet.operators.merge import (
    PARTITION_COLUMN,
    append_new_rows,
    merge_insert_new,
    merge_update_matched,
    upsert_into_table,
)
from rillet.operators.windows import (
    monthly_windows,
    monthly_windows_inclusive,
    tag_windows,
    weekly_windows,
)
from rillet.plans.common import loaded, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.schemas import KEY_COLUMNS, LINE_ID_COLUMNS, READING_COLUMNS
from rillet.session import scratch_path
from rillet.sources.tables import read_exports, read_lines

# Recency columns kept in the stored table so that later loads can tell
# whether an incoming line is newer than the stored one.
BOOKKEEPING = ["requested_at", "export_id", "line_no"]


# Up to this many chosen exports are named in the scan's filter, which skips the other exports' row groups.
NAMED_EXPORTS = 5_000


def lines_of(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """The lines that ``exports`` delivered, chosen before any of them is parsed."""
    ids = [r[0] for r in exports.select("export_id").limit(NAMED_EXPORTS + 1).collect()]
    if len(ids) <= NAMED_EXPORTS:
        return lines.where(F.col("export_id").isin(ids))
    return lines.join(bounded(exports.select("export_id")), "export_id", "left_semi")


def dedup_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One reading per key, the most recently delivered clean line, with n_lines per key."""
    clean = with_recency(clean_lines(read_lines(spark, base)), read_exports(spark, base))
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]
    out = latest_per_key(clean, values=values, count_as="n_lines")
    return out.select(*READING_COLUMNS, "n_lines")


def load_into(spark: SparkSession, lines: DataFrame, exports: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Clean ``lines``, keep the latest line per key and upsert into the table at ``table``.

    Rejected lines that the ``quarantine`` table lacks are appended to it when a path is given.
    The stored rows carry the winning line's recency, so a line older than the
    stored one never replaces it, whatever the order in which loads run.
    """
    if quarantine:
        append_new_rows(spark, rejected_lines(lines), quarantine, LINE_ID_COLUMNS, partition="export_id")
    clean = with_recency(clean_lines(lines), exports)
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS] + BOOKKEEPING
    batch = latest_by_day(clean, lines, values=values).select(*READING_COLUMNS, *BOOKKEEPING, PARTITION_COLUMN)
    upsert_into_table(spark, table, batch, newer=BOOKKEEPING, by_day=True)


def read_readings_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored readings table: the 16 typed columns and ``reading_date``."""
    return spark.read.parquet(table).select(*READING_COLUMNS, PARTITION_COLUMN)


def load_reports(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Full load of every export into the date-partitioned readings table at ``table``, by default a new one.

    Lines failing cleaning are written to a quarantine table next to it.
    """
    table = table or scratch_path(spark, "readings")
    load_into(spark, read_lines(spark, base), read_exports(spark, base), table, quarantine=table + "-quarantine")
    return read_readings_table(spark, table)


def readings_as_of(spark: SparkSession, base: str, as_of: dt.datetime = dt.datetime(2024, 3, 15)) -> DataFrame:
    """The readings table using only exports requested up to ``as_of``; loaded_at = winning request time."""
    exports = read_exports(spark, base).where(F.col("requested_at") <= local_time(as_of))
    lines = lines_of(read_lines(spark, base), exports)
    clean = with_recency(clean_lines(lines), exports)
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS] + ["requested_at", "export_id", "line_no"]
    out = latest_per_key(clean, values=values)
    return out.select(*READING_COLUMNS, F.col("requested_at").alias("loaded_at"))


# --- merge arms over a weekly target and a monthly source -------------------


def _dedup_kind(spark: SparkSession, base: str, kind: str, by_day: bool = False) -> DataFrame:
    exports = read_exports(spark, base).where(F.col("window_kind") == kind)
    lines = lines_of(read_lines(spark, base), exports)
    clean = with_recency(clean_lines(lines), exports)
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]
    if by_day:
        return latest_by_day(clean, lines, values=values).select(*READING_COLUMNS, PARTITION_COLUMN)
    return latest_per_key(clean, values=values).select(*READING_COLUMNS)


def merge_update_matched_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly-export readings that a monthly export's readings update, with the source payload."""
    return merge_update_matched(_dedup_kind(spark, base, "weekly"), _dedup_kind(spark, base, "monthly"))


def merge_insert_new_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly-export readings whose key no weekly-export reading has."""
    return merge_insert_new(_dedup_kind(spark, base, "weekly"), _dedup_kind(spark, base, "monthly"))


def merge_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the weekly readings, upsert the monthly readings into them, return the table.

    Only the dates the monthly readings touch are rewritten.
    """
    table = scratch_path(spark, "merge-target")
    target = _dedup_kind(spark, base, "weekly", by_day=True)
    target.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(table)
    upsert_into_table(spark, table, _dedup_kind(spark, base, "monthly", by_day=True), by_day=True)
    return spark.read.parquet(table).select(*READING_COLUMNS)


# --- backfills ---------------------------------------------------------------


def backfill(spark: SparkSession, base: str, windows: DataFrame, kind: str, table: str | None = None) -> DataFrame:
    """Load each window's done export of ``kind``; a later window overrides an earlier one.

    Equivalent to merging the windows one by one, in order, into an empty
    table: per key the line of the latest window start wins, then the latest
    request, export_id and line number.  The result is written to ``table``
    (a new scratch table by default) partitioned by reading date.
    """
    exports = (
        read_exports(spark, base)
        .where((F.col("window_kind") == kind) & (F.col("final_state") == "done"))
        .join(bounded(windows.select(F.col("window_start").alias("start_date"))), "start_date", "left_semi")
    )
    lines = lines_of(read_lines(spark, base), exports)
    clean = clean_lines(lines).join(bounded(exports.select("export_id", "requested_at", F.col("start_date").alias("window_start"))), "export_id", "inner")
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS] + ["window_start"]
    out = latest_by_day(clean, lines, order=["window_start", *RECENCY_COLUMNS], values=values)
    out = out.select(*READING_COLUMNS, "window_start", PARTITION_COLUMN)
    table = table or scratch_path(spark, f"{kind}-backfill")
    out.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(table)
    return spark.read.parquet(table).select(*READING_COLUMNS, "window_start")


def weekly_backfill(spark: SparkSession, base: str, start=dt.date(2024, 1, 1), n_days: int = 91) -> DataFrame:
    """Backfill the weekly windows covering ``n_days`` days from ``start``."""
    return backfill(spark, base, weekly_windows(spark, start, n_days), "weekly")


def monthly_backfill(spark: SparkSession, base: str, start=dt.date(2024, 1, 1), n_months: int = 2) -> DataFrame:
    """Backfill monthly windows while the window start is before start + n months."""
    return backfill(spark, base, monthly_windows(spark, start, n_months), "monthly")


def monthly_backfill_inclusive(spark: SparkSession, base: str, start=dt.date(2024, 1, 1), n_months: int = 2) -> DataFrame:
    """Monthly backfill that also loads the window starting on the end date."""
    return backfill(spark, base, monthly_windows_inclusive(spark, start, n_months), "monthly")


def window_tagging(spark: SparkSession, base: str, start=dt.date(2024, 1, 1), n_days: int = 91, n_months: int = 3) -> DataFrame:
    """Each loaded reading with the start of its weekly and monthly load window."""
    df = loaded(spark, base).select(*KEY_COLUMNS)
    df = tag_windows(df, weekly_windows(spark, start, n_days), "Flow_Time", "week_start")
    df = tag_windows(df, monthly_windows(spark, start, n_months), "Flow_Time", "month_start")
    return df.select(*KEY_COLUMNS, "week_start", "month_start")


_COLS = ", ".join(READING_COLUMNS)

DEDUP_BY_KEY_SQL = with_loaded_sql(f"""
SELECT {_COLS}, n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time
      ORDER BY requested_at DESC NULLS LAST, export_id DESC, line_no DESC) AS rn,
    count(*) OVER (PARTITION BY Account_ID, Location_Name, Flow_Time) AS n_lines
  FROM clean_lines) WHERE rn = 1
""")

LOAD_REPORTS_SQL = with_loaded_sql(f"SELECT {_COLS}, CAST(Flow_Time AS DATE) AS reading_date FROM loaded")

READINGS_AS_OF_SQL = with_loaded_sql(f"""
SELECT {_COLS}, requested_at AS loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time
      ORDER BY requested_at DESC NULLS LAST, export_id DESC, line_no DESC) AS rn
  FROM clean_lines WHERE requested_at <= TIMESTAMP '2024-03-15 00:00:00') WHERE rn = 1
""")


def _kind_cte(kind: str) -> str:
    return f"""{kind} AS (
  SELECT {_COLS} FROM (
    SELECT c.*, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time
        ORDER BY c.requested_at DESC NULLS LAST, c.export_id DESC, line_no DESC) AS rn
    FROM clean_lines c JOIN report_exports e ON c.export_id = e.export_id AND e.window_kind = '{kind}')
  WHERE rn = 1)"""


_MERGE_CTES = "WITH " + _kind_cte("weekly") + ",\n" + _kind_cte("monthly")
_PAYLOAD = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]

MERGE_UPDATE_MATCHED_SQL = with_loaded_sql(_MERGE_CTES + f"""
SELECT {', '.join(('t.' if c in KEY_COLUMNS else 's.') + c for c in READING_COLUMNS)}
FROM weekly t JOIN monthly s
  ON t.Account_ID = s.Account_ID AND t.Location_Name = s.Location_Name AND t.Flow_Time = s.Flow_Time
""")

MERGE_INSERT_NEW_SQL = with_loaded_sql(_MERGE_CTES + """
SELECT s.* FROM monthly s ANTI JOIN weekly t
  ON t.Account_ID = s.Account_ID AND t.Location_Name = s.Location_Name AND t.Flow_Time = s.Flow_Time
""")

MERGE_UPSERT_SQL = with_loaded_sql(_MERGE_CTES + """
SELECT t.* FROM weekly t ANTI JOIN monthly s
  ON t.Account_ID = s.Account_ID AND t.Location_Name = s.Location_Name AND t.Flow_Time = s.Flow_Time
UNION ALL SELECT * FROM monthly
""")


def _backfill_sql(kind: str, starts: list[str]) -> str:
    in_list = ", ".join(f"DATE '{s}'" for s in starts)
    return with_loaded_sql(f"""
SELECT {_COLS}, window_start FROM (
  SELECT c.*, e.start_date AS window_start, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time
      ORDER BY e.start_date DESC, c.requested_at DESC NULLS LAST, c.export_id DESC, line_no DESC) AS rn
  FROM clean_lines c JOIN report_exports e ON c.export_id = e.export_id
  WHERE e.window_kind = '{kind}' AND e.final_state = 'done' AND e.start_date IN ({in_list}))
WHERE rn = 1
""")


WEEKLY_BACKFILL_SQL = _backfill_sql("weekly", [str(dt.date(2024, 1, 1) + dt.timedelta(days=7 * i)) for i in range(13)])
MONTHLY_BACKFILL_SQL = _backfill_sql("monthly", ["2024-01-01", "2024-02-01"])
MONTHLY_BACKFILL_INCLUSIVE_SQL = _backfill_sql("monthly", ["2024-01-01", "2024-02-01", "2024-03-01"])

WINDOW_TAGGING_SQL = with_loaded_sql("""
SELECT Account_ID, Location_Name, Flow_Time,
  CASE WHEN CAST(Flow_Time AS DATE) >= DATE '2024-01-01' AND CAST(Flow_Time AS DATE) < DATE '2024-04-01'
       THEN CAST(DATE '2024-01-01' + INTERVAL (7 * (date_diff('day', DATE '2024-01-01', CAST(Flow_Time AS DATE)) // 7)) DAY AS DATE) END AS week_start,
  CASE WHEN CAST(Flow_Time AS DATE) >= DATE '2024-01-01' AND CAST(Flow_Time AS DATE) < DATE '2024-04-01'
       THEN CAST(date_trunc('month', Flow_Time) AS DATE) END AS month_start
FROM loaded
""")
