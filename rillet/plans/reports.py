"""Report files: cleaned CSV reports per export and the landing area of staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.clean import drop_incomplete, fill_leak_rate
from rillet.operators.landing import land_reports, read_landed
from rillet.plans.common import BLANK_SQL
from rillet.schemas import READING_COLUMNS, REQUIRED_COLUMNS
from rillet.session import scratch_path
from rillet.sources.report_csv import report_lines, write_report_files
from rillet.sources.tables import read_exports, read_lines


def csv_report_sink(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write each export's cleaned lines as one headed CRLF CSV file; return the written lines.

    Lines are the distinct (export_id, line_no) pairs with the leak rate
    defaulted and incomplete lines dropped; an export without surviving lines
    still gets its header.  Rerunning replaces the files.
    """
    path = path or scratch_path(spark, "csv-reports")
    # Lines equal in (export_id, line_no) are copies, of which a report has one.
    raw = read_lines(spark, base)
    kept = drop_incomplete(fill_leak_rate(raw))
    lines = report_lines(kept, READING_COLUMNS, keys=raw.select("export_id")).checkpoint(eager=True)
    write_report_files(lines, path, dealt=True)
    return lines


def land_by_window(spark: SparkSession, base: str, area: str | None = None) -> DataFrame:
    """Land every done export's cleaned lines under its (portal, file_name); return the landing area."""
    area = area or scratch_path(spark, "landing")
    land_reports(spark, read_lines(spark, base), read_exports(spark, base), area)
    return read_landed(spark, area)


def _field_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\r\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


_KEEP = " AND ".join(f"NOT {BLANK_SQL(c)}" for c in REQUIRED_COLUMNS)
_FILLED = f"CASE WHEN {BLANK_SQL('Current_Leak_Rate')} THEN '0.0' ELSE Current_Leak_Rate END AS Current_Leak_Rate"

CSV_REPORT_SINK_SQL = f"""
WITH d AS (SELECT DISTINCT * REPLACE ({_FILLED}) FROM meter_readings),
k AS (SELECT * FROM d WHERE {_KEEP})
SELECT DISTINCT export_id, 0 AS line_index, '{",".join(READING_COLUMNS)}' AS text FROM d
UNION ALL
SELECT export_id, CAST(row_number() OVER (PARTITION BY export_id ORDER BY line_no) AS INTEGER) AS line_index,
  {" || ',' || ".join(_field_sql(c) for c in READING_COLUMNS)} AS text
FROM k
"""

LAND_BY_WINDOW_SQL = f"""
WITH w AS (SELECT portal, file_name, arg_max(export_id, (requested_at, export_id)) AS export_id
           FROM report_exports WHERE final_state = 'done' GROUP BY 1, 2),
d AS (SELECT DISTINCT * REPLACE ({_FILLED}) FROM meter_readings)
SELECT w.portal, w.file_name, d.export_id, d.line_no, {", ".join("d." + c for c in READING_COLUMNS)}
FROM d JOIN w ON d.export_id = w.export_id WHERE {_KEEP}
"""
