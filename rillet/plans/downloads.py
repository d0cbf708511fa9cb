"""Loading reports that were downloaded by hand into a lasting readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.clean import clean_lines, fill_leak_rate, is_clean, with_rejection
from rillet.operators.dedup import latest_per_key
from rillet.operators.merge import append_new_rows, upsert_into_table, with_reading_date
from rillet.plans.common import BLANK_SQL
from rillet.schemas import KEY_COLUMNS, READING_COLUMNS, REQUIRED_COLUMNS
from rillet.session import checkpoint_root, scratch_path
from rillet.sources.downloaded_reports import RECORD, REPORT, downloaded_records
from rillet.sources.tables import read_table

# Of two records for one reading, the one downloaded later counts, then the one further down.
DELIVERY = ["fetched_at", "download_id", "record_no"]


def load_downloads(spark: SparkSession, downloads: DataFrame, table: str) -> None:
    """Upsert the readings of downloaded reports into ``table``; nothing that is left out gets lost.

    * ``<table>-rejected-reports``: downloads that are no report or lack a column, with their first record.
    * ``<table>-malformed``: records with missing or surplus fields, with their text.
    * ``<table>-quarantine``: records that fail cleaning, with the reason and their fields.

    Loading the same downloads again changes none of the four tables, and an older
    download never replaces the reading of a later one.
    """
    checkpoint_root(spark)
    records = downloaded_records(downloads).checkpoint()
    reports = records.where(F.col("rejected") == REPORT).select("download_id", "fetched_at", "text")
    append_new_rows(spark, reports, f"{table}-rejected-reports", ["download_id"])
    malformed = records.where(F.col("rejected") == RECORD).select("download_id", "record_no", "text")
    append_new_rows(spark, malformed, f"{table}-malformed", ["download_id", "record_no"])

    lines = records.where("rejected IS NULL").select(*READING_COLUMNS, *DELIVERY)
    unclean = with_rejection(fill_leak_rate(lines).where(~is_clean()))
    unclean = unclean.select("download_id", "record_no", "reason", "column", *READING_COLUMNS)
    append_new_rows(spark, unclean, f"{table}-quarantine", ["download_id", "record_no"])

    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS] + DELIVERY
    latest = latest_per_key(clean_lines(lines), order=DELIVERY, values=values).select(*READING_COLUMNS, *DELIVERY)
    upsert_into_table(spark, table, with_reading_date(latest), newer=DELIVERY)


def report_download_load(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Load all downloaded reports into the readings table at ``table``, by default a new one, and return it."""
    table = table or scratch_path(spark, "downloaded-readings")
    load_downloads(spark, read_table(spark, base, "report_downloads"), table)
    return spark.read.parquet(table).select(*READING_COLUMNS, "download_id")


# Records and fields are cut by patterns that take a quoted part as a whole.
_QUOTED = '"[^"]*(?:"|$)'
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def _time_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_TIME}') THEN try_strptime({c}, '%Y-%m-%d %H:%M') END"


_TYPED = {
    "Flow": "CAST(Flow AS DOUBLE)",
    "Flow_Time": _time_sql("Flow_Time"),
    "Current_Leak_Start_Date": _time_sql("Current_Leak_Start_Date"),
    "Current_Leak_Rate": f"CASE WHEN {BLANK_SQL('Current_Leak_Rate')} THEN 0.0 WHEN regexp_matches(Current_Leak_Rate, '{_DECIMAL}') THEN CAST(Current_Leak_Rate AS DOUBLE) END",
}

REPORT_DOWNLOAD_LOAD_SQL = f"""
WITH texts AS (
  SELECT download_id, fetched_at, regexp_extract_all(body, '(?:[^"\\n]|{_QUOTED})+') AS found FROM report_downloads
), records AS (
  SELECT download_id, fetched_at, list_filter(list_transform(found, lambda r: regexp_replace(r, '\\r$', '')), lambda r: r <> '') AS found FROM texts
), numbered AS (
  SELECT download_id, fetched_at, found[1] AS header, unnest(found) AS record, generate_subscripts(found, 1) AS record_no FROM records
), split AS (
  SELECT download_id, fetched_at, record_no,
    list_transform(regexp_extract_all(',' || header, ',((?:[^",]|{_QUOTED})*)', 1), lambda f: trim(replace(f, '"', ''), ' ')) AS names,
    list_transform(regexp_extract_all(',' || record, ',((?:[^",]|{_QUOTED})*)', 1),
      lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f[2:], '"$', ''), '""', '"') ELSE f END, '')) AS fields
  FROM numbered
), named AS (
  SELECT download_id, fetched_at, record_no, {', '.join(f"fields[list_position(names, '{c}')] AS {c}" for c in READING_COLUMNS)}
  FROM split
  WHERE record_no > 1 AND len(fields) = {len(READING_COLUMNS)}
    AND list_sort(names) = {sorted(READING_COLUMNS)}
)
SELECT {', '.join(f"{_TYPED[c]} AS {c}" if c in _TYPED else c for c in READING_COLUMNS)}, download_id FROM named
WHERE regexp_matches(Flow, '{_DECIMAL}') AND {_time_sql('Flow_Time')} IS NOT NULL
  AND {' AND '.join(f"NOT {BLANK_SQL(c)}" for c in REQUIRED_COLUMNS if c != "Current_Leak_Rate")}
QUALIFY row_number() OVER (PARTITION BY Account_ID, Location_Name, named.Flow_Time
  ORDER BY fetched_at DESC NULLS LAST, download_id DESC, record_no DESC) = 1
"""
