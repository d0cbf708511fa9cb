"""Inputs shared by the jobs: the loaded readings table and flow in gallons.

Most views read the *loaded readings*: clean lines, one row per reading key,
latest delivery wins.  Building it means scanning every raw line and
shuffling by key, so a session builds it once per input and stores it as a
Parquet table partitioned by ``reading_date`` under the checkpoint directory
(a shared, fault-tolerant folder on a cluster), registered as a session
temporary view.  Later views read the stored table, pruning dates where they
filter on them.  The view name is derived from the input folder and the names,
sizes and times of its files, so rewritten inputs are loaded afresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import WHITESPACE
from rillet.operators.dedup import RECENCY_COLUMNS, loaded_readings
from rillet.operators.merge import PARTITION_COLUMN
from rillet.operators.units import with_gallons
from rillet.schemas import READING_COLUMNS, REQUIRED_COLUMNS
from rillet.session import scratch_path
from rillet.sources.tables import read_exports, read_lines, read_table, table_path


# Leak columns whose delivered text is kept next to their typed values.
LEAK_TEXT = ["Current_Leak_Start_Date", "Current_Leak_Rate"]


def _version(spark: SparkSession, base: str) -> str:
    """Changes when a file of the inputs is added, removed or rewritten; no file content is read."""
    paths = [table_path(base, t) for t in ("meter_readings", "report_exports")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("path"), F.sum(each)).first()
    return hashlib.sha1(f"{base} {n} {total}".encode()).hexdigest()[:16]


def readings_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored loaded-readings table for ``base``, built on first use in this session.

    Columns: the 16 typed reading columns, the winning line's requested_at,
    export_id and line_no, the text of its two leak columns
    (``text_Current_Leak_Start_Date``, ``text_Current_Leak_Rate``) and
    reading_date.
    """
    view = f"rillet_readings_{_version(spark, base)}"
    if not spark.catalog.tableExists(view):
        path = scratch_path(spark, "loaded-readings")
        built = loaded_readings(
            read_lines(spark, base), read_exports(spark, base), keep=RECENCY_COLUMNS, keep_text=LEAK_TEXT, by_day=True
        )
        built.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.table(view)


def loaded(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """Clean lines of every export, typed, one row per reading key, latest delivery wins."""
    return readings_table(spark, base).select(*READING_COLUMNS, *keep)


def loaded_gallons(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """The loaded readings with a ``gallons`` column from the unit factors table."""
    return with_gallons(loaded(spark, base, keep=keep), read_table(spark, base, "unit_factors"))


def _sql_text(s: str) -> str:
    return s.replace("'", "''")


def _blank(c: str) -> str:
    return f"({c} IS NULL OR length(translate({c}, '{_sql_text(WHITESPACE)}', '')) = 0)"


_DECIMAL = "'^-?[0-9]+(\\.[0-9]+)?$'"
_QTIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$'"


def _qtime(c: str) -> str:
    return f"CASE WHEN regexp_matches(coalesce({c}, ''), {_QTIME}) THEN try_strptime({c}, '%Y-%m-%d %H:%M') END"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_matches(coalesce({c}, ''), {_DECIMAL}) THEN TRY_CAST({c} AS DOUBLE) END"


_TYPED_SELECT = ", ".join(
    _dec(c) + f" AS {c}" if c in ("Flow", "Current_Leak_Rate")
    else _qtime(c) + f" AS {c}" if c in ("Flow_Time", "Current_Leak_Start_Date")
    else c
    for c in READING_COLUMNS
)

_REQUIRED_OK = " AND ".join(f"NOT {_blank(c)}" for c in REQUIRED_COLUMNS)

# DuckDB SQL (as CTEs) for the readings pipeline over the tables registered as
# views under their names: "filled" defaults the leak rate, "clean_text" keeps
# the clean lines as text, "clean_lines" types them and adds their export's
# request time, and "loaded" is one row per reading key, the most recently
# delivered clean line.
LOADED_READINGS_CTE_SQL = f"""
filled AS (
  SELECT * REPLACE (CASE WHEN {_blank('Current_Leak_Rate')} THEN '0.0' ELSE Current_Leak_Rate END AS Current_Leak_Rate)
  FROM meter_readings
),
clean_text AS (
  SELECT * FROM filled
  WHERE {_REQUIRED_OK}
    AND regexp_matches(coalesce(Flow, ''), {_DECIMAL})
    AND {_qtime('Flow_Time')} IS NOT NULL
),
clean_lines AS (
  SELECT {_TYPED_SELECT}, f.export_id, f.line_no, e.requested_at
  FROM clean_text f LEFT JOIN report_exports e ON f.export_id = e.export_id
),
loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Account_ID, Location_Name, Flow_Time
      ORDER BY requested_at DESC NULLS LAST, export_id DESC, line_no DESC) AS rn
    FROM clean_lines)
  WHERE rn = 1
),
loaded_gallons AS (
  SELECT l.*, l.Flow * u.gallons_per_unit AS gallons
  FROM loaded l LEFT JOIN unit_factors u ON l.Flow_Unit = u.Flow_Unit
)
"""


def with_loaded_sql(body: str) -> str:
    """A full DuckDB query: the readings CTEs followed by ``body`` (which may add CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + LOADED_READINGS_CTE_SQL.strip() + ",\n" + body[5:]
    return "WITH " + LOADED_READINGS_CTE_SQL.strip() + "\n" + body


def utc_sql(ts: str, tz: str) -> str:
    """DuckDB: a naive local time in zone ``tz`` (SQL expression) as a naive UTC time."""
    return f"timezone('UTC', timezone({tz}, {ts}))"


TYPED_SELECT_SQL = _TYPED_SELECT
BLANK_SQL = _blank
