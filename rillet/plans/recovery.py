"""Rejected lines that a change of rules can save: lines whose only fault is the form of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import is_decimal, parse_quarter_time
from rillet.functions.time import parse_any_time
from rillet.operators.clean import conform_readings, drop_incomplete, fill_leak_rate, rejected_lines
from rillet.operators.dedup import latest_per_key, with_recency
from rillet.operators.merge import PARTITION_COLUMN, append_new_rows, stored_table, upsert_into_table, with_reading_date
from rillet.plans.common import BLANK_SQL, with_loaded_sql
from rillet.plans.load import BOOKKEEPING, load_into
from rillet.plans.joins import bounded
from rillet.schemas import KEY_COLUMNS, LINE_ID_COLUMNS, PAYLOAD_COLUMNS, READING_COLUMNS, REQUIRED_COLUMNS
from rillet.session import checkpoint_root, scratch_path
from rillet.sources.tables import read_exports, read_lines

# Forms of Flow_Time that exports use now and then instead of their own.
OTHER_TIME_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy HH:mm")

LOG_SCHEMA = "export_id long, line_no int, Flow_Time timestamp_ntz, outcome string"


def lines_with_other_times(lines: DataFrame, patterns=OTHER_TIME_PATTERNS) -> DataFrame:
    """Typed lines that are clean but for the form of their time, which fits one of ``patterns``."""
    filled = drop_incomplete(fill_leak_rate(lines)).where(is_decimal("Flow") & parse_quarter_time("Flow_Time").isNull())
    timed = filled.withColumn("_time", parse_any_time("Flow_Time", patterns)).where(F.col("_time").isNotNull())
    return conform_readings(timed).withColumn("Flow_Time", F.col("_time")).drop("_time")


def recover_times(spark: SparkSession, lines: DataFrame, exports: DataFrame, table: str, log: str, patterns=OTHER_TIME_PATTERNS) -> None:
    """Merges rejected lines whose time fits one of ``patterns`` into the readings table at ``table``.

    ``log`` gets one row per recovered line: ``inserted`` when it is the first reading of its
    key, ``replaced`` when it takes the place of an older one, ``superseded`` when a later
    delivery stands.  Repeating a run changes neither table nor log; further patterns can be
    tried at any time.  The log is written first, so a run that was cut short is completed
    by repeating it.
    """
    checkpoint_root(spark)
    found = with_recency(lines_with_other_times(lines, patterns), exports)
    found = found.select(*READING_COLUMNS, *BOOKKEEPING).dropDuplicates(LINE_ID_COLUMNS).checkpoint()
    best = with_reading_date(latest_per_key(found, values=PAYLOAD_COLUMNS + BOOKKEEPING).select(*READING_COLUMNS, *BOOKKEEPING))

    days = [r[0] for r in best.select(PARTITION_COLUMN).distinct().collect()]
    stored = stored_table(spark, table, best.schema)
    stored = best.limit(0) if stored is None else stored.where(F.col(PARTITION_COLUMN).isin(days))
    recency = F.struct(*BOOKKEEPING)
    # Few stored rows have a recovered key; the others are not shuffled.
    stored = stored.select(*KEY_COLUMNS, *BOOKKEEPING).join(bounded(best.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi")
    rivals = best.select(*KEY_COLUMNS, recency.alias("_best")).join(stored.select(*KEY_COLUMNS, recency.alias("_stored")), KEY_COLUMNS, "left")
    wins = (F.col("_own") == F.col("_best")) & (F.col("_stored").isNull() | (F.col("_own") > F.col("_stored")))
    outcome = F.when(~F.coalesce(wins, F.lit(False)), "superseded").when(F.col("_stored").isNull(), "inserted").otherwise("replaced")
    judged = found.select(*KEY_COLUMNS, *LINE_ID_COLUMNS, recency.alias("_own")).join(rivals, KEY_COLUMNS)
    append_new_rows(spark, judged.select(*LINE_ID_COLUMNS, "Flow_Time", outcome.alias("outcome")), log, LINE_ID_COLUMNS)
    upsert_into_table(spark, table, best, newer=BOOKKEEPING)


def open_rejections(spark: SparkSession, quarantine: str, log: str) -> DataFrame:
    """The quarantined lines that have not been recovered."""
    rejected, recovered = spark.read.parquet(quarantine), stored_table(spark, log, LOG_SCHEMA)
    return rejected if recovered is None else rejected.join(recovered.select(*LINE_ID_COLUMNS), LINE_ID_COLUMNS, "left_anti")


def quarantine_recovery(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Loads all exports into ``table``, then recovers rejected lines with other time forms; returns the log of these.

    The quarantine and the log lie beside the table.  Without ``table`` a new one is made.
    """
    table = table or scratch_path(spark, "readings")
    lines, exports = read_lines(spark, base), read_exports(spark, base)
    load_into(spark, lines, exports, table, quarantine=f"{table}-quarantine")
    recover_times(spark, lines, exports, table, f"{table}-recovered")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{table}-recovered")


QUARANTINE_RECOVERY_SQL = with_loaded_sql(f"""
WITH other AS (
  SELECT DISTINCT f.Account_ID, f.Location_Name, f.export_id, f.line_no, e.requested_at,
    CASE WHEN regexp_full_match(Flow_Time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(Flow_Time, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(Flow_Time, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(Flow_Time, '%m/%d/%Y %H:%M') END AS t
  FROM filled f LEFT JOIN report_exports e USING (export_id)
  WHERE {' AND '.join(f'NOT {BLANK_SQL("f." + c)}' for c in REQUIRED_COLUMNS)} AND regexp_full_match(Flow, '-?[0-9]+(\\.[0-9]+)?')),
both_kinds AS (
  SELECT Account_ID, Location_Name, t AS Flow_Time, export_id, line_no, requested_at, true AS late FROM other WHERE t IS NOT NULL
  UNION ALL SELECT Account_ID, Location_Name, Flow_Time, export_id, line_no, requested_at, false FROM loaded),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time ORDER BY requested_at DESC NULLS LAST, export_id DESC, line_no DESC) AS rn,
    count(*) FILTER (NOT late) OVER (PARTITION BY Account_ID, Location_Name, Flow_Time) AS n_clean
  FROM both_kinds)
SELECT export_id, line_no, Flow_Time, CASE WHEN rn > 1 THEN 'superseded' WHEN n_clean = 0 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM ranked WHERE late
""")
