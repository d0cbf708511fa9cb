"""A lasting readings table refreshed run by run, with a log of what each run changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import local_time
from rillet.operators.clean import clean_lines
from rillet.operators.dedup import latest_by_day, with_recency
from rillet.operators.merge import PARTITION_COLUMN, append_new_rows, stored_table, upsert_into_table
from rillet.plans.common import with_loaded_sql
from rillet.plans.load import BOOKKEEPING, lines_of
from rillet.schemas import PAYLOAD_COLUMNS, READING_COLUMNS
from rillet.session import checkpoint_root, scratch_path
from rillet.sources.tables import read_exports, read_lines

LOG_SCHEMA = "run_at timestamp_ntz, inserted long, updated long, unchanged long, table_rows long"


def refresh(spark: SparkSession, lines: DataFrame, exports: DataFrame, table: str, log: str, run_at: dt.datetime) -> None:
    """Merges the exports requested since the last logged run, up to ``run_at``, into ``table`` and logs the run.

    Repeating a run changes neither the table nor the log.  A run that failed before it
    was logged is completed by repeating it; its log row then counts what was still to do.
    """
    checkpoint_root(spark)
    at = local_time(run_at)
    due = exports.where(F.col("requested_at") <= at)
    logged = stored_table(spark, log, LOG_SCHEMA)
    last = logged.where(F.col("run_at") < at).agg(F.max("run_at")).first()[0] if logged is not None else None
    if last is not None:
        due = due.where(F.col("requested_at") > local_time(last))
    delivered = lines_of(lines, due)
    clean = with_recency(clean_lines(delivered), due)
    batch = latest_by_day(clean, delivered, values=PAYLOAD_COLUMNS + BOOKKEEPING).select(*READING_COLUMNS, *BOOKKEEPING, PARTITION_COLUMN)
    changes = Observation()
    dates = upsert_into_table(spark, table, batch, newer=BOOKKEEPING, by_day=True, counts=changes)
    table_rows = stored_table(spark, table, batch.schema).count()
    if dates is None:
        inserted, updated, unchanged = table_rows, 0, 0
    else:
        inserted, updated, unchanged = (changes.get[n] if dates else 0 for n in ("inserted", "updated", "unchanged"))
    row = (run_at, inserted, updated, unchanged, table_rows)
    append_new_rows(spark, spark.createDataFrame([row], LOG_SCHEMA), log, ["run_at"])


def weekly_refresh(
    spark: SparkSession, base: str, first: dt.datetime = dt.datetime(2024, 1, 15), last: dt.datetime = dt.datetime(2024, 4, 8),
    table: str | None = None,
) -> DataFrame:
    """Refreshes a readings table every seven days from ``first`` to ``last`` and returns the run log.

    The log lies beside the table.  Without ``table`` a new one is made.
    """
    table = table or scratch_path(spark, "weekly-readings")
    lines, exports, log = read_lines(spark, base), read_exports(spark, base), f"{table}-log"
    for week in range((last - first).days // 7 + 1):
        refresh(spark, lines, exports, table, log, first + dt.timedelta(days=7 * week))
    return spark.read.schema(LOG_SCHEMA).parquet(log)


WEEKLY_REFRESH_SQL = with_loaded_sql(f"""
WITH runs AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-15', TIMESTAMP '2024-04-08', INTERVAL 7 DAY)) AS run_at),
due AS (SELECT c.*, r.run_at FROM clean_lines c JOIN runs r
        ON c.requested_at <= r.run_at AND (c.requested_at > r.run_at - INTERVAL 7 DAY OR r.run_at = TIMESTAMP '2024-01-15')),
w AS (SELECT * FROM due QUALIFY row_number() OVER (PARTITION BY run_at, Account_ID, Location_Name, Flow_Time
        ORDER BY requested_at DESC, export_id DESC, line_no DESC) = 1),
p AS (SELECT run_at, ({', '.join(PAYLOAD_COLUMNS)}) AS new, lag(({', '.join(PAYLOAD_COLUMNS)})) OVER k AS old, row_number() OVER k AS nth
      FROM w WINDOW k AS (PARTITION BY Account_ID, Location_Name, Flow_Time ORDER BY run_at)),
n AS (SELECT run_at, count(*) FILTER (nth = 1) AS inserted, count(*) FILTER (nth > 1 AND new IS DISTINCT FROM old) AS updated,
        count(*) FILTER (nth > 1 AND new IS NOT DISTINCT FROM old) AS unchanged
      FROM runs LEFT JOIN p USING (run_at) GROUP BY 1)
SELECT *, CAST(sum(inserted) OVER (ORDER BY run_at) AS BIGINT) AS table_rows FROM n
""")
