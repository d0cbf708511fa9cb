"""Readings over time: every version with its period of validity, and device status when a leak began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.clean import clean_lines
from rillet.operators.dedup import latest_per_key, with_recency
from rillet.plans.common import loaded, with_loaded_sql
from rillet.schemas import KEY_COLUMNS
from rillet.sources.tables import read_exports, read_lines

VERSION_COLUMNS = ["Flow", "Flow_Unit", "Meter_ID"]

# Day of the following month on which, at midnight, the bills of a month are drawn.
BILLING_DAY = 4

STATUS_COLUMNS = ["Endpoint_Status", "Battery_Level", "Signal_Strength"]


def versions(deliveries: DataFrame, key, version, at: str) -> DataFrame:
    """Runs of equal ``version`` columns among each key's deliveries, as valid_from and valid_to.

    The periods of a key leave no gaps and don't overlap; the last one is open.  A key's
    deliveries are as many as the exports that cover it, so its window stays small.
    """
    in_order = Window.partitionBy(*key).orderBy(at)
    state = F.struct(*version)
    changed = deliveries.withColumn("_before", F.lag(state).over(in_order)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return changed.select(*key, *version, F.col(at).alias("valid_from"), F.lead(at).over(in_order).alias("valid_to"))


def reading_history(spark: SparkSession, base: str, billing_day: int = BILLING_DAY) -> DataFrame:
    """Every version of each reading, when it was valid, and whether its month's bill used it."""
    clean = with_recency(clean_lines(read_lines(spark, base)), read_exports(spark, base)).where(F.col("requested_at").isNotNull())
    deliveries = latest_per_key(clean, key=[*KEY_COLUMNS, "requested_at"], order=["export_id", "line_no"], values=VERSION_COLUMNS)
    found = versions(deliveries, KEY_COLUMNS, VERSION_COLUMNS, "requested_at")
    next_month = F.add_months(F.trunc(F.to_date("Flow_Time"), "month"), 1)
    drawn = F.date_add(next_month, billing_day - 1).cast("timestamp_ntz")
    billed = (F.col("valid_from") < drawn) & (F.col("valid_to").isNull() | (F.col("valid_to") >= drawn))
    return found.select(*KEY_COLUMNS, "valid_from", "valid_to", "Meter_ID", "Flow", "Flow_Unit", billed.alias("billed"))


def latest_before(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, values, ties=()) -> DataFrame:
    """As-of join: each event with the latest state of its key at or before its time; NULL without one.

    Events and states go through one sorted pass over each key, carrying the last state
    forward, so no event meets more than one state and nothing is compared pairwise.
    """
    names = [state_time, *values]
    state = F.struct(*names).alias("_state")
    both = states.where(F.col(state_time).isNotNull()).select(
        key, F.col(state_time).alias("_at"), F.lit(0).alias("_event"), F.struct(*ties).alias("_tie") if ties else F.lit(0).alias("_tie"), state
    ).unionByName(events.select(key, F.col(event_time).alias("_at"), F.lit(1).alias("_event")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("_at", "_event", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_event = 1")
    return carried.select(key, F.col("_at").alias(event_time), *(F.col(f"_state.{n}").alias(n) for n in names))


def leak_device_status(spark: SparkSession, base: str) -> DataFrame:
    """Status of the meter's device at the moment each leak began, to tell leaks from failing endpoints."""
    readings = loaded(spark, base)
    leaks = readings.where(F.col("Current_Leak_Start_Date").isNotNull()).select("Meter_ID", "Current_Leak_Start_Date").distinct()
    # Only meters with a leak matter, and these are few.
    states = readings.join(leaks.select("Meter_ID").distinct(), "Meter_ID", "left_semi")
    found = latest_before(leaks, states, "Meter_ID", "Current_Leak_Start_Date", "Flow_Time", STATUS_COLUMNS, ["Account_ID", "Location_Name"])
    return found.withColumnRenamed("Flow_Time", "reading_time")


READING_HISTORY_SQL = with_loaded_sql("""
WITH deliveries AS (
  SELECT * FROM clean_lines WHERE requested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time, requested_at ORDER BY export_id DESC, line_no DESC) = 1),
marked AS (SELECT *, lag((Flow, Flow_Unit, Meter_ID)) OVER k AS before, row_number() OVER k AS nth FROM deliveries
  WINDOW k AS (PARTITION BY Account_ID, Location_Name, Flow_Time ORDER BY requested_at)),
found AS (SELECT *, lead(requested_at) OVER (PARTITION BY Account_ID, Location_Name, Flow_Time ORDER BY requested_at) AS valid_to
  FROM marked WHERE nth = 1 OR before IS DISTINCT FROM (Flow, Flow_Unit, Meter_ID))
SELECT Account_ID, Location_Name, Flow_Time, requested_at AS valid_from, valid_to, Meter_ID, Flow, Flow_Unit,
  requested_at < date_trunc('month', Flow_Time) + INTERVAL 1 MONTH + INTERVAL 3 DAY
    AND (valid_to IS NULL OR valid_to >= date_trunc('month', Flow_Time) + INTERVAL 1 MONTH + INTERVAL 3 DAY) AS billed
FROM found
""")

LEAK_DEVICE_STATUS_SQL = with_loaded_sql("""
WITH leaks AS (SELECT DISTINCT Meter_ID, Current_Leak_Start_Date FROM loaded WHERE Current_Leak_Start_Date IS NOT NULL)
SELECT k.Meter_ID, k.Current_Leak_Start_Date, r.Flow_Time AS reading_time, r.Endpoint_Status, r.Battery_Level, r.Signal_Strength
FROM leaks k LEFT JOIN loaded r ON r.Meter_ID = k.Meter_ID AND r.Flow_Time <= k.Current_Leak_Start_Date
QUALIFY row_number() OVER (PARTITION BY k.Meter_ID, k.Current_Leak_Start_Date ORDER BY r.Flow_Time DESC NULLS LAST, r.Account_ID DESC, r.Location_Name DESC) = 1
""")
