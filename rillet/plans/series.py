"""Per-meter time-series checks over the loaded readings: completeness, gaps, runs, leaks.

Steps that look at a meter's previous or next reading, or count along its
history, run their windows per meter and day (``rillet.operators.series``)
and carry values across midnight through a one-row-per-meter-day summary.
A task therefore holds at most one meter-day, even when one meter id (a
shared or placeholder id) carries a large share of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.time import seconds_between
from rillet.operators.series import with_neighbours, with_running_sum
from rillet.plans.common import loaded, loaded_gallons, with_loaded_sql

QUARTER_SECONDS = 15 * 60




def reading_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Distinct quarter hours each meter reported per day, as a count and a share of 96."""
    df = loaded(spark, base).withColumn("day", F.to_date("Flow_Time"))
    g = df.groupBy("Meter_ID", "day").agg(F.count_distinct("Flow_Time").alias("n_quarters"))
    return g.withColumn("completeness", F.col("n_quarters") / F.lit(96.0))


READING_COMPLETENESS_SQL = with_loaded_sql("""
SELECT Meter_ID, CAST(Flow_Time AS DATE) AS day, count(DISTINCT Flow_Time) AS n_quarters,
       count(DISTINCT Flow_Time) / 96.0 AS completeness
FROM loaded GROUP BY 1, 2
""")


def _meter_times(spark: SparkSession, base: str) -> DataFrame:
    return loaded(spark, base).select("Meter_ID", "Flow_Time").distinct()


def reading_gaps(spark: SparkSession, base: str, min_missing: int = 4) -> DataFrame:
    """Runs of at least ``min_missing`` missing quarter hours between consecutive readings of a meter."""
    t = with_neighbours(
        _meter_times(spark, base), "Meter_ID", ["Flow_Time"], ["Flow_Time"], F.to_date("Flow_Time"), prev=False
    ).withColumnRenamed("next_Flow_Time", "_next")
    missing = F.floor(seconds_between("Flow_Time", "_next") / QUARTER_SECONDS).cast("long") - 1
    return t.where(F.col("_next").isNotNull()).withColumn("missing", missing).where(
        F.col("missing") >= min_missing
    ).select(
        "Meter_ID",
        (F.col("Flow_Time") + F.expr("INTERVAL 15 MINUTES")).alias("gap_start"),
        F.col("_next").alias("gap_end"),
        "missing",
    )


READING_GAPS_SQL = with_loaded_sql("""
WITH t AS (SELECT DISTINCT Meter_ID, Flow_Time FROM loaded),
n AS (SELECT Meter_ID, Flow_Time, lead(Flow_Time) OVER (PARTITION BY Meter_ID ORDER BY Flow_Time) AS nx FROM t)
SELECT Meter_ID, Flow_Time + INTERVAL 15 MINUTE AS gap_start, nx AS gap_end,
       CAST(floor(date_diff('second', Flow_Time, nx) / 900) AS BIGINT) - 1 AS missing
FROM n WHERE nx IS NOT NULL AND CAST(floor(date_diff('second', Flow_Time, nx) / 900) AS BIGINT) - 1 >= 4
""")


def gap_fill_interpolation(spark: SparkSession, base: str, max_missing: int = 4) -> DataFrame:
    """Linearly interpolated readings for gaps of 1..``max_missing`` quarter hours; only the filled rows."""
    per = loaded(spark, base).groupBy("Meter_ID", "Flow_Time").agg(F.sum("Flow").alias("Flow"))
    n = with_neighbours(per, "Meter_ID", ["Flow_Time"], ["Flow_Time", "Flow"], F.to_date("Flow_Time"), prev=False)
    n = n.withColumnRenamed("next_Flow_Time", "_t2").withColumnRenamed("next_Flow", "_f2")
    m = F.floor(seconds_between("Flow_Time", "_t2") / QUARTER_SECONDS).cast("int") - 1
    n = n.withColumn("_m", m).where((F.col("_m") >= 1) & (F.col("_m") <= max_missing))
    e = n.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m"))))
    return e.select(
        "Meter_ID",
        (F.col("Flow_Time") + F.make_dt_interval(mins=F.col("_i") * 15)).alias("Flow_Time"),
        (F.col("Flow") + (F.col("_f2") - F.col("Flow")) * F.col("_i") / (F.col("_m") + 1)).alias("Flow"),
        F.lit(True).alias("filled"),
    )


GAP_FILL_INTERPOLATION_SQL = with_loaded_sql("""
WITH p AS (SELECT Meter_ID, Flow_Time, sum(Flow) AS Flow FROM loaded GROUP BY 1, 2),
n AS (SELECT *, lead(Flow_Time) OVER w AS t2, lead(Flow) OVER w AS f2,
        CAST(floor(date_diff('second', Flow_Time, lead(Flow_Time) OVER w) / 900) AS INTEGER) - 1 AS m
      FROM p WINDOW w AS (PARTITION BY Meter_ID ORDER BY Flow_Time))
SELECT Meter_ID, Flow_Time + INTERVAL (15 * i) MINUTE AS Flow_Time, Flow + (f2 - Flow) * i / (m + 1) AS Flow, true AS filled
FROM n, range(1, 5) r(i) WHERE m BETWEEN 1 AND 4 AND i <= m
""")


def continuous_flow_runs(spark: SparkSession, base: str, min_hours: int = 24) -> DataFrame:
    """Maximal runs of consecutive readings with Flow > 0 spanning at least ``min_hours`` hours."""
    df = loaded(spark, base).select("Meter_ID", "Account_ID", "Location_Name", "Flow_Time", "Flow")
    stop = (F.col("Flow") <= 0).cast("int")
    order = ["Flow_Time", "Account_ID", "Location_Name"]
    runs = with_running_sum(df, "Meter_ID", order, stop, F.to_date("Flow_Time"), "_run").where(F.col("Flow") > 0)
    g = runs.groupBy("Meter_ID", "_run").agg(
        F.min("Flow_Time").alias("run_start"),
        F.max("Flow_Time").alias("run_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("Flow").alias("min_flow"),
    )
    return g.where(seconds_between("run_start", "run_end") >= min_hours * 3600).select(
        "Meter_ID", "run_start", "run_end", "n_rows", "min_flow"
    )


CONTINUOUS_FLOW_RUNS_SQL = with_loaded_sql("""
WITH r AS (SELECT *, sum(CASE WHEN Flow <= 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY Meter_ID ORDER BY Flow_Time, Account_ID, Location_Name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM loaded)
SELECT Meter_ID, min(Flow_Time) AS run_start, max(Flow_Time) AS run_end, count(*) AS n_rows, min(Flow) AS min_flow
FROM r WHERE Flow > 0 GROUP BY Meter_ID, run
HAVING date_diff('second', min(Flow_Time), max(Flow_Time)) >= 86400
""")


def encoder_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive readings of a meter whose cumulative register reading decreases."""
    df = loaded(spark, base).where(F.col("Encoder_Read").rlike(r"\A[0-9]+\z")).withColumn(
        "_read", F.col("Encoder_Read").try_cast("long")
    )
    order = ["Flow_Time", "Account_ID", "Location_Name"]
    p = with_neighbours(df, "Meter_ID", order, ["Flow_Time", "_read"], F.to_date("Flow_Time"), nxt=False)
    p = p.withColumnRenamed("prev_Flow_Time", "prev_time").withColumnRenamed("prev__read", "prev_read")
    return p.where(F.col("_read") < F.col("prev_read")).select(
        "Meter_ID", "prev_time", F.col("Flow_Time").alias("time"), "prev_read", F.col("_read").alias("read")
    )


ENCODER_CONSISTENCY_SQL = with_loaded_sql("""
WITH e AS (SELECT *, TRY_CAST(Encoder_Read AS BIGINT) AS rd FROM loaded WHERE regexp_matches(Encoder_Read, '^[0-9]+$')),
p AS (SELECT Meter_ID, Flow_Time, rd, lag(Flow_Time) OVER w AS prev_time, lag(rd) OVER w AS prev_read
      FROM e WINDOW w AS (PARTITION BY Meter_ID ORDER BY Flow_Time, Account_ID, Location_Name))
SELECT Meter_ID, prev_time, Flow_Time AS time, prev_read, rd AS read FROM p WHERE rd < prev_read
""")


def negative_flow_readings(spark: SparkSession, base: str) -> DataFrame:
    """Loaded readings with Flow below zero (reverse flow or register faults)."""
    return loaded(spark, base).where(F.col("Flow") < 0).select(
        "Account_ID", "Location_Name", "Flow_Time", "Meter_ID", "Flow", "Flow_Unit", "Encoder_Read"
    )


NEGATIVE_FLOW_READINGS_SQL = with_loaded_sql("""
SELECT Account_ID, Location_Name, Flow_Time, Meter_ID, Flow, Flow_Unit, Encoder_Read FROM loaded WHERE Flow < 0
""")


def leak_episodes(spark: SparkSession, base: str) -> DataFrame:
    """One row per reported leak (meter and start): when it was seen, peak rate, estimated gallons lost."""
    df = loaded(spark, base).where(F.col("Current_Leak_Start_Date").isNotNull())
    return df.groupBy("Meter_ID", "Current_Leak_Start_Date").agg(
        F.min("Flow_Time").alias("first_seen"),
        F.max("Flow_Time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("Current_Leak_Rate").alias("max_rate"),
        F.sum(F.col("Current_Leak_Rate") / 4).alias("est_gallons"),
    )


LEAK_EPISODES_SQL = with_loaded_sql("""
SELECT Meter_ID, Current_Leak_Start_Date, min(Flow_Time) AS first_seen, max(Flow_Time) AS last_seen,
       count(*) AS n_rows, max(Current_Leak_Rate) AS max_rate, sum(Current_Leak_Rate / 4) AS est_gallons
FROM loaded WHERE Current_Leak_Start_Date IS NOT NULL GROUP BY 1, 2
""")


def daily_meter_gallons(spark: SparkSession, base: str) -> DataFrame:
    return (
        loaded_gallons(spark, base)
        .withColumn("day", F.to_date("Flow_Time"))
        .groupBy("Meter_ID", "day")
        .agg(F.sum("gallons").alias("gallons"))
    )


def consumption_anomaly_zscore(
    spark: SparkSession, base: str, history_days: int = 28, min_history: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Meter-days whose gallons depart by |z| >= threshold from the meter's previous ``history_days`` days."""
    d = daily_meter_gallons(spark, base).withColumn("_dn", F.datediff("day", F.lit("1970-01-01")))
    w = Window.partitionBy("Meter_ID").orderBy("_dn").rangeBetween(-history_days, -1)
    s = d.select(
        "Meter_ID", "day", "gallons",
        F.avg("gallons").over(w).alias("mean"),
        F.stddev_pop("gallons").over(w).alias("std"),
        F.count("gallons").over(w).alias("n_history"),
    )
    s = s.where((F.col("n_history") >= min_history) & (F.col("std") != 0))
    s = s.withColumn("z", (F.col("gallons") - F.col("mean")) / F.col("std"))
    return s.where(F.abs("z") >= threshold).select("Meter_ID", "day", "gallons", "mean", "std", "n_history", "z")


CONSUMPTION_ANOMALY_ZSCORE_SQL = with_loaded_sql("""
WITH d AS (SELECT Meter_ID, CAST(Flow_Time AS DATE) AS day, sum(gallons) AS gallons FROM loaded_gallons GROUP BY 1, 2),
s AS (SELECT Meter_ID, day, gallons, avg(gallons) OVER w AS mean, stddev_pop(gallons) OVER w AS std, count(gallons) OVER w AS n_history
      FROM d WINDOW w AS (PARTITION BY Meter_ID ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT Meter_ID, day, gallons, mean, std, n_history, (gallons - mean) / std AS z
FROM s WHERE n_history >= 7 AND std <> 0 AND abs((gallons - mean) / std) >= 3
""")
