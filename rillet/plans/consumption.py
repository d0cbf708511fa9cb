"""Consumption views of the loaded readings: per meter, account, location and building type.

All of them start from the loaded readings (one row per key, latest delivery
wins) converted to gallons with the unit factor table.  Aggregations group on
low-cardinality keys with map-side partial aggregation, so a campus account
holding a large share of all rows costs no more than any other account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import is_blank
from rillet.functions.time import week_monday
from rillet.plans.common import _blank, loaded_gallons, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.sources.tables import read_table


def daily_consumption_per_meter(spark: SparkSession, base: str) -> DataFrame:
    """Gallons, reading count and largest quarter-hour gallons per meter and day."""
    df = loaded_gallons(spark, base).withColumn("day", F.to_date("Flow_Time"))
    return df.groupBy("Meter_ID", "day").agg(
        F.sum("gallons").alias("gallons"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("gallons").alias("max_quarter_gallons"),
    )


DAILY_CONSUMPTION_PER_METER_SQL = with_loaded_sql("""
SELECT Meter_ID, CAST(Flow_Time AS DATE) AS day, sum(gallons) AS gallons,
       count(*) AS n_readings, max(gallons) AS max_quarter_gallons
FROM loaded_gallons GROUP BY 1, 2
""")


def monthly_consumption_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Monthly gallons, distinct meters and readings per account (the billing view)."""
    df = loaded_gallons(spark, base).withColumn("month", F.trunc(F.to_date("Flow_Time"), "month"))
    return df.groupBy("Account_ID", "month").agg(
        F.sum("gallons").alias("gallons"),
        F.count_distinct("Meter_ID").alias("n_meters"),
        F.count(F.lit(1)).alias("n_readings"),
    )


MONTHLY_CONSUMPTION_PER_ACCOUNT_SQL = with_loaded_sql("""
SELECT Account_ID, CAST(date_trunc('month', Flow_Time) AS DATE) AS month, sum(gallons) AS gallons,
       count(DISTINCT Meter_ID) AS n_meters, count(*) AS n_readings
FROM loaded_gallons GROUP BY 1, 2
""")


def location_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily gallons per location, per account and overall, as one rollup table.

    The rollup repeats its input once per level, so it gets a location's day as one row.
    """
    daily = loaded_gallons(spark, base).groupBy(F.to_date("Flow_Time").alias("day"), "Account_ID", "Location_Name").agg(
        F.sum("gallons").alias("gallons"), F.count(F.lit(1)).alias("n")
    )
    r = daily.rollup("day", "Account_ID", "Location_Name").agg(
        F.sum("gallons").alias("gallons"),
        F.sum("n").alias("n_readings"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("location"))
        .when(F.col("_g") == 1, F.lit("account"))
        .when(F.col("_g") == 3, F.lit("all"))
    )
    return r.where(F.col("_g") < 7).select(
        level.alias("level"), "day", "Account_ID", "Location_Name", "gallons", "n_readings"
    )


LOCATION_DAILY_ROLLUP_SQL = with_loaded_sql("""
SELECT CASE grouping(day, Account_ID, Location_Name) WHEN 0 THEN 'location' WHEN 1 THEN 'account' ELSE 'all' END AS level,
       day, Account_ID, Location_Name, sum(gallons) AS gallons, count(*) AS n_readings
FROM (SELECT *, CAST(Flow_Time AS DATE) AS day FROM loaded_gallons)
GROUP BY ROLLUP (day, Account_ID, Location_Name)
HAVING grouping(day) = 0
""")


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Gallons per account and hour of day, totalled and averaged over days with data."""
    df = loaded_gallons(spark, base).withColumn("hour", F.hour("Flow_Time")).withColumn("d", F.to_date("Flow_Time"))
    g = df.groupBy("Account_ID", "hour").agg(
        F.sum("gallons").alias("total_gallons"),
        F.count_distinct("d").alias("n_days"),
    )
    return g.withColumn("avg_gallons", F.col("total_gallons") / F.col("n_days"))


HOURLY_PROFILE_SQL = with_loaded_sql("""
SELECT Account_ID, CAST(hour(Flow_Time) AS INTEGER) AS hour, sum(gallons) AS total_gallons,
       count(DISTINCT CAST(Flow_Time AS DATE)) AS n_days,
       sum(gallons) / count(DISTINCT CAST(Flow_Time AS DATE)) AS avg_gallons
FROM loaded_gallons GROUP BY 1, 2
""")


def top_locations_monthly(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` locations using the most gallons in each month, ranked 1..k.

    Locations are first aggregated per month (one row per location), so the
    ranking window sorts one small row per location and month.
    """
    df = loaded_gallons(spark, base).withColumn("month", F.trunc(F.to_date("Flow_Time"), "month"))
    g = df.groupBy("month", "Account_ID", "Location_Name").agg(F.sum("gallons").alias("gallons"))
    w = Window.partitionBy("month").orderBy(F.col("gallons").desc_nulls_last(), "Account_ID", "Location_Name")
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "Account_ID", "Location_Name", "gallons")
    )


TOP_LOCATIONS_MONTHLY_SQL = with_loaded_sql("""
SELECT month, CAST(rank AS INTEGER) AS rank, Account_ID, Location_Name, gallons FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY gallons DESC NULLS LAST, Account_ID, Location_Name) AS rank
  FROM (SELECT CAST(date_trunc('month', Flow_Time) AS DATE) AS month, Account_ID, Location_Name, sum(gallons) AS gallons
        FROM loaded_gallons GROUP BY 1, 2, 3))
WHERE rank <= 10
""")


def peak_demand_daily(spark: SparkSession, base: str) -> DataFrame:
    """Largest quarter-hour gallons per meter and day, its earliest time and the rate per hour."""
    df = loaded_gallons(spark, base).withColumn("day", F.to_date("Flow_Time"))
    # Largest gallons first (NULL last), then the earliest time.
    order = F.struct(F.col("gallons").isNull(), -F.col("gallons"), F.col("Flow_Time"))
    g = df.groupBy("Meter_ID", "day").agg(F.min_by(F.struct("gallons", "Flow_Time"), order).alias("_p"))
    return g.select(
        "Meter_ID",
        "day",
        F.col("_p.gallons").alias("peak_gallons"),
        F.col("_p.Flow_Time").alias("peak_time"),
        (F.col("_p.gallons") * 4).alias("peak_gph"),
    )


PEAK_DEMAND_DAILY_SQL = with_loaded_sql("""
SELECT Meter_ID, day, gallons AS peak_gallons, Flow_Time AS peak_time, gallons * 4 AS peak_gph FROM (
  SELECT *, CAST(Flow_Time AS DATE) AS day, row_number() OVER (
    PARTITION BY Meter_ID, CAST(Flow_Time AS DATE) ORDER BY gallons DESC NULLS LAST, Flow_Time) AS rn
  FROM loaded_gallons) WHERE rn = 1
""")


def night_flow_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Smallest night (02:00-03:45) gallons per meter and day; continuous when all 8 are above zero."""
    df = loaded_gallons(spark, base)
    minutes = F.hour("Flow_Time") * 60 + F.minute("Flow_Time")
    night = df.where((minutes >= 120) & (minutes <= 225)).withColumn("day", F.to_date("Flow_Time"))
    g = night.groupBy("Meter_ID", "day").agg(
        F.min("gallons").alias("min_night_gallons"),
        F.count(F.lit(1)).alias("n_night"),
    )
    return g.withColumn(
        "continuous", F.coalesce((F.col("n_night") == 8) & (F.col("min_night_gallons") > 0), F.lit(False))
    )


NIGHT_FLOW_BASELINE_SQL = with_loaded_sql("""
SELECT Meter_ID, CAST(Flow_Time AS DATE) AS day, min(gallons) AS min_night_gallons, count(*) AS n_night,
       coalesce(count(*) = 8 AND min(gallons) > 0, false) AS continuous
FROM loaded_gallons
WHERE hour(Flow_Time) * 60 + minute(Flow_Time) BETWEEN 120 AND 225
GROUP BY 1, 2
""")


def week_over_week_change(spark: SparkSession, base: str) -> DataFrame:
    """Weekly gallons per account (weeks start Monday) with the previous week's and the change."""
    df = loaded_gallons(spark, base).withColumn("week", week_monday("Flow_Time"))
    g = df.groupBy("Account_ID", "week").agg(F.sum("gallons").alias("gallons"))
    prev = g.select(
        "Account_ID", F.date_add("week", 7).alias("week"), F.col("gallons").alias("prev_gallons")
    )
    j = g.join(prev, ["Account_ID", "week"], "left")
    pct = F.when(F.col("prev_gallons").isNotNull() & (F.col("prev_gallons") != 0),
                 (F.col("gallons") - F.col("prev_gallons")) / F.col("prev_gallons"))
    return j.select("Account_ID", "week", "gallons", "prev_gallons", pct.alias("pct_change"))


WEEK_OVER_WEEK_CHANGE_SQL = with_loaded_sql("""
WITH w AS (SELECT Account_ID, CAST(date_trunc('week', Flow_Time) AS DATE) AS week, sum(gallons) AS gallons
           FROM loaded_gallons GROUP BY 1, 2)
SELECT a.Account_ID, a.week, a.gallons, p.gallons AS prev_gallons,
       CASE WHEN p.gallons IS NOT NULL AND p.gallons <> 0 THEN (a.gallons - p.gallons) / p.gallons END AS pct_change
FROM w a LEFT JOIN w p ON a.Account_ID = p.Account_ID AND p.week = a.week - INTERVAL 7 DAY
""")


def register_split_totals(spark: SparkSession, base: str) -> DataFrame:
    """Gallons per meter split by register '1', '2' and anything else."""
    df = loaded_gallons(spark, base)
    reg = F.col("Register_Number")
    g = df.groupBy("Meter_ID").agg(
        F.coalesce(F.sum(F.when(reg == "1", F.col("gallons"))), F.lit(0.0)).alias("reg1_gallons"),
        F.coalesce(F.sum(F.when(reg == "2", F.col("gallons"))), F.lit(0.0)).alias("reg2_gallons"),
        F.coalesce(F.sum(F.when(~F.coalesce(reg.isin("1", "2"), F.lit(False)), F.col("gallons"))), F.lit(0.0)).alias("other_gallons"),
    )
    return g.withColumn("total", F.col("reg1_gallons") + F.col("reg2_gallons") + F.col("other_gallons"))


REGISTER_SPLIT_TOTALS_SQL = with_loaded_sql("""
SELECT Meter_ID, r1 AS reg1_gallons, r2 AS reg2_gallons, o AS other_gallons, r1 + r2 + o AS total FROM (
  SELECT Meter_ID,
    coalesce(sum(CASE WHEN Register_Number = '1' THEN gallons END), 0.0) AS r1,
    coalesce(sum(CASE WHEN Register_Number = '2' THEN gallons END), 0.0) AS r2,
    coalesce(sum(CASE WHEN Register_Number IS NULL OR Register_Number NOT IN ('1', '2') THEN gallons END), 0.0) AS o
  FROM loaded_gallons GROUP BY 1)
""")


def building_type_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Monthly gallons and distinct meters per catalog building type."""
    df = loaded_gallons(spark, base).withColumn("month", F.trunc(F.to_date("Flow_Time"), "month"))
    cat = read_table(spark, base, "meter_catalog").select(
        F.col("Meter_ID").alias("_mid"), F.col("Location_Building_Type").alias("_bt"), F.lit(True).alias("_in")
    )
    j = df.join(bounded(cat), F.col("Meter_ID") == F.col("_mid"), "left")
    bt = F.when(F.col("_in").isNull(), F.lit("uncatalogued")).when(is_blank("_bt"), F.lit("unknown")).otherwise(F.col("_bt"))
    return j.withColumn("building_type", bt).groupBy("building_type", "month").agg(
        F.sum("gallons").alias("gallons"), F.count_distinct("Meter_ID").alias("n_meters")
    )


def flow_to_gallons_job(spark: SparkSession, base: str) -> DataFrame:
    """Every loaded reading's flow in gallons, failing on a unit without a factor."""
    from rillet.operators.units import flow_to_gallons
    from rillet.plans.common import loaded

    out = flow_to_gallons(loaded(spark, base), read_table(spark, base, "unit_factors"))
    return out.select("Account_ID", "Location_Name", "Flow_Time", "Flow", "Flow_Unit", "original_unit")


FLOW_TO_GALLONS_SQL = with_loaded_sql("""
SELECT l.Account_ID, l.Location_Name, l.Flow_Time, l.Flow * u.gallons_per_unit AS Flow,
       'Gallons' AS Flow_Unit, l.Flow_Unit AS original_unit
FROM loaded l JOIN unit_factors u ON l.Flow_Unit = u.Flow_Unit
""")


def resample_quarter_hour(spark: SparkSession, base: str) -> DataFrame:
    """Flow per meter per quarter-hour bucket, with diagnostics from the bucket's latest reading.

    Flow is summed in the rows' own units; empty buckets are not filled.
    """
    from rillet.functions.time import floor_minutes
    from rillet.plans.common import loaded

    df = loaded(spark, base).withColumn("bucket_start", floor_minutes("Flow_Time", 15))
    latest = F.struct("Flow_Time", "Account_ID", "Location_Name")
    g = df.groupBy("Meter_ID", "bucket_start").agg(
        F.sum("Flow").alias("Flow"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max_by(F.struct("Encoder_Read", "Endpoint_Status", "Battery_Level", "Signal_Strength"), latest).alias("_l"),
    )
    return g.select("Meter_ID", "bucket_start", "Flow", "n_readings", "_l.*")


RESAMPLE_QUARTER_HOUR_SQL = with_loaded_sql("""
SELECT Meter_ID, time_bucket(INTERVAL 15 MINUTE, Flow_Time) AS bucket_start, sum(Flow) AS Flow, count(*) AS n_readings,
  arg_max(Encoder_Read, (Flow_Time, Account_ID, Location_Name)) AS Encoder_Read,
  arg_max(Endpoint_Status, (Flow_Time, Account_ID, Location_Name)) AS Endpoint_Status,
  arg_max(Battery_Level, (Flow_Time, Account_ID, Location_Name)) AS Battery_Level,
  arg_max(Signal_Strength, (Flow_Time, Account_ID, Location_Name)) AS Signal_Strength
FROM loaded GROUP BY 1, 2
""")

BUILDING_TYPE_CONSUMPTION_SQL = with_loaded_sql(f"""
SELECT CASE WHEN c.Meter_ID IS NULL THEN 'uncatalogued' WHEN {_blank('c.Location_Building_Type')} THEN 'unknown'
            ELSE c.Location_Building_Type END AS building_type,
       CAST(date_trunc('month', l.Flow_Time) AS DATE) AS month, sum(l.gallons) AS gallons, count(DISTINCT l.Meter_ID) AS n_meters
FROM loaded_gallons l LEFT JOIN meter_catalog c ON l.Meter_ID = c.Meter_ID
GROUP BY 1, 2
""")
