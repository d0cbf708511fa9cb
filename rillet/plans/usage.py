"""Usage per meter and location: estimates for missing readings, register checks, limit alarms, custom reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import parse_decimal
from rillet.functions.time import floor_minutes, local_time
from rillet.operators.historian import tag_metadata, tag_name
from rillet.plans.common import loaded, loaded_gallons, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.schemas import READING_COLUMNS
from rillet.session import checkpoint_root
from rillet.sources.tables import read_table

EPOCH = dt.date(1970, 1, 1)


def estimated_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    """Measured and estimated gallons per meter and day, from the meter's first to its last quarter hour.

    A missing quarter hour counts as the meter's mean in that hour of day, or its mean of
    all hours where that hour was never measured.  Missing quarter hours are counted
    per hour and never listed one by one.
    """
    checkpoint_root(spark)
    quarter = F.date_diff(F.to_date("Flow_Time"), F.lit(EPOCH)) * 96 + F.hour("Flow_Time") * 4 + F.floor(F.minute("Flow_Time") / 15)
    measured = loaded_gallons(spark, base).where("gallons is not null").groupBy("Meter_ID", quarter.alias("q")).agg(F.sum("gallons").alias("g"))
    hours = measured.groupBy("Meter_ID", F.floor(F.col("q") / 4).alias("h")).agg(
        F.sum("g").alias("gallons"), F.count(F.lit(1)).alias("n"), F.min("q").alias("first"), F.max("q").alias("last")
    ).checkpoint()
    mean = F.sum("gallons") / F.sum("n")
    habits = hours.groupBy("Meter_ID", F.pmod("h", F.lit(24)).alias("hour")).agg(mean.alias("hour_mean"))
    meters = hours.groupBy("Meter_ID").agg(F.min("first").alias("first"), F.max("last").alias("last"), mean.alias("mean"))
    every = meters.select("*", F.explode(F.sequence(F.floor(F.col("first") / 4), F.floor(F.col("last") / 4))).alias("h"))
    due = F.least("last", F.col("h") * 4 + 3) - F.greatest("first", F.col("h") * 4) + 1
    filled = (
        every.select("Meter_ID", "h", "mean", due.alias("due"), F.pmod("h", F.lit(24)).alias("hour"))
        .join(hours.select("Meter_ID", "h", "gallons", "n"), ["Meter_ID", "h"], "left")
        .join(habits, ["Meter_ID", "hour"], "left")
        .withColumn("missing", F.col("due") - F.coalesce("n", F.lit(0)))
    )
    day = F.date_add(F.lit(EPOCH), F.floor(F.col("h") / 24).cast("int"))
    return filled.groupBy("Meter_ID", day.alias("day")).agg(
        F.coalesce(F.sum("gallons"), F.lit(0.0)).alias("measured_gallons"),
        F.sum(F.col("missing") * F.coalesce("hour_mean", "mean")).alias("estimated_gallons"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_measured"),
        F.sum("missing").alias("n_estimated"),
    )


ESTIMATED_DAILY_USAGE_SQL = with_loaded_sql("""
WITH q AS (SELECT Meter_ID, time_bucket(INTERVAL 15 MINUTE, Flow_Time) AS t, sum(gallons) AS g
           FROM loaded_gallons WHERE gallons IS NOT NULL GROUP BY 1, 2),
m AS (SELECT Meter_ID, min(t) AS a, max(t) AS b, avg(g) AS mean FROM q GROUP BY 1),
h AS (SELECT Meter_ID, hour(t) AS hr, avg(g) AS mean FROM q GROUP BY 1, 2),
s AS (SELECT Meter_ID, mean, unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS t FROM m)
SELECT s.Meter_ID, CAST(s.t AS DATE) AS day, coalesce(sum(q.g), 0) AS measured_gallons,
  coalesce(sum(CASE WHEN q.g IS NULL THEN coalesce(h.mean, s.mean) END), 0) AS estimated_gallons,
  count(q.g) AS n_measured, count(*) - count(q.g) AS n_estimated
FROM s LEFT JOIN q ON s.Meter_ID = q.Meter_ID AND s.t = q.t LEFT JOIN h ON h.Meter_ID = s.Meter_ID AND h.hr = hour(s.t)
GROUP BY 1, 2
""")


def register_flow_check(spark: SparkSession, base: str, tolerance: float = 0.1, least: float = 0.0001) -> DataFrame:
    """Daily flow of each meter against the advance of its cumulative register over the same quarter hours.

    A reading is checked when the meter also has one exactly 15 minutes earlier, both
    register readings are whole numbers and the unit is known.  A day's sums disagree when
    they differ by more than ``least`` plus ``tolerance`` of the larger one.
    """
    values = F.struct("Encoder_Read", "Register_Resolution", "Flow", "Flow_Unit")
    rows = loaded(spark, base).groupBy("Meter_ID", "Flow_Time").agg(
        F.max_by(values, F.struct("Account_ID", "Location_Name")).alias("r")
    )
    whole = F.when(F.col("r.Encoder_Read").rlike(r"\A[0-9]+\z"), F.col("r.Encoder_Read").try_cast("decimal(38,0)"))
    rows = rows.select("Meter_ID", "Flow_Time", "r.*", whole.alias("read"))
    earlier = rows.select("Meter_ID", (F.col("Flow_Time") + F.expr("INTERVAL 15 MINUTES")).alias("Flow_Time"), F.col("read").alias("before"))
    factors = bounded(read_table(spark, base, "unit_factors").select("Flow_Unit", "gallons_per_unit"))
    advance = (F.col("read") - F.col("before")).cast("double") * parse_decimal("Register_Resolution") * F.col("gallons_per_unit")
    pairs = rows.join(earlier, ["Meter_ID", "Flow_Time"], "left").join(factors, "Flow_Unit", "left").withColumn("advance", advance)
    checked = F.col("advance").isNotNull()
    days = pairs.groupBy("Meter_ID", F.to_date("Flow_Time").alias("day")).agg(
        F.count_if(checked).alias("n_checked"),
        F.sum("advance").alias("register_gallons"),
        F.sum(F.when(checked, F.col("Flow") * F.col("gallons_per_unit"))).alias("flow_gallons"),
    )
    register, flow = F.col("register_gallons"), F.col("flow_gallons")
    apart = F.abs(register - flow) > least + tolerance * F.greatest(F.abs(register), F.abs(flow))
    status = F.when(F.col("n_checked") == 0, "unchecked").when(apart, "disagree").otherwise("agree")
    return days.withColumn("status", status)


REGISTER_FLOW_CHECK_SQL = with_loaded_sql("""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(Encoder_Read, '[0-9]+') THEN TRY_CAST(Encoder_Read AS HUGEINT) END AS rd
  FROM loaded QUALIFY row_number() OVER (PARTITION BY Meter_ID, Flow_Time ORDER BY Account_ID DESC, Location_Name DESC) = 1),
p AS (SELECT r.Meter_ID, CAST(r.Flow_Time AS DATE) AS day, r.Flow * u.gallons_per_unit AS flow,
        CAST(r.rd - b.rd AS DOUBLE) * TRY_CAST(r.Register_Resolution AS DOUBLE) * u.gallons_per_unit AS adv
  FROM r LEFT JOIN r b ON b.Meter_ID = r.Meter_ID AND b.Flow_Time + INTERVAL 15 MINUTE = r.Flow_Time
  LEFT JOIN unit_factors u ON u.Flow_Unit = r.Flow_Unit),
d AS (SELECT Meter_ID, day, count(adv) AS n_checked, sum(adv) AS register_gallons,
        sum(CASE WHEN adv IS NOT NULL THEN flow END) AS flow_gallons FROM p GROUP BY 1, 2)
SELECT *, CASE WHEN n_checked = 0 THEN 'unchecked'
  WHEN abs(register_gallons - flow_gallons) > 0.0001 + 0.1 * greatest(abs(register_gallons), abs(flow_gallons)) THEN 'disagree'
  ELSE 'agree' END AS status FROM d
""")


def tag_limit_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of readings below or above the limits declared for the location's historian tag.

    A location has one reading per quarter hour, so its history fits one window.  Only
    locations with a usable limit are looked at.
    """
    limits = tag_metadata(read_table(spark, base, "asset_tags")).select(
        "ITEMFQN", parse_decimal("Min").alias("low"), parse_decimal("Max").alias("high")
    ).where("low is not null or high is not null")
    readings = loaded(spark, base).select("Account_ID", "Location_Name", "Flow_Time", "Flow", tag_name().alias("ITEMFQN"))
    side = F.when(F.col("Flow") < F.col("low"), "low").when(F.col("Flow") > F.col("high"), "high").otherwise("none")
    location = Window.partitionBy("Account_ID", "Location_Name").orderBy("Flow_Time")
    sided = readings.join(bounded(limits), "ITEMFQN").withColumn("side", side)
    turned = sided.withColumn("_turn", (~F.col("side").eqNullSafe(F.lag("side").over(location))).cast("int"))
    runs = turned.withColumn("_run", F.sum("_turn").over(location.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where("side != 'none'").groupBy("Account_ID", "Location_Name", "_run", "side").agg(
        F.min("Flow_Time").alias("alarm_start"), F.max("Flow_Time").alias("alarm_end"), F.count(F.lit(1)).alias("n_rows"),
        F.min("Flow").alias("_lowest"), F.max("Flow").alias("_highest"),
    ).select(
        "Account_ID", "Location_Name", "alarm_start", "alarm_end", "side", "n_rows",
        F.when(F.col("side") == "low", F.col("_lowest")).otherwise(F.col("_highest")).alias("extreme"),
    )


TAG_LIMIT_ALARMS_SQL = with_loaded_sql("""
WITH t AS (SELECT ITEMFQN,
    CASE WHEN regexp_full_match(Min, '-?[0-9]+([.][0-9]+)?') THEN CAST(Min AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(Max, '-?[0-9]+([.][0-9]+)?') THEN CAST(Max AS DOUBLE) END AS hi
  FROM asset_tags QUALIFY row_number() OVER (PARTITION BY ITEMFQN
    ORDER BY Lineage NULLS LAST, Notes NULLS LAST, Description_1 NULLS LAST, GEO_Code NULLS LAST) = 1),
s AS (SELECT Account_ID, Location_Name, Flow_Time, Flow, CASE WHEN Flow < lo THEN 'low' WHEN Flow > hi THEN 'high' ELSE 'none' END AS side
  FROM loaded JOIN t ON ITEMFQN = Account_ID || '.' || Location_Name),
r AS (SELECT *, row_number() OVER (PARTITION BY Account_ID, Location_Name ORDER BY Flow_Time)
    - row_number() OVER (PARTITION BY Account_ID, Location_Name, side ORDER BY Flow_Time) AS run FROM s)
SELECT Account_ID, Location_Name, min(Flow_Time) AS alarm_start, max(Flow_Time) AS alarm_end, side, count(*) AS n_rows,
  CASE WHEN side = 'low' THEN min(Flow) ELSE max(Flow) END AS extreme
FROM r WHERE side <> 'none' GROUP BY Account_ID, Location_Name, side, run
""")


# Start of the interval that a reading belongs to, by the name of the resolution.
RESOLUTIONS = {
    "quarter_hourly": lambda t: floor_minutes(t, 15),
    "hourly": lambda t: floor_minutes(t, 60),
    "daily": lambda t: F.to_date(t).cast("timestamp_ntz"),
    "monthly": lambda t: F.trunc(F.to_date(t), "month").cast("timestamp_ntz"),
}


def range_report(
    readings: DataFrame, factors: DataFrame, catalog: DataFrame, columns: list[str],
    start: dt.date, end: dt.date, resolution: str = "quarter_hourly", unit: str = "Gallons",
) -> DataFrame:
    """One row per meter and interval from ``start`` to before ``end``, with the columns asked for.

    Flow is the interval's sum in ``unit``; readings in unknown units are left out.  Other
    reading columns come from the interval's latest reading, the rest from the meter
    catalog.  An unknown column, resolution or unit raises ValueError.
    """
    from_catalog = [c for c in columns if c not in READING_COLUMNS]
    unknown = [c for c in from_catalog if c not in catalog.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if resolution not in RESOLUTIONS:
        raise ValueError(f"unknown resolution: {resolution}; known are {sorted(RESOLUTIONS)}")
    target = factors.where(F.col("Flow_Unit") == unit).first()
    if target is None:
        raise ValueError(f"unknown unit: {unit}")
    within = readings.where((F.col("Flow_Time") >= local_time(start)) & (F.col("Flow_Time") < local_time(end)))
    known = within.join(bounded(factors.select("Flow_Unit", "gallons_per_unit")), "Flow_Unit")
    flow = F.col("Flow") * F.col("gallons_per_unit") / target["gallons_per_unit"]
    latest = [c for c in columns if c in READING_COLUMNS and c not in ("Meter_ID", "Flow", "Flow_Unit", "Flow_Time")]
    intervals = known.groupBy("Meter_ID", RESOLUTIONS[resolution]("Flow_Time").alias("_start")).agg(
        F.sum(flow).alias("Flow"),
        F.max_by(F.struct(F.lit(0).alias("_"), *latest), F.struct("Flow_Time", "Account_ID", "Location_Name")).alias("_last"),
    )
    rows = intervals.select("Meter_ID", F.col("_start").alias("Flow_Time"), "Flow", F.lit(unit).alias("Flow_Unit"), *[f"_last.{c}" for c in latest])
    if from_catalog:
        rows = rows.join(bounded(catalog.select("Meter_ID", *from_catalog)), "Meter_ID", "left")
    return rows.select(*columns)


CUSTOM_COLUMNS = ["Account_ID", "Meter_ID", "Location_Name", "Flow", "Flow_Unit", "Flow_Time", "Meter_Size", "Location_Building_Type"]


def custom_range_export(
    spark: SparkSession, base: str, columns=CUSTOM_COLUMNS, start: dt.date = dt.date(2024, 2, 1), end: dt.date = dt.date(2024, 3, 1),
    resolution: str = "hourly", unit: str = "CCF",
) -> DataFrame:
    """A range report over the loaded readings; by default hourly, in CCF, for February 2024."""
    factors, catalog = read_table(spark, base, "unit_factors"), read_table(spark, base, "meter_catalog")
    return range_report(loaded(spark, base), factors, catalog, list(columns), start, end, resolution, unit)


CUSTOM_RANGE_EXPORT_SQL = with_loaded_sql("""
WITH r AS (SELECT l.*, gallons / (SELECT gallons_per_unit FROM unit_factors WHERE Flow_Unit = 'CCF') AS ccf, date_trunc('hour', Flow_Time) AS h
  FROM loaded_gallons l WHERE gallons IS NOT NULL AND Flow_Time >= '2024-02-01' AND Flow_Time < '2024-03-01'),
g AS (SELECT Meter_ID, h, sum(ccf) AS Flow, arg_max((Account_ID, Location_Name), (Flow_Time, Account_ID, Location_Name)) AS w FROM r GROUP BY 1, 2)
SELECT w[1] AS Account_ID, g.Meter_ID, w[2] AS Location_Name, Flow, 'CCF' AS Flow_Unit, h AS Flow_Time, Meter_Size, Location_Building_Type
FROM g LEFT JOIN meter_catalog c ON c.Meter_ID = g.Meter_ID
""")
