"""Approximate dashboard statistics over all history: distinct meters, flow quantiles, heavy hitters.

Each is a single aggregation with bounded per-group state: a HyperLogLog++
sketch for distinct counts, a quantile summary for percentiles and a frequent-items sketch, all merged
across partitions, so the cost does not grow with the number of distinct
meters or values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.common import loaded, loaded_gallons, with_loaded_sql

# Relative standard deviation of the distinct-count sketch (about 1% error).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Locations that the frequent-items sketch tracks at once.
TRACKED_LOCATIONS = 10_000


def approx_active_meters_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct meters reporting per day, with the exact number of readings."""
    df = loaded(spark, base).withColumn("day", F.to_date("Flow_Time"))
    return df.groupBy("day").agg(
        F.approx_count_distinct("Meter_ID", rsd=DISTINCT_RSD).cast("double").alias("est_meters"),
        F.count(F.lit(1)).alias("n_rows"),
    )


APPROX_ACTIVE_METERS_DAILY_EXACT_SQL = with_loaded_sql("""
SELECT CAST(Flow_Time AS DATE) AS day, CAST(count(DISTINCT Meter_ID) AS DOUBLE) AS est_meters, count(*) AS n_rows
FROM loaded GROUP BY 1
""")


def approx_flow_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of quarter-hour gallons per day."""
    df = loaded_gallons(spark, base).withColumn("day", F.to_date("Flow_Time"))
    g = df.groupBy("day").agg(
        F.percentile_approx("gallons", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "n_rows")


def heavy_hitter_locations(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all loaded readings, with their estimated row counts.

    One pass keeps a frequent-items sketch of at most ``TRACKED_LOCATIONS`` locations and the
    number of rows.  An estimate is never below the true count, and above it by
    less than a thousandth of all rows.
    """
    names = F.struct("Account_ID", "Location_Name")
    most = F.expr(f"approx_top_k(name, {int(2 / share)}, {TRACKED_LOCATIONS})")
    found = loaded(spark, base).select(F.to_json(names).alias("name")).agg(most.alias("top"), F.count(F.lit(1)).alias("n"))
    rows = found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("n"))
    location = F.from_json("t.item", "Account_ID string, Location_Name string")
    return rows.select(location.alias("l"), F.col("t.count").alias("est_rows")).select("l.*", "est_rows")


HEAVY_HITTER_LOCATIONS_SQL = with_loaded_sql("""
WITH c AS (SELECT Account_ID, Location_Name, count(*) AS est_rows FROM loaded GROUP BY 1, 2)
SELECT * FROM c WHERE est_rows >= 0.01 * (SELECT sum(est_rows) FROM c)
""")
