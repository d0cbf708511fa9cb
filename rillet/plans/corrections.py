"""What the readings table changes, loses or splits: billing corrections, shared and respelled locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import WHITESPACE
from rillet.operators.clean import clean_lines
from rillet.operators.dedup import RECENCY_COLUMNS, with_recency
from rillet.operators.units import with_gallons
from rillet.plans.common import loaded, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.schemas import KEY_COLUMNS
from rillet.sources.tables import read_exports, read_lines, read_table


def _clean_gallons(spark: SparkSession, base: str) -> DataFrame:
    """Every clean line with its recency and gallons, which are NULL for an unknown unit."""
    lines = with_recency(clean_lines(read_lines(spark, base)), read_exports(spark, base))
    return with_gallons(lines, read_table(spark, base, "unit_factors"))


def billing_adjustments(spark: SparkSession, base: str, bill_day: int = 4) -> DataFrame:
    """Each account's monthly gallons as billed and as the readings stand now.

    Bills are drawn at the start of day ``bill_day`` of the following month, from the
    exports requested before then.  Both states of a key come from one aggregation.
    """
    month = F.trunc(F.to_date("Flow_Time"), "month")
    billed_at = F.date_add(F.add_months(month, 1), bill_day - 1).cast("timestamp_ntz")
    order = F.struct(*RECENCY_COLUMNS)
    keys = _clean_gallons(spark, base).groupBy(*KEY_COLUMNS).agg(
        F.max_by("gallons", order).alias("now"),
        F.max_by("gallons", F.when(F.col("requested_at") < billed_at, order)).alias("billed"),
    )
    present = keys.where(F.col("now").isNotNull() | F.col("billed").isNotNull())
    now, billed = F.coalesce("now", F.lit(0.0)), F.coalesce("billed", F.lit(0.0))
    return present.groupBy("Account_ID", month.alias("month")).agg(
        F.sum(billed).alias("billed_gallons"),
        F.sum(now).alias("current_gallons"),
        F.sum(now - billed).alias("adjustment"),
        F.count_if(~F.col("now").eqNullSafe(F.col("billed"))).alias("n_changed"),
    )


_BY_RECENCY = "ORDER BY requested_at DESC NULLS LAST, export_id DESC, line_no DESC"
_CLEAN_GALLONS = """
g AS (SELECT c.*, c.Flow * u.gallons_per_unit AS gallons, CAST(date_trunc('month', Flow_Time) AS DATE) AS month
      FROM clean_lines c LEFT JOIN unit_factors u ON c.Flow_Unit = u.Flow_Unit)"""

BILLING_ADJUSTMENTS_SQL = with_loaded_sql(f"""
WITH {_CLEAN_GALLONS},
n AS (SELECT Account_ID, Location_Name, Flow_Time, month, gallons AS now FROM g
      QUALIFY row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time {_BY_RECENCY}) = 1),
b AS (SELECT Account_ID, Location_Name, Flow_Time, gallons AS billed FROM g
      WHERE requested_at < month + INTERVAL 1 MONTH + INTERVAL 3 DAY
      QUALIFY row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time {_BY_RECENCY}) = 1)
SELECT Account_ID, month, sum(coalesce(billed, 0)) AS billed_gallons, sum(coalesce(now, 0)) AS current_gallons,
       sum(coalesce(now, 0) - coalesce(billed, 0)) AS adjustment, count(*) FILTER (now IS DISTINCT FROM billed) AS n_changed
FROM n LEFT JOIN b USING (Account_ID, Location_Name, Flow_Time)
WHERE now IS NOT NULL OR billed IS NOT NULL GROUP BY 1, 2
""")


def shared_location_loss(spark: SparkSession, base: str) -> DataFrame:
    """Gallons kept and lost per location where several meters deliver readings under one key.

    Copies and corrections collapse to one line per key and meter first, so a key's
    window holds one row for each of its meters.
    """
    order = F.struct(*RECENCY_COLUMNS)
    meters = _clean_gallons(spark, base).groupBy(*KEY_COLUMNS, "Meter_ID").agg(
        F.max(order).alias("_order"), F.max_by("gallons", order).alias("gallons")
    )
    key = Window.partitionBy(*KEY_COLUMNS)
    ranked = meters.withColumn("_rank", F.row_number().over(key.orderBy(F.desc("_order"), "Meter_ID"))).withColumn(
        "_meters", F.count(F.lit(1)).over(key)
    )
    kept, gallons = F.col("_rank") == 1, F.coalesce("gallons", F.lit(0.0))
    return ranked.where(F.col("_meters") > 1).groupBy("Account_ID", "Location_Name").agg(
        F.count_if(kept).alias("n_keys"),
        F.count_distinct("Meter_ID").alias("n_meters"),
        F.sum(F.when(kept, gallons).otherwise(0.0)).alias("kept_gallons"),
        F.sum(F.when(~kept, gallons).otherwise(0.0)).alias("lost_gallons"),
    )


SHARED_LOCATION_LOSS_SQL = with_loaded_sql(f"""
WITH {_CLEAN_GALLONS},
m AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time, Meter_ID {_BY_RECENCY}) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY Account_ID, Location_Name, Flow_Time {_BY_RECENCY}) AS rank,
        count(*) OVER (PARTITION BY Account_ID, Location_Name, Flow_Time) AS meters FROM m)
SELECT Account_ID, Location_Name, count(*) FILTER (rank = 1) AS n_keys, count(DISTINCT Meter_ID) AS n_meters,
  sum(CASE WHEN rank = 1 THEN coalesce(gallons, 0) ELSE 0 END) AS kept_gallons,
  sum(CASE WHEN rank > 1 THEN coalesce(gallons, 0) ELSE 0 END) AS lost_gallons
FROM r WHERE meters > 1 GROUP BY 1, 2
""")


def split_locations(spark: SparkSession, base: str) -> DataFrame:
    """Sites that several spellings of a location name share, differing in case and white space only.

    Names are compared first; only the readings of split sites are then counted.
    """
    readings = loaded(spark, base).select("Account_ID", "Location_Name", "Meter_ID", "Flow_Time")
    site = F.lower(F.trim(F.regexp_replace("Location_Name", f"[{WHITESPACE}]+", " ")))
    names = readings.select("Account_ID", "Location_Name").distinct().withColumn("site", site)
    split = names.groupBy("Account_ID", "site").agg(F.sort_array(F.collect_list("Location_Name")).alias("spellings"))
    split = split.where(F.size("spellings") > 1)
    by_name = bounded(split.select("*", F.explode("spellings").alias("Location_Name")))
    return readings.join(by_name, ["Account_ID", "Location_Name"]).groupBy("Account_ID", "site", "spellings").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("Meter_ID", "Flow_Time")).alias("double_rows"),
    )


SPLIT_LOCATIONS_SQL = with_loaded_sql(f"""
WITH s AS (SELECT *, lower(trim(regexp_replace(Location_Name, '[{WHITESPACE}]+', ' ', 'g'))) AS site FROM loaded)
SELECT Account_ID, site, list_sort(list(DISTINCT Location_Name)) AS spellings, count(*) AS n_rows,
  count(*) - count(DISTINCT (Meter_ID, Flow_Time)) AS double_rows
FROM s GROUP BY 1, 2 HAVING count(DISTINCT Location_Name) > 1
""")
