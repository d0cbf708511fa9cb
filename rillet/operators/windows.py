"""Load windows: the date ranges a backfill requests one export for.

Weekly backfills cover ``n`` days with ``ceil(n / 7)`` whole weeks; the last
week is not clipped.  Monthly backfills step one month at a time while the
window start is before ``start + n`` months; each step adds a month to the
previous start, so a start on the 31st drifts (01-31, 02-29, 03-29).  The
inclusive variant also emits the window that starts on the end date.

Windows are small DataFrames derived from the parameters; tagging readings with
their window is an equi-join on the reading's date against the windows
expanded to one row per day, which the planner broadcasts after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.joins import bounded


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def weekly_windows(spark: SparkSession, start, n_days: int) -> DataFrame:
    """``window_start``, ``window_end`` of the weeks covering ``n_days`` days from ``start``."""
    if n_days < 0:
        raise ValueError("n_days must be >= 0")
    k = -(-n_days // 7)
    s = F.lit(_date(start))
    return spark.range(k).select(
        F.date_add(s, (F.col("id") * 7).cast("int")).alias("window_start"),
        F.date_add(s, ((F.col("id") + 1) * 7).cast("int")).alias("window_end"),
    )


def _monthly(spark: SparkSession, start, n_months: int, inclusive: bool) -> DataFrame:
    if n_months < 0:
        raise ValueError("n_months must be >= 0")
    s = F.lit(_date(start))
    horizon = F.add_months(s, n_months)
    # Fold add_months over the previous cursor (n + 2 steps), so that month-end
    # drift matches stepping a cursor one month at a time.
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(n_months + 2)),
        F.array(s),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    cursors = spark.range(1).select(F.posexplode(steps).alias("i", "window_start"))
    w = cursors.select(
        "i",
        "window_start",
        F.add_months(F.col("window_start"), 1).alias("window_end"),
        horizon.alias("_horizon"),
    )
    keep = F.col("window_start") <= F.col("_horizon") if inclusive else F.col("window_start") < F.col("_horizon")
    return w.where(keep).orderBy("i").select("window_start", "window_end")


def monthly_windows(spark: SparkSession, start, n_months: int) -> DataFrame:
    """Monthly windows while the window start is before ``start + n_months`` months."""
    return _monthly(spark, start, n_months, inclusive=False)


def monthly_windows_inclusive(spark: SparkSession, start, n_months: int) -> DataFrame:
    """As :func:`monthly_windows`, plus the window starting on the end date."""
    return _monthly(spark, start, n_months, inclusive=True)


def window_days(windows: DataFrame) -> DataFrame:
    """One row per (day, window_start) for every day a window covers."""
    return windows.select(
        "window_start",
        F.explode(F.sequence("window_start", F.date_sub("window_end", 1))).alias("day"),
    )


def tag_windows(df: DataFrame, windows: DataFrame, time_col: str, name: str) -> DataFrame:
    """Add column ``name`` = start of the window containing ``time_col`` (NULL if none).

    Windows must not overlap.  The join is an equi-join on the reading's date.
    """
    days = bounded(window_days(windows).select(F.col("day").alias(f"_{name}_day"), F.col("window_start").alias(name)))
    return df.join(days, F.to_date(F.col(time_col)) == F.col(f"_{name}_day"), "left").drop(f"_{name}_day")
