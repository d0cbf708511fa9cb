"""Devices and the meter catalog: endpoint health, stale endpoints, catalog reconciliation,
UTC times, and the fate of each export request as told by the service's replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import local_time, local_to_utc
from rillet.plans.common import _blank, loaded, utc_sql, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.sources.tables import read_exports, read_table

def _latest():
    """Order of readings within a device: latest time, then larger account and location."""
    return F.struct("Flow_Time", "Account_ID", "Location_Name")


def device_health_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest status, battery and signal per radio endpoint, with its count of low-battery readings."""
    df = loaded(spark, base)
    g = df.groupBy("Endpoint_SN").agg(
        F.max_by(F.struct("Flow_Time", "Endpoint_Status", "Battery_Level", "Signal_Strength"), _latest()).alias("_l"),
        F.sum(F.col("Battery_Level").isin("low", "critical").cast("long")).alias("n_low_battery"),
    )
    return g.select(
        "Endpoint_SN",
        F.col("_l.Flow_Time").alias("last_time"),
        F.col("_l.Endpoint_Status").alias("Endpoint_Status"),
        F.col("_l.Battery_Level").alias("Battery_Level"),
        F.col("_l.Signal_Strength").alias("Signal_Strength"),
        "n_low_battery",
    )


DEVICE_HEALTH_LATEST_SQL = with_loaded_sql("""
SELECT Endpoint_SN, Flow_Time AS last_time, Endpoint_Status, Battery_Level, Signal_Strength, n_low_battery FROM (
  SELECT *, row_number() OVER (PARTITION BY Endpoint_SN ORDER BY Flow_Time DESC, Account_ID DESC, Location_Name DESC) AS rn,
         sum(CASE WHEN Battery_Level IN ('low', 'critical') THEN 1 ELSE 0 END) OVER (PARTITION BY Endpoint_SN) AS n_low_battery
  FROM loaded) WHERE rn = 1
""")


def inactive_endpoints(
    spark: SparkSession, base: str, as_of: dt.datetime = dt.datetime(2024, 4, 1), stale_days: int = 7
) -> DataFrame:
    """Endpoints whose latest reading is not 'active' (status) or is over ``stale_days`` old (stale)."""
    df = loaded(spark, base)
    g = df.groupBy("Endpoint_SN").agg(F.max_by(F.struct("Flow_Time", "Endpoint_Status"), _latest()).alias("_l"))
    last = F.col("_l.Flow_Time")
    status = F.col("_l.Endpoint_Status")
    cutoff = local_time(as_of - dt.timedelta(days=stale_days))
    reason = F.when(~F.coalesce(status == "active", F.lit(False)), F.lit("status")).when(last < cutoff, F.lit("stale"))
    return g.select(
        "Endpoint_SN", last.alias("last_time"), status.alias("Endpoint_Status"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


INACTIVE_ENDPOINTS_SQL = with_loaded_sql("""
SELECT * FROM (
  SELECT Endpoint_SN, Flow_Time AS last_time, Endpoint_Status,
    CASE WHEN Endpoint_Status IS DISTINCT FROM 'active' THEN 'status'
         WHEN Flow_Time < TIMESTAMP '2024-03-25 00:00:00' THEN 'stale' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY Endpoint_SN ORDER BY Flow_Time DESC, Account_ID DESC, Location_Name DESC) AS rn
        FROM loaded) WHERE rn = 1)
WHERE reason IS NOT NULL
""")


def catalog_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Meters read but not catalogued, catalogued but silent, or catalogued under another account."""
    per_meter = loaded(spark, base).groupBy("Meter_ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("Flow_Time").alias("last_time"),
        F.max_by("Account_ID", F.struct("Flow_Time", "Account_ID")).alias("_acct"),
    )
    cat = read_table(spark, base, "meter_catalog").select(
        F.col("Meter_ID").alias("_cid"), F.col("Account_ID").alias("_cacct")
    )
    j = per_meter.join(cat, F.col("Meter_ID") == F.col("_cid"), "full")
    status = (
        F.when(F.col("_cid").isNull(), F.lit("uncatalogued"))
        .when(F.col("Meter_ID").isNull(), F.lit("silent"))
        .when(~F.col("_acct").eqNullSafe(F.col("_cacct")), F.lit("account_mismatch"))
    )
    return j.select(
        F.coalesce("Meter_ID", "_cid").alias("Meter_ID"),
        status.alias("status"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "last_time",
    ).where(F.col("status").isNotNull())


CATALOG_MISMATCH_SQL = with_loaded_sql("""
WITH m AS (SELECT Meter_ID, count(*) AS n_rows, max(Flow_Time) AS last_time,
             arg_max(Account_ID, (Flow_Time, Account_ID)) AS acct FROM loaded GROUP BY 1)
SELECT coalesce(m.Meter_ID, c.Meter_ID) AS Meter_ID,
  CASE WHEN c.Meter_ID IS NULL THEN 'uncatalogued' WHEN m.Meter_ID IS NULL THEN 'silent' ELSE 'account_mismatch' END AS status,
  coalesce(m.n_rows, 0) AS n_rows, m.last_time
FROM m FULL JOIN meter_catalog c ON m.Meter_ID = c.Meter_ID
WHERE c.Meter_ID IS NULL OR m.Meter_ID IS NULL OR m.acct IS DISTINCT FROM c.Account_ID
""")


def known_zones() -> list[str]:
    """Every IANA zone name this Python knows: a fixed list of a few hundred names.

    Zone texts are checked against it with a hashed ``isin``, so the catalog's
    values never travel to the driver.
    """
    import zoneinfo

    zones = sorted(zoneinfo.available_timezones())
    if not zones:
        raise RuntimeError("no IANA time zone data is installed for Python")
    return zones


def with_utc(spark: SparkSession, base: str, readings: DataFrame) -> DataFrame:
    """Add ``tz`` (catalog zone of the exact Meter_ID) and ``utc_time`` to readings.

    A blank zone, or a zone text that names no IANA zone, gives a NULL
    ``utc_time`` instead of failing the job.
    """
    catalog = read_table(spark, base, "meter_catalog")
    cat = catalog.select(F.col("Meter_ID").alias("_cid"), F.col("Service_Point_Timezone").alias("tz"))
    j = readings.join(bounded(cat), F.col("Meter_ID") == F.col("_cid"), "left").drop("_cid")
    usable = F.col("tz").isin(known_zones())
    return j.withColumn("utc_time", F.when(usable, local_to_utc("Flow_Time", F.col("tz"))))


def utc_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Each loaded reading's time in UTC from its service point's zone (NULL without a zone)."""
    df = with_utc(spark, base, loaded(spark, base))
    return df.select("Account_ID", "Location_Name", "Flow_Time", "Meter_ID", "tz", "utc_time")


def dst_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Meter and UTC instants that two or more loaded readings map to after zone conversion."""
    df = with_utc(spark, base, loaded(spark, base)).where(F.col("utc_time").isNotNull())
    g = df.groupBy("Meter_ID", "utc_time").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("Flow_Time")).alias("local_times")
    )
    return g.where(F.col("n_rows") >= 2)


def _whole_seconds(start, end):
    """Seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return (micros / 1_000_000).cast("long")


def _json_field(reply, name):
    return F.try_variant_get(F.try_parse_json(reply), f"$.{name}", "string")


def export_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per export request: submit status, polls, last state, when it was done, the URL and the download."""
    polls = read_table(spark, base, "export_polls")
    order = F.struct("polled_at", "poll_id")
    state = _json_field(F.col("reply"), "state")
    p = polls.withColumn("_state", state).withColumn("_url", _json_field(F.col("reply"), "reportUrl"))
    is_submit = F.col("step") == "submit"
    is_poll = F.col("step") == "poll"
    is_done = is_poll & F.coalesce(F.col("_state") == "done", F.lit(False))
    g = p.groupBy("export_id").agg(
        F.min_by(F.when(is_submit, F.struct("http_status", "polled_at")), F.when(is_submit, order)).alias("_submit"),
        F.sum(is_poll.cast("long")).alias("n_polls"),
        F.max_by(F.when(is_poll, F.struct("_state")), F.when(is_poll, order)).alias("_last"),
        F.min_by(F.when(is_done, F.struct("polled_at", "_url")), F.when(is_done, order)).alias("_done"),
        F.max(((F.col("step") == "download") & (F.col("http_status") == 200)).cast("int")).alias("_dl"),
    )
    ex = read_exports(spark, base).select("export_id")
    j = ex.join(g, "export_id", "left")
    done_at = F.col("_done.polled_at")
    submit_at = F.col("_submit.polled_at")
    return j.select(
        "export_id",
        F.col("_submit.http_status").alias("submit_status"),
        F.coalesce("n_polls", F.lit(0)).cast("long").alias("n_polls"),
        F.col("_last._state").alias("last_state"),
        done_at.alias("done_at"),
        F.col("_done._url").alias("report_url"),
        _whole_seconds(submit_at, done_at).alias("seconds_to_done"),
        F.coalesce(F.col("_dl") == 1, F.lit(False)).alias("downloaded"),
    )


EXPORT_OUTCOMES_SQL = """
WITH p AS (SELECT *, json_extract_string(CASE WHEN json_valid(reply) THEN reply END, '$.state') AS st,
                  json_extract_string(CASE WHEN json_valid(reply) THEN reply END, '$.reportUrl') AS url FROM export_polls),
s AS (SELECT export_id, arg_min(http_status, (polled_at, poll_id)) AS submit_status, min(polled_at) AS submit_at
      FROM p WHERE step = 'submit' GROUP BY 1),
q AS (SELECT export_id, count(*) AS n_polls, arg_max(st, (polled_at, poll_id)) AS last_state FROM p WHERE step = 'poll' GROUP BY 1),
d AS (SELECT export_id, arg_min(polled_at, (polled_at, poll_id)) AS done_at, arg_min(url, (polled_at, poll_id)) AS report_url
      FROM p WHERE step = 'poll' AND st = 'done' GROUP BY 1),
w AS (SELECT export_id, bool_or(step = 'download' AND http_status = 200) AS downloaded FROM p GROUP BY 1)
SELECT e.export_id, s.submit_status, coalesce(q.n_polls, 0) AS n_polls, q.last_state, d.done_at, d.report_url,
       CAST(trunc(date_diff('microsecond', s.submit_at, d.done_at) / 1000000) AS BIGINT) AS seconds_to_done,
       coalesce(w.downloaded, false) AS downloaded
FROM report_exports e LEFT JOIN s USING (export_id) LEFT JOIN q USING (export_id) LEFT JOIN d USING (export_id)
LEFT JOIN w USING (export_id)
"""


UTC_CONVERSION_SQL = with_loaded_sql(f"""
SELECT l.Account_ID, l.Location_Name, l.Flow_Time, l.Meter_ID, c.Service_Point_Timezone AS tz,
       CASE WHEN NOT {_blank('c.Service_Point_Timezone')} THEN {utc_sql('l.Flow_Time', 'c.Service_Point_Timezone')} END AS utc_time
FROM loaded l LEFT JOIN meter_catalog c ON l.Meter_ID = c.Meter_ID
""")

DST_KEY_COLLISIONS_SQL = with_loaded_sql(f"""
WITH u AS (SELECT l.Meter_ID, l.Flow_Time, {utc_sql('l.Flow_Time', 'c.Service_Point_Timezone')} AS utc_time
           FROM loaded l JOIN meter_catalog c ON l.Meter_ID = c.Meter_ID
           WHERE NOT {_blank('c.Service_Point_Timezone')})
SELECT Meter_ID, utc_time, count(*) AS n_rows, list(DISTINCT Flow_Time ORDER BY Flow_Time) AS local_times
FROM u GROUP BY 1, 2 HAVING count(*) >= 2
""")


def export_latency(spark: SparkSession, base: str) -> DataFrame:
    """Hours from a window's end until the first finished export that covers it, per portal and window kind.

    An export covers a window that it encloses, of any kind, when it was finished after the
    window's end.  Exports are looked up by portal and day: an export that covers
    a window has the window's last day among its own.
    """
    polls = read_table(spark, base, "export_polls").where("http_status = 200")
    done = polls.where(_json_field(F.col("reply"), "state") == "done").groupBy("export_id").agg(F.min("polled_at").alias("done_at"))
    exports = read_exports(spark, base)
    finished = exports.join(done, "export_id").select(
        "portal", F.col("start_date").alias("_from"), F.explode(F.sequence("start_date", "end_date")).alias("end_date"), "done_at"
    )
    windows = exports.select("portal", "window_kind", "start_date", "end_date").distinct()
    ended = F.col("end_date").cast("timestamp_ntz")
    covering = windows.join(finished, ["portal", "end_date"]).where((F.col("_from") <= F.col("start_date")) & (F.col("done_at") >= ended))
    first = covering.groupBy(*windows.columns).agg(F.min("done_at").alias("done_at"))
    hours = F.timestamp_diff("MICROSECOND", ended, F.col("done_at")) / 3.6e9
    return windows.join(first, windows.columns, "left").withColumn("hours", hours).groupBy("portal", "window_kind").agg(
        F.count(F.lit(1)).alias("n_windows"), F.count("hours").alias("n_covered"),
        F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours"),
    )


EXPORT_LATENCY_SQL = """
WITH d AS (SELECT export_id, min(polled_at) AS done_at FROM export_polls
  WHERE http_status = 200 AND json_extract_string(CASE WHEN json_valid(reply) THEN reply END, '$.state') = 'done' GROUP BY 1),
e AS (SELECT * FROM report_exports JOIN d USING (export_id)),
w AS (SELECT DISTINCT portal, window_kind, start_date, end_date FROM report_exports),
c AS (SELECT w.*, (SELECT min(done_at) FROM e WHERE e.portal = w.portal AND e.start_date <= w.start_date
        AND e.end_date >= w.end_date AND e.done_at >= w.end_date) AS done_at FROM w)
SELECT portal, window_kind, count(*) AS n_windows, count(done_at) AS n_covered,
  avg(date_diff('microsecond', CAST(end_date AS TIMESTAMP), done_at) / 3.6e9) AS avg_hours,
  max(date_diff('microsecond', CAST(end_date AS TIMESTAMP), done_at) / 3.6e9) AS max_hours
FROM c GROUP BY 1, 2
"""
