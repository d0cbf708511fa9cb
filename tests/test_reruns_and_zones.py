"""Repeated loads, rewritten inputs, silent accounts and other time zones, on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rillet.functions.text import parse_decimal, parse_quarter_time
from rillet.functions.time import floor_minutes
from rillet.operators.filters import date_range_filter
from rillet.operators.historian import map_to_historian
from rillet.operators.landing import land_reports, read_landed
from rillet.plans.common import loaded
from rillet.plans.load import load_into
from rillet.plans.models import consumption_forecast
from tests.helpers import exports_df, line, lines_df

REQUESTED = dt.datetime(2024, 1, 8, 6)


def _one_export(spark):
    return exports_df(spark, [(1, REQUESTED, "weekly", "2024-01-01", "2024-01-08", "done")])


def _store(spark, folder, lines, exports):
    lines_df(spark, lines).coalesce(1).write.mode("overwrite").parquet(f"{folder}/meter_readings.parquet")
    exports.coalesce(1).write.mode("overwrite").parquet(f"{folder}/report_exports.parquet")
    factors = spark.createDataFrame([("Gallons", 1.0)], "Flow_Unit string, gallons_per_unit double")
    factors.write.mode("overwrite").parquet(f"{folder}/unit_factors.parquet")


def test_trailing_line_break_is_no_decimal_or_time(spark):
    # made-up malformed values
    row = spark.createDataFrame([("12.5\n", "2024-01-02 10:15\n")], "flow string, at string")
    assert row.select(parse_decimal("flow"), parse_quarter_time("at")).first() == (None, None)


def test_rewritten_single_file_is_loaded_afresh(spark, scratch):
    source, path = f"{scratch}/source", f"{scratch}/meter_readings.parquet"
    _store(spark, scratch, [line(Flow="1.0")], _one_export(spark))
    # One file under a fixed name, rewritten in place with another value.
    os.rename(path, source + "-first")
    for flow, seconds in (("1.0", 1_700_000_000), ("7.0", 1_700_000_100)):
        lines_df(spark, [line(Flow=flow)]).coalesce(1).write.mode("overwrite").parquet(source)
        part = next(f for f in os.listdir(source) if f.startswith("part-"))
        os.replace(f"{source}/{part}", path)
        os.utime(path, (seconds, seconds))
        spark.catalog.refreshByPath(path)
        assert [r.Flow for r in loaded(spark, scratch).collect()] == [float(flow)]


def test_loading_twice_keeps_one_quarantined_line(spark, scratch):
    lines = lines_df(spark, [line(), line(line_no=3, Flow="x")])
    for _ in range(2):
        load_into(spark, lines, _one_export(spark), f"{scratch}/table", quarantine=f"{scratch}/rejected")
    assert spark.read.parquet(f"{scratch}/table").count() == 1
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1


def test_landing_without_clean_lines_replaces_the_one_before(spark, scratch):
    exports = exports_df(spark, [
        (1, REQUESTED, "weekly", "2024-01-01", "2024-01-08", "done"),
        (2, REQUESTED + dt.timedelta(days=7), "weekly", "2024-01-01", "2024-01-08", "done"),
    ])
    lines = lines_df(spark, [line(export_id=1), line(export_id=2, Flow="")])
    land_reports(spark, lines, exports.where("export_id = 1"), f"{scratch}/area")
    assert read_landed(spark, f"{scratch}/area").count() == 1
    land_reports(spark, lines, exports, f"{scratch}/area")
    assert read_landed(spark, f"{scratch}/area").count() == 0


def test_account_silent_for_two_months_is_forecast(spark, scratch):
    lines = [
        line(Account_ID="quiet", Flow_Time="2024-01-05 10:00"), line(Account_ID="quiet", line_no=3, Flow_Time="2024-03-26 10:00"),
        line(Account_ID="new", line_no=4, Flow_Time="2024-03-26 10:00"),
    ]
    _store(spark, scratch, lines, _one_export(spark))
    got = consumption_forecast(spark, scratch).collect()
    assert {r.Account_ID for r in got} == {"quiet"}
    assert [r.predicted for r in got] == [0.0] * 7


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # 02:15 on 10 March does not exist in New York.
    lines = lines_df(spark, [line(Flow_Time="2024-03-10 02:15"), line(line_no=3, Flow_Time="2024-03-09 23:45")])

    def results():
        times = lines.select(parse_quarter_time("Flow_Time").alias("t"))
        return (
            [r.line_no for r in date_range_filter(lines, dt.date(2024, 3, 10), dt.date(2024, 3, 11)).collect()],
            times.select(floor_minutes(F.col("t") + F.expr("interval 7 minutes 3 seconds")).cast("string")).collect(),
            map_to_historian(lines, "plant", "Good", "America/Chicago", dt.date(2024, 4, 1)).select("UTC").collect(),
        )

    expected = results()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert expected[0] == [2] and expected[1][0][0] == "2024-03-10 02:15:00"
