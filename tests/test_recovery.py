"""Time patterns, recovery from quarantine, versions, as-of joins and small upserts, on rows made up here with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.functions.time import parse_time
from rillet.operators import merge
from rillet.operators.historian import conform_to_shape
from rillet.operators.merge import merge_small_source, merge_upsert, upsert_into_table, with_reading_date
from rillet.plans.history import latest_before, versions
from rillet.plans.load import load_into, read_readings_table
from rillet.plans.recovery import open_rejections, recover_times
from rillet.sources.tables import read_lines
from tests.helpers import line, lines_df


@pytest.mark.parametrize("pattern,text,expected", [
    ("MM/d/yyyy HH:mm", "02/5/2025 13:45", dt.datetime(2025, 2, 5, 13, 45)),
    ("MM/d/yyyy HH:mm", "02/15/2025 13:45", dt.datetime(2025, 2, 15, 13, 45)),
    ("MM/d/yyyy HH:mm", "2/15/2025 13:45", None),
    ("MM/d/yyyy HH:mm", "02/30/2025 13:45", None),
    ("MM/d/yyyy HH:mm", "02/5/2025 24:00", None),
    ("yyyy-MM-dd'T'HH:mm:ss", "2024-02-29T01:02:03", dt.datetime(2024, 2, 29, 1, 2, 3)),
    ("yyyy-MM-dd'T'HH:mm:ss", "2024-02-29T01:02:60", None),
    ("yyyy-MM-dd'T'HH:mm:ss", "2024-02-29T01:02:03\n", None),
    ("dd-MM-yyyy", "09-01-2024", dt.datetime(2024, 1, 9)),
    ("dd-MM-yyyy", None, None),
])
def test_parse_time(spark, pattern, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_time("t", pattern)).first()[0] == expected


@pytest.mark.parametrize("pattern", ["EEE dd", "yyyy yyyy"])
def test_unsupported_pattern_is_an_error(pattern):
    with pytest.raises(ValueError, match="not supported"):
        parse_time("t", pattern)


def test_shape_parses_text_dates_by_its_patterns(spark):
    text = spark.createDataFrame([("02/5/2025 13:45", "09-01-2024")], "BUSINESS_DATE string, DATA_LOAD_DATE string")
    row = conform_to_shape(text, "narrow").first()
    assert (row.BUSINESS_DATE, row.DATA_LOAD_DATE) == (dt.datetime(2025, 2, 5, 13, 45), dt.date(2024, 1, 9))
    other = conform_to_shape(text, "narrow", patterns={"DATA_LOAD_DATE": "MM-dd-yyyy"}).first()
    assert other.DATA_LOAD_DATE == dt.date(2024, 9, 1)


def test_recovered_lines_are_inserted_replaced_or_superseded(spark, scratch):
    iso, us = "2024-01-02T10:15:00", "01/02/2024 10:15"
    rows = [
        line(export_id=1, line_no=2, Account_ID="new", Flow_Time=iso, Flow="1"),
        line(export_id=1, line_no=3, Account_ID="old", Flow="2"), line(export_id=2, line_no=2, Account_ID="old", Flow_Time=us, Flow="3"),
        line(export_id=1, line_no=4, Account_ID="beaten", Flow_Time=us, Flow="4"), line(export_id=2, line_no=3, Account_ID="beaten", Flow="5"),
        line(export_id=1, line_no=5, Account_ID="twice", Flow_Time=iso, Flow="6"), line(export_id=2, line_no=4, Account_ID="twice", Flow_Time=us, Flow="7"),
        line(export_id=2, line_no=5, Account_ID="lost", Flow_Time="yesterday"), line(export_id=2, line_no=6, Account_ID="blank", Flow_Time=iso, Meter_ID=""),
    ]
    lines = lines_df(spark, rows)
    exports = spark.createDataFrame([(1, dt.datetime(2024, 1, 3)), (2, dt.datetime(2024, 1, 4))], "export_id long, requested_at timestamp_ntz")
    table, quarantine, log = (f"{scratch}/{n}" for n in ("readings", "quarantine", "log"))
    load_into(spark, lines, exports, table, quarantine)
    expected = {(1, 2): "inserted", (2, 2): "replaced", (1, 4): "superseded", (1, 5): "superseded", (2, 4): "inserted"}
    for _ in range(2):  # a repeated run changes nothing
        recover_times(spark, lines, exports, table, log)
        assert {(r.export_id, r.line_no): r.outcome for r in spark.read.parquet(log).collect()} == expected
        assert spark.read.parquet(log).count() == 5
        assert {r.Account_ID: r.Flow for r in read_readings_table(spark, table).collect()} == {"new": 1, "old": 3, "beaten": 5, "twice": 7}
        assert sorted(r.line_no for r in open_rejections(spark, quarantine, log).collect()) == [5, 6]


def test_versions_join_equal_deliveries(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [("a", 1.0, day[0]), ("a", 1.0, day[1]), ("a", 2.0, day[2]), ("a", None, day[3]), ("a", None, day[4]), ("a", 1.0, day[5]), ("b", 1.0, day[3])]
    got = versions(spark.createDataFrame(rows, "k string, v double, at timestamp_ntz"), ["k"], ["v"], "at").collect()
    assert {(r.k, r.v, r.valid_from, r.valid_to) for r in got} == {
        ("a", 1.0, day[0], day[2]), ("a", 2.0, day[2], day[3]), ("a", None, day[3], day[5]), ("a", 1.0, day[5], None), ("b", 1.0, day[3], None),
    }


def test_latest_state_before_each_event(spark):
    states = spark.createDataFrame([("m", 1, "x", "a"), ("m", 5, "y", "a"), ("m", 5, "z", "b"), ("m", 9, "w", "a"), ("n", 7, "v", "a")], "m string, t int, s string, tie string")
    events = spark.createDataFrame([("m", 0), ("m", 4), ("m", 5), ("m", 99), ("n", 6), ("o", 1)], "m string, e int")
    got = {(r.m, r.e): (r.t, r.s) for r in latest_before(events, states, "m", "e", "t", ["s"], ["tie"]).collect()}
    assert got == {("m", 0): (None, None), ("m", 4): (1, "x"), ("m", 5): (5, "z"), ("m", 99): (9, "w"), ("n", 6): (None, None), ("o", 1): (None, None)}


def test_small_upsert_equals_the_full_join_and_leaves_the_target_in_place(spark, scratch):
    time = dt.datetime(2024, 1, 2)
    shape = "Account_ID string, Location_Name string, Flow_Time timestamp_ntz, Flow double, nth int"
    target = spark.createDataFrame([(f"a{i}", "l", time, float(i), 5) for i in range(50)], shape)
    source = spark.createDataFrame([("a1", "l", time, None, 6), ("a2", "l", time, -2.0, 5), ("a3", "l", time, -3.0, 4), ("new", "l", time, 1.0, 1), (None, "l", time, 1.0, 1)], shape)
    for newer in (None, ["nth"]):
        small, full = (f(target, source, newer=newer) for f in (merge_small_source, merge_upsert))
        assert sorted(map(str, small.collect())) == sorted(map(str, full.collect()))
    with_reading_date(target).write.partitionBy("reading_date").parquet(f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t").select(*target.columns)
    plan = merge_small_source(stored, source)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    upsert_into_table(spark, f"{scratch}/t", with_reading_date(source.dropna(subset=["Account_ID"])), newer=["nth"])
    got = {r.Account_ID: r.Flow for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert len(got) == 51 and (got["a1"], got["a2"], got["a3"], got["new"]) == (None, -2.0, 3.0, 1.0)


def test_upsert_of_few_wide_rows_does_not_shuffle_the_target(spark, scratch, monkeypatch):
    calls = []
    monkeypatch.setattr(merge, "merge_upsert", lambda target, *rest, **named: calls.append(target.count()) or merge_upsert(target, *rest, **named))
    time = dt.datetime(2024, 1, 2)
    rows = with_reading_date(spark.range(200).select(F.format_string("a%d", "id").alias("Account_ID"), F.lit("l").alias("Location_Name"), F.lit(time).cast("timestamp_ntz").alias("Flow_Time"), F.lit("old").alias("note")))
    upsert_into_table(spark, f"{scratch}/t", rows)
    upsert_into_table(spark, f"{scratch}/t", rows.limit(70).withColumn("note", F.repeat(F.lit("x"), 1_000_000)))
    assert calls == [70]
    assert {r.note: r.n for r in spark.read.parquet(f"{scratch}/t").groupBy(F.length("note").alias("note")).agg(F.count("*").alias("n")).collect()} == {3: 130, 1_000_000: 70}


def test_checks_of_all_columns_are_compiled(spark, sf001):
    read_lines(spark, sf001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8_000
