"""Deduplication by delivery recency, the merge arms, and the stored date-partitioned upsert."""

import datetime as dt
import glob
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from rillet import session
from rillet.operators import dedup, merge
from rillet.operators.dedup import loaded_readings
from rillet.operators.merge import (
    merge_insert_new,
    merge_update_matched,
    merge_upsert,
    upsert_into_table,
    with_reading_date,
)
from rillet.schemas import READING_COLUMNS
from tests.helpers import exports_df, line, lines_df

T1 = dt.datetime(2024, 1, 8, 3, 0)
T2 = dt.datetime(2024, 2, 2, 19, 0)


def _exports(spark):
    return exports_df(spark, [
        (1, T1, "weekly", "2024-01-01", "2024-01-08", "done"),
        (2, T2, "monthly", "2024-01-01", "2024-02-01", "done"),
        (3, T1, "weekly", "2024-01-01", "2024-01-08", "failed"),
    ])


def test_latest_delivery_wins_and_incomplete_never_wins(spark):
    rows = [
        line(export_id=1, line_no=2, Flow="1.0"),
        line(export_id=2, line_no=9, Flow="2.0"),
        # same key, newer export but incomplete: the older complete line stays
        line(export_id=2, line_no=2, Flow="5.0", Flow_Time="2024-01-02 10:30", Meter_SN=""),
        line(export_id=1, line_no=3, Flow="4.0", Flow_Time="2024-01-02 10:30"),
        # same requested_at: larger export_id wins; same export: larger line wins
        line(export_id=3, line_no=2, Flow="7.0", Flow_Time="2024-01-02 10:45"),
        line(export_id=1, line_no=4, Flow="6.0", Flow_Time="2024-01-02 10:45"),
        line(export_id=1, line_no=5, Flow="8.0", Flow_Time="2024-01-02 11:00"),
        line(export_id=1, line_no=6, Flow="9.0", Flow_Time="2024-01-02 11:00"),
    ]
    got = {r.Flow_Time.strftime("%H:%M"): r.Flow for r in loaded_readings(lines_df(spark, rows), _exports(spark)).collect()}
    assert got == {"10:15": 2.0, "10:30": 4.0, "10:45": 7.0, "11:00": 9.0}


def test_two_meters_at_one_location_collapse_without_summing(spark):
    rows = [line(Meter_ID="M1", Flow="1.0", line_no=2), line(Meter_ID="M2", Flow="3.0", line_no=3)]
    got = loaded_readings(lines_df(spark, rows), _exports(spark)).collect()
    assert len(got) == 1 and got[0].Flow == 3.0 and got[0].Meter_ID == "M2"


def test_keys_are_case_sensitive_and_untrimmed(spark):
    rows = [line(line_no=2), line(line_no=3, Location_Name="bldg 1"), line(line_no=4, Location_Name="Bldg 1 ")]
    assert loaded_readings(lines_df(spark, rows), _exports(spark)).count() == 3


def _typed(spark, rows):
    return loaded_readings(lines_df(spark, rows), _exports(spark))


def test_merge_arms(spark):
    target = _typed(spark, [line(line_no=2, Flow="1.0"), line(line_no=3, Flow="2.0", Flow_Time="2024-01-02 10:30")])
    source = _typed(spark, [
        line(export_id=2, line_no=2, Flow="5.0", Current_Leak_Start_Date="2024-01-01 00:00", Register_Number=None),
        line(export_id=2, line_no=3, Flow="6.0", Flow_Time="2024-01-03 00:00"),
    ])
    upd = merge_update_matched(target, source).collect()
    assert len(upd) == 1 and upd[0].Flow == 5.0 and upd[0].Register_Number is None
    ins = merge_insert_new(target, source).collect()
    assert [r.Flow for r in ins] == [6.0]
    up = {r.Flow_Time.strftime("%m-%d %H:%M"): r.Flow for r in merge_upsert(target, source).collect()}
    assert up == {"01-02 10:15": 5.0, "01-02 10:30": 2.0, "01-03 00:00": 6.0}
    assert merge_upsert(target, source).columns == READING_COLUMNS


def test_duplicate_target_keys_are_each_updated_and_null_keys_never_match(spark):
    schema = "Account_ID string, Location_Name string, Flow_Time string, Flow double"
    target = spark.createDataFrame([("A", "L", "t", 1.0), ("A", "L", "t", 2.0), (None, "L", "t", 3.0)], schema)
    source = spark.createDataFrame([("A", "L", "t", 9.0), (None, "L", "t", 8.0)], schema)
    got = sorted((r.Account_ID or "", r.Flow) for r in merge_upsert(target, source).collect())
    assert got == sorted([("A", 9.0), ("A", 9.0), ("", 3.0), ("", 8.0)])
    assert merge_insert_new(target, source).count() == 1


def test_merge_is_idempotent(spark):
    target = _typed(spark, [line(line_no=2, Flow="1.0")])
    source = _typed(spark, [line(export_id=2, line_no=2, Flow="5.0")])
    once = merge_upsert(target, source)
    twice = merge_upsert(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "reading_date=*", "*.parquet"))}


def test_stored_upsert_rewrites_only_touched_dates(spark, scratch):
    table = os.path.join(scratch, "readings")
    first = _typed(spark, [
        line(line_no=2, Flow="1.0", Flow_Time="2024-01-02 10:15"),
        line(line_no=3, Flow="2.0", Flow_Time="2024-01-03 10:15"),
    ])
    upsert_into_table(spark, table, with_reading_date(first))
    before = _files(table)
    jan3 = {p: t for p, t in before.items() if "2024-01-03" in p}
    second = _typed(spark, [line(export_id=2, line_no=2, Flow="9.0", Flow_Time="2024-01-02 10:15")])
    upsert_into_table(spark, table, with_reading_date(second))
    after = _files(table)
    assert {p: t for p, t in after.items() if "2024-01-03" in p} == jan3
    got = {r.Flow_Time.day: r.Flow for r in spark.read.parquet(table).collect()}
    assert got == {2: 9.0, 3: 2.0}
    # the same source again changes nothing
    upsert_into_table(spark, table, with_reading_date(second))
    assert {r.Flow_Time.day: r.Flow for r in spark.read.parquet(table).collect()} == got


def test_recency_aware_upsert_ignores_older_batches(spark, scratch):
    table = os.path.join(scratch, "readings")
    exports = _exports(spark)
    newer = loaded_readings(lines_df(spark, [line(export_id=2, line_no=2, Flow="9.0")]), exports, keep=["requested_at", "export_id", "line_no"])
    older = loaded_readings(lines_df(spark, [line(export_id=1, line_no=2, Flow="1.0")]), exports, keep=["requested_at", "export_id", "line_no"])
    rec = ["requested_at", "export_id", "line_no"]
    upsert_into_table(spark, table, with_reading_date(newer), newer=rec)
    upsert_into_table(spark, table, with_reading_date(older), newer=rec)
    assert [r.Flow for r in spark.read.parquet(table).collect()] == [9.0]


def test_merge_plan_reads_only_touched_dates(spark, scratch, capsys):
    table = os.path.join(scratch, "readings")
    first = _typed(spark, [line(line_no=2, Flow_Time="2024-01-02 10:15"), line(line_no=3, Flow_Time="2024-01-05 10:15")])
    upsert_into_table(spark, table, with_reading_date(first))
    spark.read.parquet(table).where(F.col("reading_date").isin([dt.date(2024, 1, 2)])).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(reading_date" in capsys.readouterr().out


def test_layout_by_day_keeps_the_same_winners(spark, monkeypatch):
    monkeypatch.setattr(dedup, "LINES_PER_TASK", 1)  # many parts of each date
    rows = [
        line(export_id=e, line_no=n, Flow=f"{e}.{n}", Account_ID=f"A{n % 3}", Flow_Time=f"2024-01-0{1 + n % 2} 00:{15 * (n % 4):02d}")
        for e in (1, 2) for n in range(12)
    ]
    lines = lines_df(spark, rows)
    plain = with_reading_date(loaded_readings(lines, _exports(spark), keep=["line_no"]))
    by_day = loaded_readings(lines, _exports(spark), keep=["line_no"], by_day=True)
    assert by_day.columns == plain.columns
    assert sorted(map(repr, by_day.collect())) == sorted(map(repr, plain.collect()))
    assert plain.count() > 4


def test_more_lines_are_cut_into_more_tasks(spark, monkeypatch):
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    lines = lines_df(spark, [line(line_no=n) for n in range(30)])
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.fit_tasks(lines)
    assert int(spark.conf.get(initial)) == least
    monkeypatch.setattr(session, "LINES_PER_TASK", 2)
    session.fit_tasks(lines)
    assert int(spark.conf.get(initial)) == max(least, 15)
    spark.conf.unset(initial)


def test_large_merge_shuffles_each_side_once_and_counts_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "LINES_PER_TASK", 3)  # many parts of each date
    times = [f"2024-01-0{1 + n % 2} 00:{15 * (n % 4):02d}" for n in range(12)]
    target = with_reading_date(_typed(spark, [line(line_no=n, Account_ID=f"A{n}", Flow="1.0", Flow_Time=t) for n, t in enumerate(times)]))
    source = with_reading_date(_typed(spark, [line(line_no=n, Account_ID=f"A{n + 6}", Flow=f"{1 + n % 2}.0", Flow_Time=times[(n + 6) % 12]) for n in range(12)]))
    stored = [session.stored_by_columns(df, "side") for df in (target, source)]
    with merge.joined_as_laid_out(spark):
        plan = merge.merge_by_day(*stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(map(repr, merge.merge_by_day(*stored).collect())) == sorted(map(repr, merge_upsert(*stored).collect()))
    monkeypatch.setattr(merge, "BROADCAST_ROW_LIMIT", 100)
    for by_day in (True, False):
        table, changes = os.path.join(scratch, f"readings-{by_day}"), Observation()
        upsert_into_table(spark, table, target)
        upsert_into_table(spark, table, source, by_day=by_day, counts=changes)
        assert changes.get == {"inserted": 6, "updated": 3, "unchanged": 3}
        assert spark.read.parquet(table).count() == 18
