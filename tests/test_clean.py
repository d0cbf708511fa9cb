"""Cleaning: blank values, leak-rate default, completeness, strict typing, rejection reasons."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.functions.text import WHITESPACE, is_blank, is_decimal, parse_quarter_time
from rillet.operators.clean import clean_lines, conform_readings, drop_incomplete, fill_leak_rate, rejected_lines
from tests.helpers import line, lines_df


@pytest.mark.parametrize("value,blank", [
    (None, True), ("", True), (" ", True), ("\t", True), ("\xa0", True), ("　", True), ("  \n", True),
    ("0", False), ("N/A", False), ("NULL", False), (" x ", False), ("​", False),
])
def test_blank_matches_python_strip(spark, value, blank):
    got = spark.createDataFrame([(value,)], "v string").select(is_blank("v")).first()[0]
    assert got is blank
    if value is not None:
        assert (value.strip() == "") is blank


def test_whitespace_set_is_exactly_python_strip():
    every = {chr(i) for i in range(0x110000) if chr(i).strip() == ""}
    assert set(WHITESPACE) == every


@pytest.mark.parametrize("text,ok", [
    ("0", True), ("-3.25", True), ("18.98", True), ("1.", False), (".5", False), ("1e5", False),
    (" 1", False), ("", False), (None, False), ("--1", False),
])
def test_decimal_is_strict(spark, text, ok):
    assert spark.createDataFrame([(text,)], "v string").select(is_decimal("v")).first()[0] is ok


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05 04:30", dt.datetime(2024, 1, 5, 4, 30)),
    ("2024-01-05T04:30:00", None),
    ("01/05/2024 04:30", None),
    ("2024-02-30 01:00", None),
    ("2024-01-01 24:00", None),
    ("2024-01-05 04:30 ", None),
    (None, None),
])
def test_quarter_time_is_exact(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_quarter_time("v")).first()[0]
    assert got == expected


def test_leak_rate_default_keeps_other_text(spark):
    df = lines_df(spark, [
        line(Current_Leak_Rate=None, line_no=2), line(Current_Leak_Rate="\t", line_no=3),
        line(Current_Leak_Rate=" 3.5", line_no=4), line(Current_Leak_Rate="7.5", line_no=5),
    ])
    got = {r.line_no: r.Current_Leak_Rate for r in fill_leak_rate(df).collect()}
    assert got == {2: "0.0", 3: "0.0", 4: " 3.5", 5: "7.5"}


def test_drop_incomplete_required_and_optional(spark):
    rows = [
        line(line_no=2),
        line(line_no=3, Register_Number=""),
        line(line_no=4, Current_Leak_Start_Date="\xa0"),
        line(line_no=5, Meter_ID="\xa0"),
        line(line_no=6, Signal_Strength=None),
        line(line_no=7, Flow="0"),
        line(line_no=8, Flow="-2"),
        line(line_no=9, Location_Name="Bldg 1   "),
        line(line_no=10, Battery_Level="\t"),
    ]
    kept = drop_incomplete(fill_leak_rate(lines_df(spark, rows)))
    got = {r.line_no: r.Location_Name for r in kept.collect()}
    assert set(got) == {2, 3, 4, 7, 8, 9}
    assert got[9] == "Bldg 1   "


def test_rejection_reason_first_failure_wins(spark):
    rows = [
        line(line_no=2),
        line(line_no=3, Meter_ID="", Flow="abc"),
        line(line_no=4, Flow="1,5"),
        line(line_no=5, Flow_Time="2024-01-02T10:15:00"),
        line(line_no=6, Account_ID=" ", Signal_Strength=""),
        line(line_no=7, Flow_Time=""),
        # a repeated line (landed twice) is reported once
        line(line_no=4, Flow="1,5"),
    ]
    got = {(r.line_no, r.reason, r.column) for r in rejected_lines(lines_df(spark, rows)).collect()}
    assert got == {
        (3, "blank", "Meter_ID"), (4, "bad_flow", None), (5, "bad_time", "Flow_Time"),
        (6, "blank", "Account_ID"), (7, "blank", "Flow_Time"),
    }


def test_clean_lines_types_and_unparseable_leak_start(spark):
    rows = [line(line_no=2, Current_Leak_Start_Date="soon", Current_Leak_Rate="", Flow="-0.25"),
            line(line_no=3, Current_Leak_Start_Date="2024-01-01 21:30", Current_Leak_Rate="4.4")]
    got = {r.line_no: r for r in clean_lines(lines_df(spark, rows)).collect()}
    assert got[2].Current_Leak_Start_Date is None and got[2].Current_Leak_Rate == 0.0 and got[2].Flow == -0.25
    assert got[3].Current_Leak_Start_Date == dt.datetime(2024, 1, 1, 21, 30) and got[3].Current_Leak_Rate == 4.4
    assert got[3].Flow_Time == dt.datetime(2024, 1, 2, 10, 15)


def test_conform_never_raises_and_keeps_rows(spark):
    rows = [line(line_no=2, Flow="x", Flow_Time="bad", Current_Leak_Rate="N/A"), line(line_no=2)]
    out = conform_readings(lines_df(spark, rows))
    got = out.collect()
    assert len(got) == 2
    bad = [r for r in got if r.Flow is None][0]
    assert bad.Flow_Time is None and bad.Current_Leak_Rate is None
    assert dict(out.dtypes)["Flow_Time"] == "timestamp_ntz"


def test_cleaning_plan_stays_in_the_jvm(spark, sf001, capsys):
    from rillet.sources.tables import read_lines

    clean_lines(read_lines(spark, sf001)).select(F.col("Flow"), F.col("Meter_ID")).explain(mode="formatted")
    plan = capsys.readouterr().out
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert "WholeStageCodegen" in plan or "ColumnarToRow" in plan
