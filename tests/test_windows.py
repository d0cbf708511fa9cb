"""Load windows: weekly coverage, monthly drift, the inclusive variant and window tagging."""

import datetime as dt

import pytest

from rillet.operators.windows import monthly_windows, monthly_windows_inclusive, tag_windows, weekly_windows


def _starts(df):
    return [r.window_start.isoformat() for r in df.collect()]


@pytest.mark.parametrize("start,n,expected", [
    ("2022-03-02", 7, ["2022-03-02"]),
    ("2025-02-05", 8, ["2025-02-05", "2025-02-12"]),
    ("2024-01-01", 0, []),
    ("2024-01-01", 91, [(dt.date(2024, 1, 1) + dt.timedelta(days=7 * i)).isoformat() for i in range(13)]),
])
def test_weekly(spark, start, n, expected):
    w = weekly_windows(spark, start, n)
    assert _starts(w) == expected
    for r in w.collect():
        assert (r.window_end - r.window_start).days == 7


@pytest.mark.parametrize("fn,start,n,expected", [
    (monthly_windows, "2024-05-01", 1, ["2024-05-01"]),
    (monthly_windows_inclusive, "2024-05-01", 1, ["2024-05-01", "2024-06-01"]),
    (monthly_windows_inclusive, "2024-05-01", 0, ["2024-05-01"]),
    (monthly_windows, "2024-05-01", 0, []),
    (monthly_windows, "2024-01-31", 2, ["2024-01-31", "2024-02-29", "2024-03-29"]),
    (monthly_windows_inclusive, "2024-01-31", 2, ["2024-01-31", "2024-02-29", "2024-03-29"]),
])
def test_monthly_drift(spark, fn, start, n, expected):
    w = fn(spark, start, n)
    assert _starts(w) == expected
    rows = w.collect()
    # windows are contiguous: each ends where the next starts
    for a, b in zip(rows, rows[1:]):
        assert a.window_end == b.window_start


def test_tag_windows(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 7, 23, 45),), (dt.datetime(2024, 1, 8, 0, 0),),
         (dt.datetime(2023, 12, 31, 23, 45),)],
        "t timestamp_ntz",
    )
    got = {r.t: r.w for r in tag_windows(df, weekly_windows(spark, "2024-01-01", 14), "t", "w").collect()}
    assert got[dt.datetime(2024, 1, 1)] == dt.date(2024, 1, 1)
    assert got[dt.datetime(2024, 1, 7, 23, 45)] == dt.date(2024, 1, 1)
    assert got[dt.datetime(2024, 1, 8)] == dt.date(2024, 1, 8)
    assert got[dt.datetime(2023, 12, 31, 23, 45)] is None


def test_negative_counts_are_errors(spark):
    with pytest.raises(ValueError):
        weekly_windows(spark, "2024-01-01", -1)
