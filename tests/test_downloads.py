"""Downloaded reports: parsing whatever the service sent, and loading it; all reports are made up for the tests."""

import datetime as dt

from rillet.plans.downloads import load_downloads
from rillet.schemas import READING_COLUMNS
from rillet.sources.downloaded_reports import report_records

READING = {
    "Account_ID": "A", "Register_Number": "", "Meter_ID": "m", "Location_Name": "Hall", "Endpoint_SN": "e", "Flow": "1.5",
    "Flow_Unit": "Gallons", "Flow_Time": "2024-03-20 10:15", "Encoder_Read": "7", "Meter_SN": "s", "Register_Resolution": "1",
    "Endpoint_Status": "OK", "Battery_Level": "Good", "Signal_Strength": "Good", "Current_Leak_Start_Date": "", "Current_Leak_Rate": " ",
}


def _report(*readings, columns=READING_COLUMNS, end="\r\n"):
    def quoted(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text

    return end.join([", ".join(columns), *(",".join(quoted((READING | r)[c]) for c in columns) for r in readings)]) + end


def _values(body):
    return [dict(zip(READING_COLUMNS, r[3:])) for r in report_records(body) if not r[1]]


def test_fields_keep_their_text_in_any_order_of_columns():
    names = ["a, b", 'the "old" hall', "two\r\nlines", "two\nlines", " lone\rreturn ", "plain"]
    for columns in (READING_COLUMNS, READING_COLUMNS[::-1]):
        for end in ("\n", "\r\n", "\n\n", "\r\n\r\n"):
            got = _values(_report(*({"Location_Name": n} for n in names), columns=columns, end=end))
            assert [r["Location_Name"] for r in got] == names
            assert all(r["Register_Number"] is None and r["Current_Leak_Rate"] == " " for r in got)
    assert _values(_report({}).replace("Hall", "a\rb"))[0]["Location_Name"] == "a\rb"


def test_what_is_no_report_or_no_record_is_told_apart():
    assert [r[:3] for r in report_records(None)] == [r[:3] for r in report_records("\r\n")] == [(0, "report", None)]
    assert [r[:3] for r in report_records('{"message": "expired"}\nmore')] == [(0, "report", '{"message": "expired"}')]
    assert [r[1] for r in report_records(_report({}, columns=READING_COLUMNS[1:]))] == ["report"]
    assert list(report_records(_report())) == []
    broken = _report({}, {}) + "one,two\r\n" + ",".join("x" * 17) + '\r\nA,"breaks off, he'
    assert [r[:3] for r in report_records(broken)] == [
        (1, None, None), (2, None, None), (3, "record", "one,two"), (4, "record", ",".join("x" * 17)), (5, "record", 'A,"breaks off, he'),
    ]


def test_loads_keep_the_latest_reading_and_repeat_without_a_change(spark, scratch):
    table = f"{scratch}/readings"
    day = dt.datetime(2024, 4, 1)
    other = {"Flow_Time": "2024-03-21 00:00"}
    first = [
        (1, day, _report({"Flow": "1"}, {"Flow": "2"}, other, {"Flow": "n/a"}, {"Meter_ID": " "}) + "short,line\n"),
        (2, day, _report({"Flow": "3"})), (3, day, "<html>error</html>"), (4, day, None),
    ]
    later = [(0, day + dt.timedelta(1), _report({"Flow": "4"})), (9, day - dt.timedelta(1), _report({"Flow": "5"}, other | {"Flow": "6"}))]

    def load(rows):
        load_downloads(spark, spark.createDataFrame(rows, "download_id long, fetched_at timestamp, body string"), table)
        return {name: sorted(map(str, spark.read.parquet(table + name).collect())) for name in ("", "-malformed", "-quarantine", "-rejected-reports")}

    def flows():
        return {str(r.Flow_Time)[:10]: (r.Flow, r.download_id, r.Current_Leak_Rate) for r in spark.read.parquet(table).collect()}

    once = load(first)
    assert flows() == {"2024-03-20": (3.0, 2, 0.0), "2024-03-21": (1.5, 1, 0.0)}
    assert [len(v) for v in once.values()] == [2, 1, 2, 2]
    assert load(first) == once
    load(later)
    assert flows() == {"2024-03-20": (4.0, 0, 0.0), "2024-03-21": (1.5, 1, 0.0)}
