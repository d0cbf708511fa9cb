"""Properties of loading: brute-force agreement, partition independence, idempotence, windows.

Lines are generated from small value pools so keys collide, blanks and
malformed values occur, and some lines belong to an export with no request
row.  Lines equal in (export_id, line_no) are exact copies, as landed data
promises.
"""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from rillet.operators.clean import clean_lines, clean_text_lines, fill_leak_rate, rejected_lines, with_rejection
from rillet.operators.dedup import latest_per_key, loaded_readings, with_recency
from rillet.operators.merge import merge_upsert
from rillet.operators.windows import monthly_windows, monthly_windows_inclusive, weekly_windows
from rillet.schemas import KEY_COLUMNS, RAW_LINE_SCHEMA, READING_COLUMNS, REQUIRED_COLUMNS
from tests.helpers import exports_df, line, lines_df

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

EXPORTS = [
    (1, dt.datetime(2024, 1, 8, 3, 0), "weekly", "2024-01-01", "2024-01-08", "done"),
    (2, dt.datetime(2024, 2, 2, 19, 0), "monthly", "2024-01-01", "2024-02-01", "done"),
    (3, dt.datetime(2024, 1, 8, 3, 0), "weekly", "2024-01-01", "2024-01-08", "done"),
]
REQUESTED = {e[0]: e[1] for e in EXPORTS}

# Made-up field values for the tests, including blanks and malformed text.
FIELDS = {
    "Account_ID": st.sampled_from(["A1", "A2", " ", None]),
    "Location_Name": st.sampled_from(["L1", "l1", "L1 ", "L2"]),
    "Flow_Time": st.sampled_from(["2024-01-02 10:15", "2024-01-02 10:30", "2024-01-03 00:00", "2024-13-01 00:00", "", "2024-01-02 10:15:00"]),
    "Flow": st.sampled_from(["1.5", "-2", "0", "abc", " 3", "", "7.25"]),
    "Meter_SN": st.sampled_from(["SN1", "SN2", " ", None]),
    "Current_Leak_Rate": st.sampled_from(["", "0.5", None, " "]),
}
ROW = st.fixed_dictionaries(FIELDS)
LINES = st.lists(st.tuples(st.sampled_from([1, 2, 3, 4]), ROW), min_size=1, max_size=25)


def _materialise(draw_lines, copies: int):
    rows = []
    for i, (export_id, values) in enumerate(draw_lines):
        rows.append(line(**{**values, "export_id": export_id, "line_no": i + 2}))
    return rows + rows[:copies]


def _blank(v) -> bool:
    return v is None or v.strip() == ""


def _clean(row: dict) -> bool:
    if any(_blank(row[c]) for c in REQUIRED_COLUMNS):
        return False
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", row["Flow"]):
        return False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", row["Flow_Time"]):
        return False
    try:
        dt.datetime.strptime(row["Flow_Time"], "%Y-%m-%d %H:%M")
    except ValueError:
        return False
    return True


def _brute_winners(rows) -> set:
    """(key, export_id, line_no) of the latest clean line per key, by a plain loop."""
    names = [f.name for f in RAW_LINE_SCHEMA.fields]
    best = {}
    for r in rows:
        d = dict(zip(names, r))
        if _blank(d["Current_Leak_Rate"]):
            d["Current_Leak_Rate"] = "0.0"
        if not _clean(d):
            continue
        key = (d["Account_ID"], d["Location_Name"], dt.datetime.strptime(d["Flow_Time"], "%Y-%m-%d %H:%M"))
        req = REQUESTED.get(d["export_id"])
        rank = (req is not None, req or dt.datetime.min, d["export_id"], d["line_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d["export_id"], d["line_no"])
    return {(k, v[1], v[2]) for k, v in best.items()}


def _winners(df) -> set:
    return {((r.Account_ID, r.Location_Name, r.Flow_Time), r.export_id, r.line_no) for r in df.collect()}


@SETTINGS
@given(drawn=LINES, copies=st.integers(0, 3))
def test_dedup_equals_a_brute_force_pick_whatever_the_partitioning(spark, drawn, copies):
    rows = _materialise(drawn, copies)
    exports = exports_df(spark, EXPORTS)
    want = _brute_winners(rows)
    for parts, order in [(1, rows), (4, list(reversed(rows)))]:
        lines = lines_df(spark, order).repartition(parts)
        got = loaded_readings(lines, exports, keep=["export_id", "line_no"])
        assert _winners(got) == want


@SETTINGS
@given(drawn=LINES)
def test_cleaning_is_idempotent(spark, drawn):
    lines = lines_df(spark, _materialise(drawn, 0))
    once = clean_text_lines(lines)
    twice = clean_text_lines(once)
    assert sorted(once.collect()) == sorted(twice.collect())


@SETTINGS
@given(target=LINES, source=LINES)
def test_merge_is_idempotent_and_keeps_keys_unique(spark, target, source):
    exports = exports_df(spark, EXPORTS)
    t = loaded_readings(lines_df(spark, _materialise(target, 0)), exports)
    s = loaded_readings(lines_df(spark, _materialise(source, 0)), exports)
    once = merge_upsert(t, s)
    twice = merge_upsert(once, s)
    a, b = once.collect(), twice.collect()
    assert sorted(a) == sorted(b)
    keys = [tuple(r[c] for c in KEY_COLUMNS) for r in a]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(windows=st.lists(LINES, min_size=1, max_size=3))
def test_one_pass_backfill_equals_merging_windows_in_order(spark, windows):
    """Windows loaded in one pass (later window wins) equal upserting them one by one."""
    exports = exports_df(spark, EXPORTS)
    batches = []
    all_rows = []
    for i, drawn in enumerate(windows):
        rows = [line(**{**v, "export_id": e, "line_no": 1000 * i + j + 2}) for j, (e, v) in enumerate(drawn)]
        all_rows += [(i, r) for r in rows]
        batches.append(loaded_readings(lines_df(spark, rows), exports))
    sequential = batches[0]
    for b in batches[1:]:
        sequential = merge_upsert(sequential, b)

    schema = T.StructType([*RAW_LINE_SCHEMA.fields, T.StructField("window_index", T.IntegerType())])
    tagged = spark.createDataFrame([(*r, i) for i, r in all_rows], schema)
    clean = with_recency(clean_lines(tagged), exports)
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]
    one_pass = latest_per_key(
        clean, order=["window_index", "requested_at", "export_id", "line_no"], values=values
    ).select(*READING_COLUMNS)
    assert sorted(one_pass.collect()) == sorted(sequential.select(*READING_COLUMNS).collect())


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(start=st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)), n=st.integers(0, 120))
def test_weekly_windows_cover_the_days_without_gaps(spark, start, n):
    w = [(r.window_start, r.window_end) for r in weekly_windows(spark, start, n).orderBy("window_start").collect()]
    assert len(w) == math.ceil(n / 7)
    if w:
        assert w[0][0] == start and w[-1][1] >= start + dt.timedelta(days=n)
    assert all(a[1] == b[0] for a, b in zip(w, w[1:]))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(start=st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)), n=st.integers(0, 15))
def test_monthly_windows_are_contiguous_and_stop_at_the_horizon(spark, start, n):
    w = [(r.window_start, r.window_end) for r in monthly_windows(spark, start, n).orderBy("window_start").collect()]
    wi = [(r.window_start, r.window_end) for r in monthly_windows_inclusive(spark, start, n).orderBy("window_start").collect()]
    assert all(a[1] == b[0] for a, b in zip(w, w[1:]))
    assert wi[: len(w)] == w and len(wi) - len(w) in (0, 1)
    horizon = _add_months(start, n)
    if n:
        assert w[0][0] == start
    assert all(a[0] < horizon for a in w)
    assert not w or _add_months(w[-1][0], 1) >= horizon
    assert all(a[0] <= horizon for a in wi) and (not wi or _add_months(wi[-1][0], 1) > horizon)


def _add_months(d: dt.date, k: int) -> dt.date:
    """Calendar month arithmetic that clamps to the last day of the month."""
    y, m = divmod(d.month - 1 + k, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


@SETTINGS
@given(drawn=LINES)
def test_clean_lines_are_exactly_those_without_a_rejection_reason(spark, drawn):
    lines = lines_df(spark, _materialise(drawn, 0))
    clean_ids = {(r.export_id, r.line_no) for r in clean_text_lines(lines).collect()}
    checked = with_rejection(fill_leak_rate(lines)).collect()
    assert clean_ids == {(r.export_id, r.line_no) for r in checked if r.reason is None}
    rejected = {(r.export_id, r.line_no, r.reason, r.column) for r in rejected_lines(lines).collect()}
    assert rejected == {(r.export_id, r.line_no, r.reason, r.column) for r in checked if r.reason is not None}
