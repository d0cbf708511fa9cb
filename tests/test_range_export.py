"""The range-export protocol against a made-up in-memory service."""

import json

import pytest
from pyspark import cloudpickle

import rillet.sources.range_export as rx
from rillet.schemas import READING_COLUMNS

CSV = ",".join(READING_COLUMNS) + "\r\n" + ",".join(["v"] * 15 + [""]) + "\r\n"


class FakeService:
    """Made-up replies: a scripted list of (status, body) per step."""

    def __init__(self, submit, polls, downloads):
        self.submit_replies, self.poll_replies, self.download_replies = list(submit), list(polls), list(downloads)

    def submit(self, params):
        assert params["Resolution"] == "quarter_hourly" and params["Unit"] == "Gallons"
        return self.submit_replies.pop(0)

    def get(self, url):
        if url.endswith(".csv"):
            return self.download_replies.pop(0)
        return self.poll_replies.pop(0)


OK_SUBMIT = [(202, json.dumps({"statusUrl": "/v2/status/1"}))]
DONE = (200, json.dumps({"state": "done", "reportUrl": "/v2/reports/1.csv"}))
RUNNING = (200, json.dumps({"state": "running", "progress": 10}))
PART = rx.WindowPartition(1, "2024-01-01", "2024-01-08")


def test_immediately_done():
    text = rx.fetch_window(FakeService(OK_SUBMIT, [DONE], [(200, CSV)]), PART, 5, 0, 0)
    rows = list(rx.report_rows(text, 1))
    assert len(rows) == 1 and rows[0][-2:] == (1, 2) and rows[0][15] is None


def test_pending_then_done_and_truncated_reply():
    svc = FakeService(OK_SUBMIT, [RUNNING, (200, '{"state": "runn'), DONE], [(503, ""), (200, CSV)])
    assert rx.fetch_window(svc, PART, 5, 0, 1) == CSV


def test_never_done_is_bounded():
    with pytest.raises(rx.ExportFailed, match="not done after 3 polls"):
        rx.fetch_window(FakeService(OK_SUBMIT, [RUNNING] * 3, []), PART, 3, 0, 0)


@pytest.mark.parametrize("submit,polls,downloads", [
    ([(401, "denied")], [], []),
    (OK_SUBMIT, [(500, "<html>error</html>")], []),
    (OK_SUBMIT, [DONE], [(503, ""), (503, "")]),
    (OK_SUBMIT, [(200, json.dumps({"state": "expired"}))], []),
])
def test_error_statuses_raise(submit, polls, downloads):
    with pytest.raises(rx.ExportFailed):
        rx.fetch_window(FakeService(submit, polls, downloads), PART, 5, 0, 1)


def test_long_line_is_an_error():
    with pytest.raises(rx.ExportFailed, match="fields"):
        list(rx.report_rows(",".join(READING_COLUMNS) + "\r\na,b\r\n", 1))


class AskedService:
    """Made-up service that answers with what it was asked for."""

    def submit(self, params):
        self.params = params
        return OK_SUBMIT[0]

    def get(self, url):
        return DONE

    def download(self, url):
        p = self.params
        values = {"Flow_Time": f"{p['Start_Date']} 00:00", "Flow": p["End_Date"], "Flow_Unit": p["Unit"], "Meter_ID": p["Resolution"]}
        names = p["Header_Columns"].split(",")
        return 200, iter([",".join(names) + "\r\n", ",".join(values[n] for n in names) + "\r\n"])


def test_columns_options_and_filters_reach_the_request(spark):
    cloudpickle.register_pickle_by_value(rx)
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["x"]))
    spark.dataSource.register(rx.range_export_source(lambda export_id: AskedService(), name="range_export_asked"))
    windows = [{"export_id": i, "start": f"2024-0{i}-01", "end": f"2024-0{i + 1}-01"} for i in (1, 2, 3, 4)]
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        reader = spark.read.format("range_export_asked").option("windows", json.dumps(windows)).option("unit", "CCF").option("resolution", "hourly").option("push_filters", "true")
        df = reader.schema("Flow string, Flow_Unit string, export_id bigint, Meter_ID string, Flow_Time string").load()
        got = df.where("Flow_Time >= '2024-02-10 00:00' AND Flow_Time < '2024-03-05 12:00'").orderBy("export_id").collect()
        assert [tuple(r) for r in got] == [("2024-03-01", "CCF", 2, "hourly", "2024-02-10 00:00"), ("2024-03-06", "CCF", 3, "hourly", "2024-03-01 00:00")]
        one = df.where("export_id = 4")
        assert one.rdd.getNumPartitions() == 1 and one.count() == 1
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def _service(export_id):
    return FakeService(OK_SUBMIT, [RUNNING, DONE], [(200, CSV)])


def test_scan_runs_one_partition_per_window(spark):
    cloudpickle.register_pickle_by_value(rx)
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["x"]))
    spark.dataSource.register(rx.range_export_source(_service, name="range_export_test"))
    windows = [{"export_id": i, "start": "2024-01-01", "end": "2024-01-08"} for i in (1, 2, 3)]
    df = spark.read.format("range_export_test").option("windows", json.dumps(windows)).option("poll_seconds", "0").load()
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.export_id for r in df.collect()) == [1, 2, 3]
