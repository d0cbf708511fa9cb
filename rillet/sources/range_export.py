"""Distributed range-export scan: one input partition per date window.

For each window the task submits an export request (accepted with HTTP 200 or
202 and a ``statusUrl``), polls the status until its ``state`` is ``done``
(then reading ``reportUrl``), downloads the headed CSV report and yields its
reading lines, binding fields by header name.  Windows are independent, so
they run in parallel across executors.

What a query needs goes into the request: the columns of the schema it reads with, the
unit and resolution of its options and, with the option ``push_filters`` and the setting
``spark.sql.python.filterPushdown.enabled``, its filters on ``export_id`` and ``Flow_Time``.  A report is parsed as it arrives and
passed on in Arrow batches, so no task holds a whole one.

The network is behind a *transport* with two methods,
``submit(params) -> (status, text)`` and ``get(url) -> (status, text)``, built
on the executor by a zero-argument factory.  The HTTP transport reads its
credentials from environment variables named in the options, so no secret
appears in a plan or a log.  Polling is bounded: a window whose export is not
done after ``max_polls`` polls, or whose request or download fails, raises an
error naming the window, so no window is left out unnoticed.  A task that
is retried starts its window again from the request, which the service
treats as a new export.
"""

from __future__ import annotations

import csv
import io
import json
import time

import datetime as dt
from collections.abc import Iterator
from itertools import islice

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

READING_COLUMNS = [
    "Account_ID", "Register_Number", "Meter_ID", "Location_Name", "Endpoint_SN", "Flow", "Flow_Unit",
    "Flow_Time", "Encoder_Read", "Meter_SN", "Register_Resolution", "Endpoint_Status", "Battery_Level",
    "Signal_Strength", "Current_Leak_Start_Date", "Current_Leak_Rate",
]

SCHEMA_DDL = ", ".join(f"{c} string" for c in READING_COLUMNS) + ", export_id bigint, line_no int"


LINE_COLUMNS = ("export_id", "line_no")

BATCH_ROWS = 10_000


class ExportFailed(RuntimeError):
    """An export request, poll or download for one window did not succeed."""


class WindowPartition(InputPartition):
    def __init__(self, export_id: int, start: str, end: str):
        super().__init__(export_id)
        self.export_id = export_id
        self.start = start
        self.end = end


def request_params(start: str, end: str, columns=READING_COLUMNS, resolution="quarter_hourly", unit="Gallons"):
    """The form fields of one range-export request."""
    return {
        "Start_Date": start,
        "End_Date": end,
        "Resolution": resolution,
        "Unit": unit,
        "Header_Columns": ",".join(columns),
    }


def _json(text):
    try:
        return json.loads(text) if text else None
    except ValueError:
        return None


def fetch_window(transport, part: WindowPartition, max_polls: int, poll_seconds: float, download_retries: int, **asked):
    """Run submit, poll and download for one window; return the CSV text, or its lines if the transport has a ``download``.

    ``asked`` are the columns, resolution and unit of the request.
    """
    status, text = transport.submit(request_params(part.start, part.end, **asked))
    reply = _json(text)
    if status not in (200, 202) or not reply or "statusUrl" not in reply:
        raise ExportFailed(f"window {part.start}..{part.end}: request refused with HTTP {status}")
    status_url = reply["statusUrl"]
    report_url = None
    for _ in range(max_polls):
        status, text = transport.get(status_url)
        if status != 200:
            raise ExportFailed(f"window {part.start}..{part.end}: status poll failed with HTTP {status}")
        reply = _json(text)
        if reply and reply.get("state") == "done":
            report_url = reply.get("reportUrl")
            break
        if reply and reply.get("state") in ("failed", "expired"):
            raise ExportFailed(f"window {part.start}..{part.end}: export {reply.get('state')}")
        if poll_seconds:
            time.sleep(poll_seconds)
    if not report_url:
        raise ExportFailed(f"window {part.start}..{part.end}: not done after {max_polls} polls")
    for _ in range(download_retries + 1):
        status, text = getattr(transport, "download", transport.get)(report_url)
        if status == 200:
            return text
        if status < 500:
            break
    raise ExportFailed(f"window {part.start}..{part.end}: download failed with HTTP {status}")


def report_rows(text, export_id: int, columns=READING_COLUMNS):
    """Rows of a headed CSV report (text or lines), bound by header name, with their line numbers in the report."""
    reader = csv.reader(io.StringIO(text, newline="") if isinstance(text, str) else text)
    header = next(reader, None)
    if header is None:
        return
    names = [h.strip(" ") for h in header]
    index = {n: i for i, n in enumerate(names)}
    missing = [c for c in columns if c not in index]
    if missing:
        raise ExportFailed(f"export {export_id}: report lacks columns {missing}")
    for line_no, fields in enumerate(reader, start=2):
        if len(fields) != len(names):
            raise ExportFailed(f"export {export_id}: line {line_no} has {len(fields)} fields, header has {len(names)}")
        yield tuple(fields[index[c]] if fields[index[c]] != "" else None for c in columns) + (export_id, line_no)


def _day(text) -> str | None:
    """The day that an ISO time starts with."""
    try:
        return str(dt.date.fromisoformat(str(text)[:10]))
    except ValueError:
        return None


class RangeExportReader(DataSourceReader):
    def __init__(self, options, transport_factory, schema):
        self.names = schema.names
        self.asked = {"columns": [n for n in self.names if n not in LINE_COLUMNS] or ["Flow_Time"]}
        self.asked |= {name: options[name] for name in ("resolution", "unit") if name in options}
        self.windows = json.loads(options["windows"])
        self.max_polls = int(options.get("max_polls", "240"))
        self.poll_seconds = float(options.get("poll_seconds", "15"))
        self.download_retries = int(options.get("download_retries", "2"))
        self.transport_factory = transport_factory

    def partitions(self):
        return [WindowPartition(int(w["export_id"]), w["start"], w["end"]) for w in self.windows]

    def read(self, partition: WindowPartition) -> Iterator:
        """The rows of one window in batches."""
        import pyarrow as pa

        transport = self.transport_factory(partition.export_id)
        text = fetch_window(transport, partition, self.max_polls, self.poll_seconds, self.download_retries, **self.asked)
        rows, columns = report_rows(text, partition.export_id, self.asked["columns"]), [*self.asked["columns"], *LINE_COLUMNS]
        types = {"export_id": pa.int64(), "line_no": pa.int32()}
        while batch := list(islice(rows, BATCH_ROWS)):
            values = dict(zip(columns, zip(*batch)))
            yield pa.RecordBatch.from_arrays([pa.array(values[n], types.get(n, pa.string())) for n in self.names], self.names)


class FilteringRangeExportReader(RangeExportReader):
    """A reader that lets the query's filters narrow the requests; Spark accepts it only with filter pushdown enabled."""

    def pushFilters(self, filters):
        """Leaves out windows that the filters rule out, and asks for no earlier or later days than they need.

        Spark applies all filters again.  An upper bound counts only with a lower one, since
        a few times come in another form that sorts before any year.
        """
        first = last = None
        for f in filters:
            name, value = getattr(f, "attribute", None), getattr(f, "value", None)
            if name == ("export_id",) and isinstance(f, (EqualTo, In)):
                wanted = set(value if isinstance(f, In) else [value])
                self.windows = [w for w in self.windows if int(w["export_id"]) in wanted]
            elif name == ("Flow_Time",) and isinstance(f, (GreaterThan, GreaterThanOrEqual)):
                first = max(first or "", _day(value) or "") or None
            elif name == ("Flow_Time",) and isinstance(f, (LessThan, LessThanOrEqual)) and _day(value):
                last = min(last or "9999", str(dt.date.fromisoformat(_day(value)) + dt.timedelta(days=1)))
        if first:
            clipped = [w | {"start": max(w["start"], first), "end": min(w["end"], last or w["end"])} for w in self.windows]
            self.windows = [w for w in clipped if w["start"] < w["end"]]
        return filters


def range_export_source(transport_factory, name: str = "range_export"):
    """A DataSource class whose windows are fetched through ``transport_factory(export_id)``.

    Register it with ``spark.dataSource.register(...)`` and read with
    ``spark.read.format(name).option("windows", json_list).load()``, where each
    window is ``{"export_id": n, "start": "yyyy-MM-dd", "end": "yyyy-MM-dd"}``.  With
    ``.schema(...)`` only its columns are requested; all are text but export_id and line_no.
    """

    class RangeExport(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return SCHEMA_DDL

        def reader(self, schema):
            filtering = self.options.get("push_filters", "false") == "true"
            return (FilteringRangeExportReader if filtering else RangeExportReader)(self.options, transport_factory, schema)

    return RangeExport


class HttpTransport:
    """Basic-auth HTTP transport; credentials come from environment variables on the executor."""

    def __init__(self, base_url: str, submit_path: str, user_env: str, password_env: str, timeout: float = 60):
        import os

        self.base_url = base_url.rstrip("/")
        self.submit_url = self.base_url + submit_path
        self.auth = (os.environ[user_env], os.environ[password_env])
        self.timeout = timeout

    def _open(self, req, with_login=True, lines=False):
        import base64
        import urllib.error
        import urllib.request

        if with_login:
            token = base64.b64encode(f"{self.auth[0]}:{self.auth[1]}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            if lines:  # closed once the last line is read
                resp = urllib.request.urlopen(req, timeout=self.timeout)
                return resp.status, io.TextIOWrapper(resp, "utf-8", newline="")
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    def submit(self, params):
        import urllib.parse
        import urllib.request

        data = urllib.parse.urlencode(params).encode()
        req = urllib.request.Request(self.submit_url, data=data, method="POST")
        req.add_header("Content-Type", "application/x-www-form-urlencoded")
        return self._open(req)

    def get(self, url, lines=False):
        """Fetch a URL from a reply; the login goes to the configured host only."""
        import urllib.parse
        import urllib.request

        full = urllib.parse.urljoin(self.base_url + "/", url)
        trusted = urllib.parse.urlsplit(full)[:2] == urllib.parse.urlsplit(self.base_url)[:2]
        return self._open(urllib.request.Request(full, method="GET"), with_login=trusted, lines=lines)

    def download(self, url):
        """Fetch a report line by line."""
        return self.get(url, lines=True)
