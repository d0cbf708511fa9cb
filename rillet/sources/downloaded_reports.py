"""Reports kept as the service sent them: one text per download, parsed into records.

A download is normally CSV text with a header, but it can also be an error page, lack a
column or break off in its last record.  A report is one value of a table, so each is
parsed where it lies, and its records leave in batches of bounded size.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.schemas import READING_COLUMNS

BATCH_RECORDS = 10_000

# A carriage return within a line is text, but the CSV parser would end the record there.
_LONE_RETURN = re.compile(r"\r(?!\n|\Z)")
_STAND_IN = "\ufdd0"  # a code point that no text uses

REPORT, RECORD = "report", "record"


def report_records(body: str | None) -> Iterator[tuple]:
    """``(record_no, rejected, text, *values)`` of a report; the header is record 0.

    ``values`` follow ``READING_COLUMNS``, whatever the order in the header; an empty field is
    None.  A header that doesn't name exactly these columns rejects the whole report:
    it yields one tuple with ``rejected`` "report" and the text of the header.  A record
    with missing or surplus fields has ``rejected`` "record" and its text.
    Empty lines are no records.
    """
    csv.field_size_limit(sys.maxsize)
    read = []

    def lines():
        for line in io.StringIO(_LONE_RETURN.sub(_STAND_IN, body or ""), newline="\n"):
            read.append(line)
            yield line

    def as_sent(text):
        return text.replace(_STAND_IN, "\r")

    nothing = [None] * len(READING_COLUMNS)
    places, number = None, 0
    for fields in csv.reader(lines()):
        text = as_sent("".join(read)).rstrip("\r\n")
        read.clear()
        if not fields:
            continue
        if places is None:
            names = [name.strip(" ") for name in fields]
            if sorted(names) != sorted(READING_COLUMNS):
                yield 0, REPORT, text, *nothing
                return
            places = [names.index(column) for column in READING_COLUMNS]
            continue
        number += 1
        if len(fields) == len(places):
            yield number, None, None, *(as_sent(fields[at]) or None for at in places)
        else:
            yield number, RECORD, text, *nothing
    if places is None:
        yield 0, REPORT, None, *nothing


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["download_id", "fetched_at", "record_no", "rejected", "text", *READING_COLUMNS]
    types = [pa.int32()] + [pa.string()] * (len(names) - 3)
    for batch in batches:
        download_id, fetched_at, body = batch.columns
        for row in range(batch.num_rows):
            for records in batched(report_records(body[row].as_py()), BATCH_RECORDS):
                known = [pa.repeat(column[row], len(records)) for column in (download_id, fetched_at)]
                yield pa.RecordBatch.from_arrays(known + [pa.array(v, t) for v, t in zip(zip(*records), types)], names)


def downloaded_records(downloads: DataFrame) -> DataFrame:
    """The records of all reports in ``download_id, fetched_at, body``, with the columns of ``report_records`` after the first two."""
    rows = downloads.select("download_id", "fetched_at", "body")
    known = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    columns = ", ".join(f"{c} string" for c in READING_COLUMNS)
    return rows.mapInArrow(_parse, f"{known}, record_no int, rejected string, text string, {columns}")
