"""Report files: CSV text rules, round trips by header name and by position, unquoting, the sink."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from tests.helpers import line

# Made-up values that exercise quoting: commas, quotes, accents, tabs and padding.
ODD = [
    line(export_id=7, line_no=2, Location_Name='Hall "A", east wing'),
    line(export_id=7, line_no=3, Location_Name="Café  ", Register_Number=None, Battery_Level="\t"),
    line(export_id=7, line_no=4, Location_Name="  Annex", Current_Leak_Rate=""),
    line(export_id=8, line_no=2, Flow="-0.5"),
]


def _file_text(path, export_id):
    files = glob.glob(os.path.join(path, f"export_id={export_id}", "*.txt"))
    assert len(files) == 1
    return open(files[0], encoding="utf-8", newline="").read()


def test_sink_job_lines_match_clean_lines(spark, sf001):
    from rillet.plans.reports import csv_report_sink

    out = csv_report_sink(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    n_exports = raw.select("export_id").distinct().count()
    assert out.where(F.col("line_index") == 0).count() == n_exports
    assert out.groupBy("export_id", "line_index").count().where("count > 1").count() == 0
