"""Read the landed tables of a load: reading lines, export requests and lookups.

``base`` is a folder holding one Parquet dataset per table
(``meter_readings.parquet``, ``report_exports.parquet`` and so on).  Reading
lines are read with their declared all-text schema, so a file that carries
extra columns or typed values does not change what the jobs see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.schemas import RAW_LINE_SCHEMA, REPORT_EXPORTS_SCHEMA
from rillet.session import fit_tasks


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw reading lines (16 text columns plus export_id, line_no), as landed."""
    return fit_tasks(spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(base, "meter_readings")))


def read_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export requests, one row per export_id."""
    return spark.read.schema(REPORT_EXPORTS_SCHEMA).parquet(table_path(base, "report_exports"))
