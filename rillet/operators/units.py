"""Flow units: conversion to gallons by a per-unit factor table.

The factor table is tiny (one row per unit), so it is broadcast after a size
check.  Units compare exactly, case included.  A unit missing from the table
is an error for a conversion that must not produce NULL, and a NULL factor in
the lenient form used by the consumption reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.joins import bounded


def _factors(factors: DataFrame) -> DataFrame:
    return bounded(factors.select(F.col("Flow_Unit").alias("_unit"), F.col("gallons_per_unit").alias("_gpu")))


def with_gallons(readings: DataFrame, factors: DataFrame, out: str = "gallons") -> DataFrame:
    """Add ``out`` = Flow x gallons_per_unit of the exactly equal unit (NULL when unknown)."""
    j = readings.join(_factors(factors), F.col("Flow_Unit") == F.col("_unit"), "left")
    return j.withColumn(out, F.col("Flow") * F.col("_gpu")).drop("_unit", "_gpu")


def flow_to_gallons(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Convert Flow to gallons and set Flow_Unit to 'Gallons'; keep the old unit as original_unit.

    A unit absent from the factor table makes the job fail with an error
    naming the unit rather than producing a NULL flow.
    """
    j = readings.join(_factors(factors), F.col("Flow_Unit") == F.col("_unit"), "left")
    factor = F.when(
        F.col("_unit").isNotNull(), F.col("_gpu")
    ).otherwise(
        F.raise_error(F.concat(F.lit("no gallons factor for flow unit: "), F.coalesce(F.col("Flow_Unit"), F.lit("NULL"))))
    )
    return (
        j.withColumn("original_unit", F.col("Flow_Unit"))
        .withColumn("Flow", F.col("Flow") * factor.cast("double"))
        .withColumn("Flow_Unit", F.lit("Gallons"))
        .drop("_unit", "_gpu")
    )
