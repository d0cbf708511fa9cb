"""Historian records: readings as tagged time-series records, asset metadata, low/high branches.

A historian tag (``ITEMFQN``) is the account and location joined by a dot.
The narrow record carries the tag, the time, the value, the time in UTC and
the reading's device diagnostics as text; the wide record drops the meter
serial and appends 29 asset-metadata columns looked up by tag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import parse_decimal, parse_quarter_time
from rillet.functions.time import local_to_utc, parse_time
from rillet.plans.joins import bounded
from rillet.schemas import METADATA_COLUMNS, SHAPES

# Reading columns carried into the narrow record as _Name_ diagnostics, in record order.
DIAGNOSTIC_COLUMNS = [
    "Encoder_Read",
    "Register_Resolution",
    "Endpoint_Status",
    "Battery_Level",
    "Signal_Strength",
    "Current_Leak_Start_Date",
    "Current_Leak_Rate",
    "Register_Number",
    "Meter_SN",
]


def tag_name(account="Account_ID", location="Location_Name"):
    """The historian tag of a reading: account and location joined by a dot."""
    return F.concat(F.col(account), F.lit("."), F.col(location))


def conform_to_shape(df: DataFrame, shape, keep=(), patterns: dict[str, str] | None = None) -> DataFrame:
    """Order and cast ``df`` to a declared shape: missing columns become NULL, extras are dropped.

    ``shape`` is a StructType or the name of one of the declared shapes
    (narrow, indexed_narrow, wide, indexed_wide, reading).  Casts use
    ``try_cast`` so an unparseable value becomes NULL instead of failing.  Text dates are
    parsed by the pattern that the shape declares for them, or by the column's entry in ``patterns``.
    Columns named in ``keep`` follow the declared ones unchanged.
    """
    schema = SHAPES[shape] if isinstance(shape, str) else shape
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            src = dict(df.dtypes)[f.name]
            pattern = (patterns or {}).get(f.name, f.metadata.get("pattern"))
            if src == f.dataType.simpleString():
                cols.append(F.col(f.name).alias(f.name, metadata=f.metadata))
            elif src == "string" and pattern:
                cols.append(parse_time(f.name, pattern).cast(f.dataType).alias(f.name, metadata=f.metadata))
            else:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name, metadata=f.metadata))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata))
    return df.select(*cols, *keep)


def map_to_historian(
    text_lines: DataFrame,
    plant_id: str = "PLANT01",
    quality: str = "GOOD",
    tz: str = "America/New_York",
    as_of: dt.date = dt.date(2024, 4, 1),
) -> DataFrame:
    """Narrow historian records from clean reading lines still in text form.

    ``BUSINESS_DATE`` is the parsed Flow_Time and ``VALUE`` the parsed Flow;
    ``UTC`` is Flow_Time read as local time in ``tz``, formatted
    ``yyyy-MM-dd HH:mm:ss``; each ``_Name_`` column is the line's text.
    """
    t = parse_quarter_time("Flow_Time")
    return text_lines.select(
        t.alias("BUSINESS_DATE"),
        F.lit(plant_id).alias("PLANT_ID"),
        F.lit(quality).alias("QUALITY"),
        F.col("Location_Name").alias("SHORT_NAME"),
        local_to_utc(t, tz).cast("string").alias("UTC"),
        parse_decimal("Flow").alias("VALUE"),
        F.lit(as_of).alias("DATA_LOAD_DATE"),
        tag_name().alias("ITEMFQN"),
        *[F.col(c).alias(f"_{c}_") for c in DIAGNOSTIC_COLUMNS],
    )


def _nulls_last(cols):
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def tag_metadata(tags: DataFrame, prefer=("Lineage", "Notes", "Description_1", "GEO_Code")) -> DataFrame:
    """One metadata row per ITEMFQN: among duplicates, the smallest by ``prefer`` (NULLs last)."""
    g = tags.groupBy("ITEMFQN").agg(
        F.min_by(F.struct(*METADATA_COLUMNS), _nulls_last(prefer)).alias("_m")
    )
    return g.select("ITEMFQN", *[F.col(f"_m.{c}").alias(c) for c in METADATA_COLUMNS])


def enrich_with_metadata(narrow: DataFrame, tags: DataFrame, prefer=("Lineage", "Notes", "Description_1", "GEO_Code")) -> DataFrame:
    """Wide records: narrow records without _Meter_SN_ plus the tag's 29 metadata columns.

    Records whose tag has no metadata keep NULL metadata.  Tag metadata is a
    dimension table (one row per tag) and is broadcast after a size check.
    """
    meta = bounded(tag_metadata(tags, prefer).withColumnRenamed("ITEMFQN", "_tag"))
    j = narrow.drop("_Meter_SN_").join(meta, F.col("ITEMFQN") == F.col("_tag"), "left")
    return conform_to_shape(j, "wide")


def branch_of(register="Register_Number"):
    """'high' for register '2' exactly, 'low' for everything else (NULL and blank included)."""
    return F.when(F.coalesce(F.col(register) == "2", F.lit(False)), F.lit("high")).otherwise(F.lit("low"))


def aggregate_low_high(typed_lines: DataFrame, order=("requested_at", "export_id", "line_no")) -> DataFrame:
    """Per branch, tag and time: summed Flow and diagnostics of the most recent line."""
    df = typed_lines.withColumn("branch", branch_of()).withColumn("ITEMFQN", tag_name())
    g = df.groupBy("branch", "ITEMFQN", F.col("Flow_Time").alias("BUSINESS_DATE")).agg(
        F.sum("Flow").alias("VALUE"),
        F.max_by(
            F.struct("Location_Name", "Encoder_Read", "Endpoint_Status", "Battery_Level", "Meter_SN"),
            F.struct(*order),
        ).alias("_l"),
    )
    return g.select(
        "branch", "ITEMFQN", "BUSINESS_DATE", "VALUE",
        F.col("_l.Location_Name").alias("SHORT_NAME"),
        F.col("_l.Encoder_Read").alias("_Encoder_Read_"),
        F.col("_l.Endpoint_Status").alias("_Endpoint_Status_"),
        F.col("_l.Battery_Level").alias("_Battery_Level_"),
        F.col("_l.Meter_SN").alias("_Meter_SN_"),
    )


def branch_totals(typed_lines: DataFrame) -> DataFrame:
    """Per branch, tag and time: summed Flow and the number of lines."""
    df = typed_lines.withColumn("branch", branch_of()).withColumn("ITEMFQN", tag_name())
    return df.groupBy("branch", "ITEMFQN", F.col("Flow_Time").alias("BUSINESS_DATE")).agg(
        F.sum("Flow").alias("VALUE"), F.count(F.lit(1)).alias("n_rows")
    )


def collect_branches(*branches: DataFrame) -> DataFrame:
    """Concatenate narrow branch tables in the given order, keeping duplicates."""
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
