"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Largest number of rows a dimension-like side may have to be broadcast.  Export
# requests, unit factors, tag metadata and window lists are far below it even
# for years of history across thousands of portals.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest measured size, in bytes, of a side to be broadcast.  Every executor
# holds one copy as a hashed relation, so the bound is kept well inside an
# executor's memory whatever the width of the rows.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Per-value bookkeeping of a row in a hashed relation (null bits and offsets).
_SLOT_BYTES = 8

_FIXED = {
    BooleanType: 1, ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8, FloatType: 4,
    DoubleType: 8, DateType: 4, TimestampType: 8, TimestampNTZType: 8, DecimalType: 16,
}


def _value_bytes(name: str, data_type: DataType) -> Column:
    """Bytes one value of a column takes: text and binary by length, nested values by their JSON text."""
    c = F.col(f"`{name}`")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return F.lit(_FIXED.get(type(data_type), 8))


def measured_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """``(rows, bytes)`` of at most ``max_rows + 1`` rows of ``df``, in one capped pass."""
    fields = df.schema.fields
    width = sum((_value_bytes(f.name, f.dataType) for f in fields), F.lit(_SLOT_BYTES * (len(fields) + 1)))
    row = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width.cast("long")), F.lit(0)).alias("b")
    ).first()
    return int(row["n"]), int(row["b"])


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``.

    The check reads at most ``max_rows + 1`` rows of the (small) side and sums
    their value sizes, so it never scans more than that many rows.  Beyond
    either limit the join is left to the planner, which shuffles both sides
    by the key.
    """
    n, size = measured_size(df, max_rows)
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
