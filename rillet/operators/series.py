"""Ordered-series window steps that stay balanced when one entity holds much of the data.

A window partitioned by an entity alone (``lag``, ``lead`` or a running sum
over a meter's readings) puts the entity's whole history into one window
partition, hence one task.  A shared or placeholder id can hold a large share
of all rows, so these steps run the window per *slice* of an entity: a
coarse bucket of the first ordering column (a day of readings by default)
that never splits rows out of order.  Each task then holds one entity-slice.

Rows at the edge of a slice take what lies across the edge from a second,
per-entity window over edge rows only (two per slice), or, for running sums,
from per-slice totals.  Both hold a few rows per slice, which stays small
whatever the number of readings.  The results equal those of the plain
per-entity window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def with_neighbours(
    df: DataFrame,
    entity,
    order: Sequence[str],
    cols: Sequence[str],
    slice_by: Column,
    prev: bool = True,
    nxt: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: ``c`` of the previous and next row of the same entity.

    Rows of an entity are ordered by ``order`` (ties must not occur, as with
    any ``lag``/``lead``).  ``slice_by`` must be non-decreasing along that
    order, for example the date of a leading timestamp.  The first row of an
    entity has NULL ``prev_*`` values and its last row NULL ``next_*``.
    """
    entity, order, cols = _names(entity), list(order), list(cols)
    w = Window.partitionBy(*entity, SLICE).orderBy(*order)
    inner = df.withColumn(SLICE, slice_by).select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in cols],
    )
    # The first and last rows of every slice, ordered per entity: the row
    # before a slice's first row is the previous slice's last row, and the
    # row after a slice's last row is the next slice's first row.
    we = Window.partitionBy(*entity).orderBy(*order)
    edges = inner.where(F.col("_first") | F.col("_last")).select(
        "*",
        *[F.lag(c).over(we).alias(f"_elag_{c}") for c in cols],
        *[F.lead(c).over(we).alias(f"_elead_{c}") for c in cols],
    )

    def finish(part: DataFrame, at_edges: bool) -> DataFrame:
        out = [F.col(c) for c in df.columns]
        if prev:
            out += [
                (F.when(F.col("_first"), F.col(f"_elag_{c}")).otherwise(F.col(f"_lag_{c}")) if at_edges else F.col(f"_lag_{c}"))
                .alias(f"prev_{c}")
                for c in cols
            ]
        if nxt:
            out += [
                (F.when(F.col("_last"), F.col(f"_elead_{c}")).otherwise(F.col(f"_lead_{c}")) if at_edges else F.col(f"_lead_{c}"))
                .alias(f"next_{c}")
                for c in cols
            ]
        return part.select(*out)

    interior = inner.where(~F.col("_first") & ~F.col("_last"))
    return finish(interior, False).unionByName(finish(edges, True))


def with_running_sum(
    df: DataFrame,
    entity,
    order: Sequence[str],
    value: Column,
    slice_by: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the entity's rows up to and including this one.

    Within a slice the sum is a running window; each slice adds the total of
    the entity's earlier slices, taken from per-slice totals (a hash
    aggregate, combined on the map side).  Entity and slice values must not
    be NULL.
    """
    entity, order = _names(entity), list(order)
    sliced = df.withColumn(SLICE, slice_by).withColumn("_v", value)
    part = [*entity, SLICE]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = sliced.withColumn("_local", F.sum("_v").over(w))
    totals = sliced.groupBy(*part).agg(F.sum("_v").alias("_total"))
    ws = Window.partitionBy(*entity).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_total").over(ws), F.lit(0)).alias("_offset"))
    joined = inner.join(offsets, part, "left")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(out))
