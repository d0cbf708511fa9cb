"""A dense, zero-based row index under a total order, computed without a single-partition window.

The rows are range-partitioned and sorted by the order columns (Spark samples
the keys to balance the ranges), and the sorted result is checkpointed so that
its partitions are fixed.  One small job counts the rows of each partition;
the running sum of those counts (one row per partition) gives each
partition's first index, and a row's index is that offset plus its position
within the partition.  This is the DataFrame form of ``zipWithIndex``: two
passes over the data and no task ever holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.plans.joins import bounded


def add_row_index(df: DataFrame, order, name: str = "index") -> DataFrame:
    """Prepend ``name`` (BIGINT, 0..n-1) to ``df`` in the order of ``order`` columns.

    The order should be total (unique); rows that tie get distinct indexes in
    an unspecified order.  Requires a checkpoint directory on the session.
    """
    placed = df.orderBy(*order).select(F.struct(*df.columns).alias("row")).checkpoint()
    placed = placed.select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")).select(
        F.col("part").alias("start_part"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id")).alias("shift")
    )
    return placed.join(bounded(starts), F.col("part") == F.col("start_part")).select((F.col("id") + F.col("shift")).alias(name), "row.*")
