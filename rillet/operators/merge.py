"""Keyed upsert of readings: the two arms of a merge and a stored, date-partitioned table.

Keys match by plain equality: case-sensitive, untrimmed, and a NULL key never
matches.  The update is unconditional: a matched target row takes every payload
value of the source row, NULLs and defaults included.  Nothing is deleted.

The stored table is Parquet partitioned by ``reading_date``.  An upsert reads
only the dates the source touches (the time is part of the key, so a match
never crosses dates), merges them and rewrites just those partitions with dynamic
partition overwrite; every other date keeps its files.  The key hashes of a small batch are
broadcast to the stored rows; a large one, or one laid out by date, meets them in one full outer
join by date, whose result is written as it is.  The
write is not atomic across partitions, so one writer at a time should own a table, and a failed run is repaired by running it again: the
merge is idempotent.

Other writes use a rebalance hint on the date column: adaptive execution splits a
date that holds a large share of the rows over several tasks and packs small
dates together, so files stay evenly sized without one task per date.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rillet.plans.joins import BROADCAST_ROW_LIMIT
from rillet.schemas import KEY_COLUMNS
from rillet.session import LINES_PER_TASK, stored_by_columns

PARTITION_COLUMN = "reading_date"


def _payload(df: DataFrame, key) -> list[str]:
    return [c for c in df.columns if c not in key]


def merge_update_matched(target: DataFrame, source: DataFrame, key=KEY_COLUMNS) -> DataFrame:
    """Each target row whose key has a source row, with the source's payload.

    A key present twice in the target yields two updated rows.  The source must
    hold at most one row per key (deduplicate it first).
    """
    key = list(key)
    return target.select(*key).join(source, key, "inner").select(*source.columns)


def merge_insert_new(target: DataFrame, source: DataFrame, key=KEY_COLUMNS) -> DataFrame:
    """Source rows whose key has no target row (a NULL key never matches, so it is inserted)."""
    key = list(key)
    return source.join(target.select(*key), key, "left_anti").select(*source.columns)


def merge_upsert(target: DataFrame, source: DataFrame, key=KEY_COLUMNS, newer=None, counts: Observation | None = None) -> DataFrame:
    """Apply both merge arms in one full outer join on ``key``.

    Matched target rows take the source row, unmatched target rows stay and
    source-only keys are inserted.  With ``newer`` (a list of recency columns
    present on both sides) a matched row takes the source only when the
    source's recency tuple is at least the target's, which makes the result
    independent of the order in which batches arrive.

    ``counts`` observes how many source rows are ``inserted``, ``updated`` (another value in a column
    that is neither key nor recency) and ``unchanged``, as the merge runs.
    """
    key = list(key)
    cols = target.columns
    missing = [c for c in cols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    payload = [c for c in cols if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in payload], F.lit(True).alias("_t"))
    s = source.select(*key, *[F.col(c).alias(f"_s_{c}") for c in payload], F.lit(True).alias("_s"))
    j = t.join(s, key, "full")
    if counts is not None:
        compared = [c for c in payload if c not in (newer or ())]
        old, new = (F.struct(*[F.col(f"{side}{c}").alias(c) for c in compared]) for side in ("_t_", "_s_"))
        matched, same = F.col("_t").isNotNull() & F.col("_s").isNotNull(), old.eqNullSafe(new)
        j = j.observe(
            counts, F.count_if(F.col("_t").isNull()).alias("inserted"),
            F.count_if(matched & ~same).alias("updated"), F.count_if(matched & same).alias("unchanged"),
        )
    take_source = F.col("_s").isNotNull()
    if newer:
        tgt = F.struct(*[F.col(f"_t_{c}") for c in newer])
        src = F.struct(*[F.col(f"_s_{c}") for c in newer])
        take_source = take_source & (F.col("_t").isNull() | (src >= tgt))
    return j.select(
        *[F.col(c) for c in key],
        *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in payload],
    ).select(*cols)


def merge_small_source(target: DataFrame, source: DataFrame, key=KEY_COLUMNS, newer=None, counts: Observation | None = None) -> DataFrame:
    """``merge_upsert`` for a source with few rows: most of the target is read where it lies, not shuffled.

    Hashes of the source's keys are broadcast.  Only target rows with one of these hashes can
    match, so only they are merged; the result is stored, as the target's files may be replaced next.
    """
    hashed = target.withColumn("_hash", F.xxhash64(*key))
    hashes = F.broadcast(source.select(F.xxhash64(*key).alias("_hash")))
    near, rest = (hashed.join(hashes, "_hash", how).select(*target.columns) for how in ("left_semi", "left_anti"))
    return rest.unionByName(merge_upsert(near, source, key, newer, counts=counts).checkpoint())


@contextmanager
def joined_as_laid_out(spark: SparkSession):
    """Lets joins that run inside keep sides that are laid out alike by some of the join's keys."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def merge_by_day(target: DataFrame, source: DataFrame, key=KEY_COLUMNS, newer=None, counts: Observation | None = None) -> DataFrame:
    """``merge_upsert`` for many rows with a ``reading_date``, laid out to be written by date as they are.

    Both sides are shuffled by date and, where dates hold many rows, by part of a date.  Rows that lie
    together stay together that way, so they also take less room.  Run within
    ``joined_as_laid_out``, the merge shuffles nothing else.
    """
    key, days = list(key), source.select(PARTITION_COLUMN).distinct().count()
    parts = -(-(target.count() + source.count()) // (max(days, 1) * LINES_PER_TASK)) or 1
    part = F.pmod(F.hash(*(key[:-1] or key)), F.lit(parts))
    dealt = [df.withColumn("_part", part).repartition(PARTITION_COLUMN, "_part") for df in (target, source)]
    return merge_upsert(*dealt, [PARTITION_COLUMN, "_part", *key], newer, counts=counts).drop("_part")


def with_reading_date(df: DataFrame, time_col: str = "Flow_Time") -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(time_col)))


def stored_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored table at ``path`` read with ``schema``, or None when there is none yet.

    Resolving a Parquet path lists it, so a missing table fails here without
    running a job.  Any other failure is raised, since taking it for a missing table
    would overwrite stored rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, key, partition: str | None = None) -> None:
    """Append ``rows`` whose ``key`` the table at ``path`` lacks, so a repeated append changes nothing.

    With ``partition`` the table is partitioned by that column, and only the
    partitions that ``rows`` touches are compared.
    """
    stored = stored_table(spark, path, rows.schema)
    if stored is not None:
        if partition:
            parts = [r[0] for r in rows.select(partition).distinct().collect()]
            stored = stored.where(F.col(partition).isin(parts))
        rows = rows.join(stored.select(*key), list(key), "left_anti")
    if partition:
        # One task writes a partition's rows, so a batch of many partitions leaves one file in each.
        rows.repartition(partition).write.mode("append").partitionBy(partition).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def upsert_into_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    key=KEY_COLUMNS,
    newer=None,
    by_day: bool = False,
    counts: Observation | None = None,
) -> list | None:
    """Upsert ``source`` (one row per key, with ``reading_date``) into the table at ``path``.

    Only the partitions of dates present in the source are read and rewritten.
    A missing table is created.  Merging the same source again changes nothing.
    With ``by_day`` the source is laid out by date already, and a new table is written as it is.
    ``counts`` observes what a merge with stored rows changes, as in ``merge_upsert``.
    Returns the source's dates, or None for all dates of a table just created.
    """
    dates = None
    stored = stored_table(spark, path, source.schema)
    if stored is None:
        merged = source if by_day else source.hint("rebalance", PARTITION_COLUMN)
    else:
        # Cut the batch's lineage by storing it: it is read twice
        # (its dates, then the merge) and must not be recomputed after an
        # executor is lost while the target's partitions are being replaced.
        # Whole loads are stored by columns, which takes far less disk than a checkpoint.
        source = stored_by_columns(source, "batch") if by_day else source.checkpoint(eager=True)
        # Distinct dates of one batch: bounded by the days its exports cover.
        dates = [r[0] for r in source.select(PARTITION_COLUMN).distinct().collect()]
        if not dates:
            return dates
        target = stored.where(F.col(PARTITION_COLUMN).isin(dates)).select(*source.columns)
        if not by_day and source.count() <= BROADCAST_ROW_LIMIT:
            merged = merge_small_source(target, source, key, newer=newer, counts=counts).hint("rebalance", PARTITION_COLUMN)
        else:
            merged = merge_by_day(target, source, key, newer=newer, counts=counts)
    with joined_as_laid_out(spark):
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(path)
        )
    return dates
