"""Session settings that jobs on whole texts rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import checkpoint_root, scratch_path

# Rows that travel to a Python worker at once.  Texts can be long, and a worker holds
# a batch several times over while it converts it.
BATCH_ROWS = 1_000

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Limits Arrow batches to ``BATCH_ROWS`` rows and makes sure that there is a checkpoint folder."""
    rows = int(spark.conf.get(_ROWS))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(_ROWS, str(BATCH_ROWS))
    checkpoint_root(spark)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a new Parquet table in the checkpoint folder: compact, and read by column."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
