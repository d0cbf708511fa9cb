"""Session helpers: a tuned SparkSession for local runs and scratch locations.

Jobs that write intermediate tables (landed files, stream checkpoints, merge
targets of a one-off run) put them under the session's checkpoint directory,
which on a cluster names a shared, fault-tolerant file system.  A local session
without one gets a fresh temporary folder; a cluster session without one is an
error, because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "rillet") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Lines that one task of a shuffle sorts or aggregates, and bytes of compressed lines that one scan
# task reads (about a million lines).  Both fit a task's share of memory, so that neither spills.
LINES_PER_TASK = 500_000
SCAN_BYTES = 16 * 1024 * 1024

# Java compiles no method of more bytecode than this and interprets it for every row instead.
COMPILED_METHOD_BYTES = 8_000


def fit_tasks(lines: DataFrame) -> DataFrame:
    """Has the session cut work over ``lines`` into more tasks, not larger ones, as they grow; returns them.

    Adaptive execution puts small shuffle partitions together again, so small inputs keep few tasks.
    The checks of a line's many columns together make methods too long for Java to compile, so
    Spark is told to cut these into shorter ones.
    """
    conf = lines.sparkSession.conf
    partitions = max(int(conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    conf.set("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES))
    return lines


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a shared, fault-tolerant folder on a cluster"
        )
    sc.setCheckpointDir(conf_dir or tempfile.mkdtemp(prefix="rillet-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint directory for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored_by_columns(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new Parquet folder and read back: cuts its lineage, in less room than a checkpoint of whole rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
