"""Landing cleaned reports under their staged file names.

Each export is published under a landing key (portal, file_name): weekly
exports share one rolling name, monthly ones carry their start date and full
reloads use one fixed name.  A landing replaces everything earlier under the
same key.  Landing exports one at a time in request order therefore leaves,
per key, exactly the lines of the latest done export; the job computes that
winner per key from the (small) export table and writes all keys in one pass
with dynamic partition overwrite, so keys absent from the batch keep their
folders untouched.  Every landed key also gets its export's header as line 1
without values, so that a landing without a clean line still replaces the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.clean import drop_incomplete, fill_leak_rate
from rillet.plans.joins import bounded
from rillet.schemas import LINE_ID_COLUMNS, READING_COLUMNS

LANDING_KEY = ["portal", "file_name"]

# Number of the header line in every report; its lines start after it.
HEADER_LINE = 1


def latest_landing(exports: DataFrame) -> DataFrame:
    """Per landing key, the done export requested last (ties: larger export_id)."""
    done = exports.where(F.col("final_state") == "done")
    g = done.groupBy(*LANDING_KEY).agg(F.max_by("export_id", F.struct("requested_at", "export_id")).alias("export_id"))
    return g.select("export_id", *LANDING_KEY)


def land_reports(spark: SparkSession, lines: DataFrame, exports: DataFrame, area: str) -> None:
    """Publish the cleaned lines of each key's latest done export into ``area``, one folder per key."""
    winners = bounded(latest_landing(exports))
    # Only the winning exports' lines are kept before copies are collapsed;
    # copies are identical, so a hash distinct keeps one of each.
    landed = lines.join(winners.select("export_id"), "export_id", "left_semi").distinct()
    content = drop_incomplete(fill_leak_rate(landed))
    out = content.join(winners, "export_id", "inner").select(*LANDING_KEY, *LINE_ID_COLUMNS, *READING_COLUMNS)
    headers = winners.select(
        *LANDING_KEY, "export_id", F.lit(HEADER_LINE).alias("line_no"), *[F.lit(None).cast("string").alias(c) for c in READING_COLUMNS]
    )
    out = out.unionByName(headers)
    (
        out.hint("rebalance", *LANDING_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LANDING_KEY)
        .parquet(area)
    )


def read_landed(spark: SparkSession, area: str) -> DataFrame:
    """The lines that are landed in ``area``, with their landing key."""
    lines = spark.read.parquet(area).where(F.col("line_no") > HEADER_LINE)
    return lines.select(*LANDING_KEY, F.col("export_id").cast("long"), F.col("line_no").cast("int"), *READING_COLUMNS)
