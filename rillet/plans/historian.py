"""Historian jobs: tag records from readings, metadata enrichment, row index, low/high branches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import parse_decimal
from rillet.functions.time import local_to_utc
from rillet.operators.clean import clean_lines, clean_text_lines
from rillet.operators.dedup import latest_per_key, with_recency
from rillet.operators.historian import (
    DIAGNOSTIC_COLUMNS,
    aggregate_low_high as aggregate_branches,
    branch_totals,
    collect_branches as concat_branches,
    conform_to_shape,
    enrich_with_metadata as enrich,
    map_to_historian as to_narrow,
    tag_metadata,
    tag_name,
)
from rillet.operators.index import add_row_index as index_rows
from rillet.plans.common import loaded, utc_sql, with_loaded_sql
from rillet.plans.joins import bounded
from rillet.schemas import METADATA_COLUMNS, READING_COLUMNS
from rillet.session import checkpoint_root, scratch_path
from rillet.sources.tables import read_exports, read_lines, read_table

PLANT_ID = "PLANT01"
QUALITY = "GOOD"
TIME_ZONE = "America/New_York"
DATA_LOAD_DATE = dt.date(2024, 4, 1)


def map_to_historian(spark: SparkSession, base: str) -> DataFrame:
    """Every clean line (no deduplication) as a narrow historian record."""
    return to_narrow(clean_text_lines(read_lines(spark, base)), PLANT_ID, QUALITY, TIME_ZONE, DATA_LOAD_DATE)


def enrich_with_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Narrow records of every clean line with the asset metadata of their tag attached."""
    return enrich(map_to_historian(spark, base), read_table(spark, base, "asset_tags"))


def add_row_index(spark: SparkSession, base: str) -> DataFrame:
    """The loaded readings with a dense 0-based index by Flow_Time, Account_ID, Location_Name."""
    return index_rows(loaded(spark, base), ["Flow_Time", "Account_ID", "Location_Name"])


def aggregate_low_high(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines split into register branches, summed per tag and time, latest diagnostics."""
    typed = with_recency(clean_lines(read_lines(spark, base)), read_exports(spark, base))
    return aggregate_branches(typed)


def _stored_totals(spark: SparkSession, base: str) -> DataFrame:
    """Branch totals of all clean lines, summed once for the jobs that read each branch on its own."""
    checkpoint_root(spark)
    return branch_totals(clean_lines(read_lines(spark, base))).checkpoint()


def collect_branches(spark: SparkSession, base: str) -> DataFrame:
    """Low-branch rows followed by high-branch rows, tag, time and summed value, duplicates kept."""
    totals = _stored_totals(spark, base)
    low = totals.where(F.col("branch") == "low").select("ITEMFQN", "BUSINESS_DATE", "VALUE")
    high = totals.where(F.col("branch") == "high").select("ITEMFQN", "BUSINESS_DATE", "VALUE")
    return concat_branches(low, high)


def historian_low_high(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the low and high branch totals as separate narrow tables and return both.

    Each branch table has the narrow record's columns (tag, time, value, the
    constant plant, quality and load date) plus ``n_rows``.
    """
    path = path or scratch_path(spark, "historian-branches")
    totals = _stored_totals(spark, base)
    extra = dict(PLANT_ID=F.lit(PLANT_ID), QUALITY=F.lit(QUALITY), DATA_LOAD_DATE=F.lit(DATA_LOAD_DATE))
    for branch in ("low", "high"):
        b = totals.where(F.col("branch") == branch).withColumns(extra)
        conform_to_shape(b, "narrow", keep=["n_rows"]).write.mode("overwrite").parquet(f"{path}/{branch}")
    parts = [
        spark.read.parquet(f"{path}/{b}").select(F.lit(b).alias("branch"), "ITEMFQN", "BUSINESS_DATE", "VALUE", "n_rows")
        for b in ("low", "high")
    ]
    return parts[0].unionByName(parts[1])


def historian_load(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Loaded readings as indexed wide historian records, written to a table.

    The index orders by BUSINESS_DATE, ITEMFQN, then Meter_ID; metadata comes
    from the tag's row with the smallest Lineage, then Notes.
    """
    table = table or scratch_path(spark, "historian")
    from rillet.plans.common import LEAK_TEXT

    readings = loaded(spark, base, keep=[f"text_{c}" for c in LEAK_TEXT])
    t = F.col("Flow_Time")
    narrow = readings.select(
        t.alias("BUSINESS_DATE"),
        F.lit(PLANT_ID).alias("PLANT_ID"),
        F.lit(QUALITY).alias("QUALITY"),
        F.col("Location_Name").alias("SHORT_NAME"),
        local_to_utc(t, TIME_ZONE).cast("string").alias("UTC"),
        F.col("Flow").alias("VALUE"),
        F.lit(DATA_LOAD_DATE).alias("DATA_LOAD_DATE"),
        tag_name().alias("ITEMFQN"),
        *[F.col(f"text_{c}" if f"text_{c}" in readings.columns else c).alias(f"_{c}_") for c in DIAGNOSTIC_COLUMNS],
        "Meter_ID",
    )
    meta = bounded(tag_metadata(read_table(spark, base, "asset_tags"), prefer=("Lineage", "Notes")).withColumnRenamed("ITEMFQN", "_tag"))
    # The narrow rows are sorted and numbered; each has one row of metadata at most.
    indexed = index_rows(narrow, ["BUSINESS_DATE", "ITEMFQN", "Meter_ID"])
    wide = indexed.join(meta, F.col("ITEMFQN") == F.col("_tag"), "left").drop("_tag")
    conform_to_shape(wide, "indexed_wide").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(
        "index", "BUSINESS_DATE", "PLANT_ID", "QUALITY", "SHORT_NAME", "VALUE", "DATA_LOAD_DATE", "ITEMFQN",
        "Equipment_Type", "Utility_Type", "Lineage", "Property_ID", "Notes",
    )


def valid_historian_records(records: DataFrame, patterns: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` historian records delivered as text.

    A record is valid when both dates fit the declared patterns (or ``patterns``) and its value
    is a plain decimal.  Valid ones are typed; invalid ones keep their text.
    """
    text = records.select("*", F.struct(*records.columns).alias("_text"), parse_decimal("VALUE").alias("_value")).withColumn("VALUE", F.col("_value"))
    typed = conform_to_shape(text, "narrow", keep=["record_id", "_text"], patterns=patterns)
    # A NULL in any of the three leaves the record invalid.
    valid = F.col("BUSINESS_DATE").isNotNull() & F.col("DATA_LOAD_DATE").isNotNull() & F.col("VALUE").isNotNull()
    return typed.where(valid).drop("_text"), typed.where(~valid).select("_text.*")


def historian_reconciliation(
    spark: SparkSession, base: str, quarantine: str | None = None, patterns: dict[str, str] | None = None
) -> DataFrame:
    """Where the historian and the readings table disagree, for every tag that the historian holds.

    Invalid historian records are written to ``quarantine``, by default a new table.
    """
    valid, invalid = valid_historian_records(read_table(spark, base, "historian_records"), patterns)
    invalid.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "historian-quarantine"))
    held = latest_per_key(valid, key=["ITEMFQN", "BUSINESS_DATE"], order=["DATA_LOAD_DATE", "record_id"], values=["VALUE"])
    tags = bounded(valid.select("ITEMFQN").distinct())
    readings = loaded(spark, base).select(tag_name().alias("ITEMFQN"), F.col("Flow_Time").alias("BUSINESS_DATE"), F.col("Flow").alias("reading_value"))
    both = held.withColumnRenamed("VALUE", "historian_value").join(readings.join(tags, "ITEMFQN", "left_semi"), ["ITEMFQN", "BUSINESS_DATE"], "full")
    status = (
        F.when(F.col("historian_value").isNull(), "missing").when(F.col("reading_value").isNull(), "extra")
        .when(F.col("historian_value") != F.col("reading_value"), "differs")
    )
    return both.select("ITEMFQN", "BUSINESS_DATE", status.alias("status"), "historian_value", "reading_value").where("status IS NOT NULL")


def unmatched_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags of loaded readings without a metadata row; case_only when one matches ignoring case."""
    tags = loaded(spark, base).groupBy(tag_name().alias("ITEMFQN")).agg(F.count(F.lit(1)).alias("n_rows"))
    meta = read_table(spark, base, "asset_tags").select("ITEMFQN").distinct()
    missing = tags.join(meta, "ITEMFQN", "left_anti")
    lower = bounded(meta.select(F.lower("ITEMFQN").alias("_low")).distinct())
    j = missing.join(lower, F.lower("ITEMFQN") == F.col("_low"), "left")
    return j.select("ITEMFQN", "n_rows", F.col("_low").isNotNull().alias("case_only"))


def tag_metadata_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Tags with several metadata rows and the sorted names of the columns that disagree.

    A column disagrees when its values are not all equal, NULL counting as a
    value of its own; min, max and a NULL count per column decide this without
    distinct aggregates.
    """
    tags = read_table(spark, base, "asset_tags")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in METADATA_COLUMNS:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_nn_{c}")]
    g = tags.groupBy("ITEMFQN").agg(*aggs).where(F.col("n_rows") >= 2)

    def differs(c):
        some_null = F.col(f"_nn_{c}") < F.col("n_rows")
        some_value = F.col(f"_nn_{c}") > 0
        return (some_null & some_value) | (F.col(f"_mn_{c}") != F.col(f"_mx_{c}"))

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(METADATA_COLUMNS)]))
    return g.select("ITEMFQN", "n_rows", names.alias("differing"))


AGGREGATE_LOW_HIGH_SQL = with_loaded_sql("""
SELECT CASE WHEN Register_Number = '2' THEN 'high' ELSE 'low' END AS branch, Account_ID || '.' || Location_Name AS ITEMFQN,
  Flow_Time AS BUSINESS_DATE, sum(Flow) AS VALUE,
  arg_max(Location_Name, (requested_at, export_id, line_no)) AS SHORT_NAME,
  arg_max(Encoder_Read, (requested_at, export_id, line_no)) AS _Encoder_Read_,
  arg_max(Endpoint_Status, (requested_at, export_id, line_no)) AS _Endpoint_Status_,
  arg_max(Battery_Level, (requested_at, export_id, line_no)) AS _Battery_Level_,
  arg_max(Meter_SN, (requested_at, export_id, line_no)) AS _Meter_SN_
FROM clean_lines GROUP BY 1, 2, 3
""")

HISTORIAN_LOW_HIGH_SQL = with_loaded_sql("""
SELECT CASE WHEN Register_Number = '2' THEN 'high' ELSE 'low' END AS branch, Account_ID || '.' || Location_Name AS ITEMFQN,
  Flow_Time AS BUSINESS_DATE, sum(Flow) AS VALUE, count(*) AS n_rows
FROM clean_lines GROUP BY 1, 2, 3
""")

COLLECT_BRANCHES_SQL = with_loaded_sql("""
SELECT Account_ID || '.' || Location_Name AS ITEMFQN, Flow_Time AS BUSINESS_DATE, sum(Flow) AS VALUE
FROM clean_lines GROUP BY CASE WHEN Register_Number = '2' THEN 'high' ELSE 'low' END, 1, 2
""")

ADD_ROW_INDEX_SQL = with_loaded_sql(f"""
SELECT row_number() OVER (ORDER BY Flow_Time, Account_ID, Location_Name) - 1 AS index, {', '.join(READING_COLUMNS)} FROM loaded
""")

UNMATCHED_TAGS_SQL = with_loaded_sql("""
WITH t AS (SELECT Account_ID || '.' || Location_Name AS ITEMFQN, count(*) AS n_rows FROM loaded GROUP BY 1)
SELECT t.ITEMFQN, t.n_rows, EXISTS (SELECT 1 FROM asset_tags a WHERE lower(a.ITEMFQN) = lower(t.ITEMFQN)) AS case_only
FROM t WHERE NOT EXISTS (SELECT 1 FROM asset_tags a WHERE a.ITEMFQN = t.ITEMFQN)
""")


_DIAG_SQL = ", ".join(f"{c} AS _{c}_" for c in DIAGNOSTIC_COLUMNS)
_META_SQL = ", ".join(f"m.{c}" for c in METADATA_COLUMNS)


def _narrow_sql(source: str, time: str, value: str) -> str:
    return (
        f"SELECT {time} AS BUSINESS_DATE, 'PLANT01' AS PLANT_ID, 'GOOD' AS QUALITY, Location_Name AS SHORT_NAME, "
        f"strftime({utc_sql(time, chr(39) + 'America/New_York' + chr(39))}, '%Y-%m-%d %H:%M:%S') AS UTC, "
        f"{value} AS VALUE, DATE '2024-04-01' AS DATA_LOAD_DATE, Account_ID || '.' || Location_Name AS ITEMFQN, "
        f"{_DIAG_SQL} FROM {source}"
    )


MAP_TO_HISTORIAN_SQL = with_loaded_sql(_narrow_sql(
    "clean_text", "strptime(Flow_Time, '%Y-%m-%d %H:%M')", "CAST(Flow AS DOUBLE)"
))


def _tag_pick_sql(order: str) -> str:
    return f"""tag_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ITEMFQN ORDER BY {order}) AS rn FROM asset_tags)
  WHERE rn = 1)"""


ENRICH_WITH_METADATA_SQL = with_loaded_sql(
    "WITH " + _tag_pick_sql("Lineage NULLS LAST, Notes NULLS LAST, Description_1 NULLS LAST, GEO_Code NULLS LAST")
    + ",\nnarrow AS (" + _narrow_sql("clean_text", "strptime(Flow_Time, '%Y-%m-%d %H:%M')", "CAST(Flow AS DOUBLE)") + ")\n"
    + f"SELECT n.* EXCLUDE (_Meter_SN_), {_META_SQL} FROM narrow n LEFT JOIN tag_pick m ON n.ITEMFQN = m.ITEMFQN"
)

HISTORIAN_LOAD_SQL = with_loaded_sql(
    "WITH " + _tag_pick_sql("Lineage NULLS LAST, Notes NULLS LAST") + """
SELECT row_number() OVER (ORDER BY l.Flow_Time, l.Account_ID || '.' || l.Location_Name, l.Meter_ID) - 1 AS index,
  l.Flow_Time AS BUSINESS_DATE, 'PLANT01' AS PLANT_ID, 'GOOD' AS QUALITY, l.Location_Name AS SHORT_NAME, l.Flow AS VALUE,
  DATE '2024-04-01' AS DATA_LOAD_DATE, l.Account_ID || '.' || l.Location_Name AS ITEMFQN,
  m.Equipment_Type, m.Utility_Type, m.Lineage, m.Property_ID, m.Notes
FROM loaded l LEFT JOIN tag_pick m ON l.Account_ID || '.' || l.Location_Name = m.ITEMFQN
""")


def _differs_sql(c: str) -> str:
    return f"(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END) > 1"


TAG_METADATA_CONFLICTS_SQL = (
    "SELECT ITEMFQN, count(*) AS n_rows, list_filter(["
    + ", ".join(f"CASE WHEN {_differs_sql(c)} THEN '{c}' END" for c in sorted(METADATA_COLUMNS))
    + "], lambda x: x IS NOT NULL) AS differing FROM asset_tags GROUP BY 1 HAVING count(*) >= 2"
)

HISTORIAN_RECONCILIATION_SQL = with_loaded_sql("""
WITH valid AS (
  SELECT record_id, ITEMFQN, CAST(VALUE AS DOUBLE) AS v, try_strptime(BUSINESS_DATE, '%m/%d/%Y %H:%M') AS t, try_strptime(DATA_LOAD_DATE, '%d-%m-%Y') AS d
  FROM historian_records
  WHERE regexp_full_match(VALUE, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(BUSINESS_DATE, '[0-9]{2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
    AND regexp_full_match(DATA_LOAD_DATE, '[0-9]{2}-[0-9]{2}-[0-9]{4}')),
held AS (SELECT * FROM valid WHERE t IS NOT NULL AND d IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY ITEMFQN, t ORDER BY d DESC, record_id DESC) = 1),
r AS (SELECT Account_ID || '.' || Location_Name AS tag, Flow_Time, Flow FROM loaded WHERE tag IN (SELECT ITEMFQN FROM held))
SELECT coalesce(ITEMFQN, tag) AS ITEMFQN, coalesce(t, Flow_Time) AS BUSINESS_DATE,
  CASE WHEN v IS NULL THEN 'missing' WHEN Flow IS NULL THEN 'extra' ELSE 'differs' END AS status, v AS historian_value, Flow AS reading_value
FROM held FULL JOIN r ON ITEMFQN = tag AND t = Flow_Time WHERE v IS DISTINCT FROM Flow
""")
