"""Historian shapes, mapping, enrichment and the dense row index."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.operators.historian import conform_to_shape, enrich_with_metadata, map_to_historian, tag_metadata
from rillet.operators.index import add_row_index
from rillet.plans import historian
from rillet.schemas import INDEXED_NARROW_SCHEMA, INDEXED_WIDE_SCHEMA, METADATA_COLUMNS, NARROW_SCHEMA, WIDE_SCHEMA
from tests.helpers import line, lines_df


def test_shape_widths():
    assert [len(s.fields) for s in (NARROW_SCHEMA, INDEXED_NARROW_SCHEMA, WIDE_SCHEMA, INDEXED_WIDE_SCHEMA)] == [17, 18, 45, 46]
    assert "_Meter_SN_" not in WIDE_SCHEMA.fieldNames()
    assert NARROW_SCHEMA["ITEMFQN"].metadata["length"] == 90


def test_conform_to_shape_adds_casts_and_drops(spark):
    df = spark.createDataFrame([("3", "x", "extra")], "Property_ID string, ITEMFQN string, junk string")
    out = conform_to_shape(df, "wide")
    assert out.columns == WIDE_SCHEMA.fieldNames()
    r = out.first()
    assert r.Property_ID == 3 and r.ITEMFQN == "x" and r.VALUE is None


def test_map_to_historian_utc_and_text(spark):
    rows = [line(Flow_Time="2024-03-10 02:30", Current_Leak_Rate="0.0", Current_Leak_Start_Date=""),
            line(Flow_Time="2024-01-15 12:00", line_no=3)]
    got = {r.BUSINESS_DATE: r for r in map_to_historian(lines_df(spark, rows)).collect()}
    spring = got[dt.datetime(2024, 3, 10, 2, 30)]
    assert spring.UTC == "2024-03-10 07:30:00"
    assert got[dt.datetime(2024, 1, 15, 12, 0)].UTC == "2024-01-15 17:00:00"
    assert spring.ITEMFQN == "A1.Bldg 1" and spring._Current_Leak_Start_Date_ == "" and spring.VALUE == 1.5


def test_enrich_prefers_smallest_metadata_nulls_last(spark):
    cols = ", ".join(f"{c} {'int' if c == 'Property_ID' else 'string'}" for c in METADATA_COLUMNS)
    base = {c: None for c in METADATA_COLUMNS}
    a = dict(base, Lineage=None, Notes="n1")
    b = dict(base, Lineage="L2", Notes="n2")
    c = dict(base, Lineage="L3", Notes="n3")
    tags = spark.createDataFrame(
        [("A1.Bldg 1", *[r[k] for k in METADATA_COLUMNS]) for r in (a, b, c)], f"ITEMFQN string, {cols}"
    )
    assert tag_metadata(tags).first().Lineage == "L2"
    narrow = map_to_historian(lines_df(spark, [line(), line(Account_ID="A2", line_no=3)]))
    out = {r.ITEMFQN: r.Lineage for r in enrich_with_metadata(narrow, tags).collect()}
    assert out == {"A1.Bldg 1": "L2", "A2.Bldg 1": None}


def test_row_index_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).cast("string").alias("tag")
    ).repartition(7)
    out = add_row_index(df, ["k"]).collect()
    idx = [r["index"] for r in out]
    assert sorted(idx) == list(range(5000))
    by_index = sorted(out, key=lambda r: r["index"])
    assert [r.k for r in by_index] == sorted(r.k for r in out)


def test_historian_load_writes_indexed_wide(spark, sf001):
    out = historian.historian_load(spark, sf001)
    n = out.count()
    assert out.agg(F.min("index"), F.max("index")).first() == (0, n - 1)
    assert out.select("index").distinct().count() == n
