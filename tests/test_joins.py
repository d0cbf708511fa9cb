"""The size-checked broadcast: measured size and the choice it leads to."""

import contextlib
import io

from rillet.plans.joins import bounded, measured_size


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@contextlib.contextmanager
def _no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_measured_size_matches_a_count_by_hand(spark):
    rows = [(1, "ab", None), (2, "", "é"), (3, None, "xyz")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    n, size = measured_size(df, max_rows=10)
    slots = 8 * (3 + 1)
    by_hand = sum(slots + 4 + len((a or "").encode()) + len((b or "").encode()) for _, a, b in rows)
    assert (n, size) == (3, by_hand)


def test_measured_size_stops_after_the_row_cap(spark):
    n, _ = measured_size(spark.range(1000), max_rows=10)
    assert n == 11


def test_small_side_is_broadcast(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    with _no_auto_broadcast(spark):
        plan = _plan(big.join(bounded(small), "k"))
    assert "BroadcastHashJoin" in plan


def test_side_over_the_byte_limit_is_shuffled(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    wide = spark.range(50).withColumnRenamed("id", "k").selectExpr("k", "repeat('w', 1000) AS v")
    with _no_auto_broadcast(spark):
        plan = _plan(big.join(bounded(wide, max_bytes=10_000), "k"))
        kept = _plan(big.join(bounded(wide, max_bytes=10_000_000), "k"))
    assert "BroadcastHashJoin" not in plan
    assert "BroadcastHashJoin" in kept


def test_side_over_the_row_limit_is_shuffled(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    with _no_auto_broadcast(spark):
        plan = _plan(big.join(bounded(spark.range(100).withColumnRenamed("id", "k"), max_rows=10), "k"))
    assert "BroadcastHashJoin" not in plan


def test_measured_size_counts_nested_values(spark):
    df = spark.createDataFrame(
        [(1, ["a", "bb"], {"k": 2}), (2, None, None)], "k int, tags array<string>, m map<string,int>"
    )
    n, size = measured_size(df, max_rows=10)
    slots = 8 * (3 + 1)
    assert n == 2
    assert size >= 2 * (slots + 4) + len('{"tags":["a","bb"]}') + len('{"m":{"k":2}}')
