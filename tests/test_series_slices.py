"""Sliced per-entity windows against a brute-force walk over each entity's rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rillet.operators.series import with_neighbours, with_running_sum


def _rows():
    rnd = random.Random(11)
    start = dt.datetime(2024, 3, 9, 22, 0)
    rows = []
    # a hot entity with many readings a day, entities with gaps of several days,
    # an entity with one reading and days holding a single reading
    for i in range(600):
        rows.append(("hot", start + dt.timedelta(minutes=7 * i), rnd.randint(-3, 9)))
    for e, steps in [("a", [0, 15, 60 * 24 * 3, 60 * 24 * 3 + 15]), ("b", [0]), ("c", [0, 60 * 23, 60 * 25, 60 * 49])]:
        for m in steps:
            rows.append((e, start + dt.timedelta(minutes=m), rnd.randint(-3, 9)))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "e string, t timestamp_ntz, v int")


def _by_entity():
    out = {}
    for e, t, v in sorted(_rows()):
        out.setdefault(e, []).append((t, v))
    return out


def test_neighbours_equal_a_walk_over_each_entity(spark):
    got = with_neighbours(_frame(spark), "e", ["t"], ["t", "v"], F.to_date("t")).collect()
    want = {}
    for e, seq in _by_entity().items():
        for i, (t, v) in enumerate(seq):
            p = seq[i - 1] if i > 0 else (None, None)
            n = seq[i + 1] if i + 1 < len(seq) else (None, None)
            want[(e, t)] = (p[0], p[1], n[0], n[1])
    assert {(r.e, r.t): (r.prev_t, r.prev_v, r.next_t, r.next_v) for r in got} == want
    assert len(got) == len(_rows())


def test_running_sum_equals_a_walk_over_each_entity(spark):
    got = with_running_sum(_frame(spark), "e", ["t"], F.col("v"), F.to_date("t"), "s").collect()
    want = {}
    for e, seq in _by_entity().items():
        total = 0
        for t, v in seq:
            total += v
            want[(e, t)] = total
    assert {(r.e, r.t): r.s for r in got} == want


def test_slices_do_not_change_the_result_of_a_plain_window(spark):
    from pyspark.sql import Window

    df = _frame(spark)
    w = Window.partitionBy("e").orderBy("t")
    plain = df.select("e", "t", F.lag("v").over(w).alias("p"), F.lead("t").over(w).alias("n"))
    sliced = with_neighbours(df, "e", ["t"], ["v", "t"], F.date_trunc("hour", "t")).select(
        "e", "t", F.col("prev_v").alias("p"), F.col("next_t").alias("n")
    )
    assert sorted(plain.collect()) == sorted(sliced.collect())
