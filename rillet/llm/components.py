"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key's rows are dealt to this many tasks when its minimum is joined back.
SALTS = 8


def with_group_min(rows: DataFrame, key: str, value: str, name: str, group_filter: Column | None = None) -> DataFrame:
    """Rows with the smallest ``value`` of their ``key`` as a further column ``name``.

    ``group_filter`` may test the group's size, ``n``; rows of other groups are
    left out.  Salting keeps a key with a large share of all rows out of one task.
    """
    low = rows.groupBy(key).agg(F.min(value).alias(name), F.count(F.lit(1)).alias("n"))
    if group_filter is not None:
        low = low.where(group_filter)
    salted = low.select(key, name, F.explode(F.array(*map(F.lit, range(SALTS)))).alias("_salt"))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(SALTS)).cast("int"))
    return spread.join(salted, [key, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` of every node that has an edge to another; root is the smallest node it can reach.

    Each pass links every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until only stars are left.  The number of passes grows with
    the logarithm of the graph's width.  Each pass is stored under the checkpoint
    folder, so a lost executor costs one pass at most.
    """
    ends = F.col(a), F.col(b)
    links = edges.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("node"), F.least(*ends).alias("other"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("node"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        around = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        seen = with_group_min(around, "node", "other", "low").where("other > node")
        links = seen.select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        seen = with_group_min(links, "node", "other", "low")
        links = (
            seen.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node != other").distinct().checkpoint()
        )
    members = links.select("node", F.col("other").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
