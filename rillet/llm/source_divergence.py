"""Audit of how far the sources of each language differ in the words they use.

Every group (a language's source) and every language as a whole has a smoothed share
for each term.  How much group p departs from q in a term is ``(p - q) ** 2 / q``.

A share depends only on how often the term occurs in the group, so all terms with one
count form a *level* of the group, stored as a bitset over the numbers of the
terms.  For two groups, the AND of two levels has as many bits as there are
terms with exactly these two counts.  That number times the departure of the level pair
replaces a sum over single terms.  Terms that a group lacks are what its levels
leave over.  Terms are dealt into blocks of bounded size, and groups into parts, so a
task holds the bitsets of two parts over one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.plain_words import LETTERS, plain_words
from rillet.llm.session import stored
from rillet.plans.joins import bounded

# A term counts in a language when at least this many of its documents hold it.
LEAST_DOCUMENTS = 3

# Ranks that the list of a group's own terms goes to.
TOP_TERMS = 200

# Shares are whole numbers of this part.
UNIT = 1_000_000_000

# Terms of one block of bitsets (on average), and groups of one part.
BLOCK_TERMS = 256
PART_GROUPS = 64

# Distinct (group, term) pairs that a task counts before it passes them on.
HELD_TERMS = 300_000

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch], held_terms: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, per group; passed on whenever ``held_terms`` are reached."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurs, docs) in groups.items():
            columns = [
                pa.repeat(lang, len(occurs)), pa.repeat(source, len(occurs)), pa.array(occurs, pa.binary()).cast(pa.string()),
                pa.array(occurs.values(), pa.int64()), pa.array(map(docs.__getitem__, occurs), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        groups.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = plain_words(text, LETTERS)
            if words:
                occurs, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                held -= len(occurs)
                occurs.update(words)
                docs.update(set(words))
                held += len(occurs)
                if held >= held_terms:
                    yield from counted()
                    held = 0
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of ``UNIT``, exact for any count."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * UNIT, (total + terms).cast("decimal(20,0)")) + 1


def _departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_part(rows: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Departures of all pairs of groups from two parts over one block of terms, in both directions.

    Levels are ordered by group and count.  Each group starts with its level of terms that
    it lacks, whose bitset is left empty: its cells are what the other levels leave over.
    """
    groups = groups.sort_values("number", ignore_index=True)
    if groups.empty:
        return pd.DataFrame({"lang": [], "number": [], "other": [], "value": []})
    terms, numbers = int(groups["block_terms"][0]), groups["number"].to_numpy()
    owner = np.concatenate([np.arange(len(groups)), np.searchsorted(numbers, rows["number"])])
    counts = np.concatenate([np.zeros(len(groups), np.int64), rows["n"]])
    order = np.lexsort((counts, owner))
    owner, counts = owner[order], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (counts[1:] != counts[:-1])
    level = np.empty(len(order), np.int64)
    level[order] = np.cumsum(new) - 1
    owner, counts = owner[new], counts[new]
    bits = np.zeros((len(owner), -(-terms // 64)), np.uint64)
    bits[level[len(groups) :], rows["word"]] = rows["bits"].to_numpy().view(np.uint64)

    starts = np.searchsorted(owner, np.arange(len(groups) + 1))
    totals = groups["size"].tolist()
    shares = np.array([1 + UNIT * (n + 1) // totals[g] for g, n in zip(owner.tolist(), counts.tolist())], np.int64)
    held = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    held[starts[:-1]] = terms - np.add.reduceat(held, starts[:-1])

    own_groups = np.flatnonzero(groups["own"] == groups["first"])
    result = []
    for at in own_groups:
        other = at + 1 if groups["first"][0] == groups["second"][0] else len(own_groups)
        if other == len(groups):
            continue
        own, met, met_starts = slice(starts[at], starts[at + 1]), slice(starts[other], None), starts[other:-1] - starts[other]
        cells = np.zeros((starts[at + 1] - starts[at], len(owner) - starts[other]), np.int64)
        for word in range(bits.shape[1]):
            cells += np.bitwise_count(bits[own, word, None] & bits[None, met, word])
        cells[:, met_starts] = held[own, None] - np.add.reduceat(cells, met_starts, axis=1)
        cells[0] = held[met] - cells[1:].sum(axis=0)
        p, q = shares[own, None], shares[None, met]
        squares = (p - q) ** 2
        for named, compared, share in ((at, numbers[other:], q), (numbers[other:], at, p)):
            values = np.add.reduceat((cells * (squares // share)).sum(axis=0), met_starts)
            named, compared = (np.full(len(values), numbers[at]) if x is at else x for x in (named, compared))
            result.append(np.stack([named, compared, values]))
    found = pd.DataFrame(np.concatenate(result, axis=1).T if result else np.empty((0, 3), np.int64), columns=["number", "other", "value"])
    found.insert(0, "lang", groups["lang"][0])
    return found


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) of every group, highest value first, ties by item.

    Part ``pair``: item is another source of the language, value how far the group departs
    from it over all terms.  Part ``term``: item is a term that the group uses more than its
    language does, value how far it departs there; ranks end at ``top_terms``.

    Null texts, languages and sources count as empty ones.  A group without terms, or in a
    language without terms that enough documents hold, is compared all the same.  Each
    repeated row counts.  An empty table gives no rows.  A text's words are counted in one
    task however long it is.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))), F.col(text).cast("binary").alias("text"))
    counted = rows.mapInArrow(partial(_count_terms, held_terms=HELD_TERMS), _COUNTS)
    # Tasks have summed up their counts, so rows go straight to their term, where all further sums are taken.
    one_term = Window.partitionBy("lang", "term")
    used = (
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"lang_n": F.sum("n").over(one_term), "lang_docs": F.sum("docs").over(one_term), "first": F.min("source").over(one_term) == F.col("source")})
        .where(F.col("lang_docs") >= LEAST_DOCUMENTS).drop("docs", "lang_docs")
    )
    used = stored(used, "term-counts")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = (
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
        .withColumn("number", F.row_number().over(by_name) - 1).checkpoint()
    )
    langs = used.groupBy("lang").agg(F.count_if("first").alias("n_terms"), F.sum("n").alias("lang_total")).checkpoint()

    p = _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p")
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")
    own_terms = (
        used.join(bounded(groups), ["lang", "source"]).join(bounded(langs), "lang").select("lang", "source", "term", p, q).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _departure(F.col("p"), F.col("q")).alias("value"))
    )

    pairs = groups.select("lang", "source", "number").join(
        groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other")), "lang"
    ).where("number <> other").join(_pair_departures(used, groups, langs), ["lang", "number", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best_first)
    return pairs.withColumn("rank", rank).unionByName(own_terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def _pair_departures(used: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """(lang, number, other, value): how far each group departs from each other group of its language."""
    # Terms of like frequency share blocks, since they have few different counts.
    band = F.floor(F.log2("lang_n")).cast("int").alias("band")
    bands = used.groupBy("lang", band).agg(F.ceil(F.count_if("first") / BLOCK_TERMS).alias("blocks")).checkpoint()
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    placed = stored(
        used.select("*", band).join(bounded(bands), ["lang", "band"]).join(bounded(groups.select("lang", "source", "number")), ["lang", "source"])
        .select("lang", F.struct("band", F.pmod(F.xxhash64("term"), F.greatest("blocks", F.lit(1))).alias("nth")).alias("block"), "term", "number", "n")
        .select("lang", "block", "number", "n", (F.dense_rank().over(in_block) - 1).alias("slot")),
        "term-slots",
    )
    bit = F.expr("shiftleft(1L, slot % 64)")
    levels = (
        placed
        .groupBy("lang", "block", "number", "n", F.expr("slot div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    parts = groups.groupBy("lang").agg((F.max("number") / PART_GROUPS).cast("int").alias("last_part"))
    blocks = placed.groupBy(F.col("lang").alias("lang"), F.col("block").alias("block")).agg((F.max("slot") + 1).alias("block_terms"))
    sizes = groups.join(bounded(langs), "lang").select(F.col("lang").alias("lang"), F.col("number").alias("number"), (F.col("total") + F.col("n_terms")).alias("size"))

    def meetings(rows: DataFrame) -> DataFrame:
        """Copies of each row for every pair of parts that its group belongs to."""
        own = (F.col("number") / PART_GROUPS).cast("int")
        other = rows.join(bounded(parts), "lang").withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("last_part"))))
        return other.withColumn("first", F.least("own", "met")).withColumn("second", F.greatest("own", "met")).drop("met", "last_part")

    meeting = ["lang", "block", "first", "second"]
    compared = meetings(levels).groupBy(*meeting).cogroup(meetings(sizes.join(blocks, "lang")).groupBy(*meeting)).applyInPandas(
        _compare_part, "lang string, number int, other int, value long"
    )
    return compared.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
