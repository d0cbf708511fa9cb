"""Benchmark decontamination by template.

Questions of a benchmark leak into a corpus word for word, or with other
numbers, names and units.  Both sides are reduced to templates in which these are
typed slots, and windows of template words are joined by hash.  The slot values under
the matching windows then have to agree: a value of the question must always
stand for the same value.  A document can hold several versions of a question, so each
place where the question's windows match is judged on its own.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.plans.joins import bounded

# Words per window, and how many of them must be literal words rather than slots.
WINDOW = 8
MIN_LITERALS = 4

# Windows of a question that one place of a document must hold: this many and this share of them.
# Common phrases fill fewer.  A question without more windows than that must be there as a whole.
MIN_WINDOWS = 4
MIN_SHARE = 0.15

# Share of a question's slots that must agree.
MIN_AGREEMENT = 0.8

# Units that follow a number.
UNITS = (
    "mm cm m km in ft yd mi miles meters metres kilometers g kg mg lb lbs oz grams kilograms pounds tons "
    "ml l liters litres gallons s sec seconds min minutes h hours days weeks months years "
    "kmh mph kw kwh w v a hz c f percent dollars euros cents"
).split()

# A slot is this mark, its type (n, u or p for number, unit or proper name) and its value.
_SLOT = "\u0001"
# Repeated groups are possessive (``*+``): the others take stack for each repeat, and a long list of numbers or names has
# thousands.  Every number has a unit slot behind it, which may be empty.
_NUMBER = r"(\p{N}+(?:[.,:/]\p{N}+)*+)(?:\s?((?i:" + "|".join(UNITS) + r")(?![\p{L}\p{N}])|[%€$£°]))?"
# Capitalised words inside a sentence, of which the first is the value; a sentence starts with an ordinary word.
_NAME = r" (?<=[\p{Ll}\p{N},;] )(\p{Lu}[\p{L}\p{M}]*)(?: \p{Lu}[\p{L}\p{M}]*)*+"
# Signs between lower-case words: ASCII, Latin-1 and general punctuation without , . / : and digits.
_SIGNS = r"\x00\x02-\x2b\x2d\x3b-\x60\x7b-\xbf\u2000-\u206f\u3000-\u303f"
_BETWEEN = f"[{_SIGNS},./:0-9]+"
# Where slots carry values there are digits, and signs inside numbers, which do not separate words.
_BETWEEN_VALUES = rf"[{_SIGNS}]+|[,./:]+(?![0-9])"

# Word for word: numbers, words, signs of arithmetic and the signs that end or enclose a sentence.
_BREAKS = ".?!:;|()[]\"\u201c\u201d\u00ab\u00bb\n\r\t"
_TOKENS = r"\p{N}+(?:[.,:/]\p{N}+)*+|[\p{L}\p{M}]+|[-+*/=<>^×÷−](?=\s?\p{N})|[.?!:;|()\[\]\"\u201c\u201d\u00ab\u00bb\n\r\t]"


def template(text: Column) -> Column:
    """Lower-case words of a text, in which numbers, units and names are reduced to slots."""
    names = F.regexp_replace(text, _NAME, " \u0001p ")
    slots = F.regexp_replace(names, _NUMBER, " \u0001n \u0001u ")
    return F.array_remove(F.split(F.lower(slots), _BETWEEN), "")


def template_with_values(text: Column) -> Column:
    """The same words at the same places, where every slot carries its value."""
    names = F.regexp_replace(text, _NAME, " \u0001p$1 ")
    slots = F.regexp_replace(names, _NUMBER, " \u0001n$1 \u0001u$2 ")
    return F.array_remove(F.split(F.lower(slots), _BETWEEN_VALUES), "")


def window_hashes(words: Column, width: int = WINDOW) -> Column:
    """Hash of each window of words; a text shorter than a window has none."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.when(F.size(w) >= width, F.transform(starts, lambda at: F.xxhash64(*(F.get(w, at + k) for k in range(width)))))

    # Binding the words to a variable keeps them from being computed anew for each window.
    return F.transform(F.array(words), hashed)[0]


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, at, hash, window, n_windows, n_words) of the windows with enough literal words."""
    words = benchmark.select("item_id", template_with_values(F.col("text")).alias("words"), window_hashes(template(F.col("text"))).alias("hashes")).dropDuplicates()
    windows = words.select("item_id", "words", F.posexplode("hashes").alias("at", "hash"))
    cut = windows.select("item_id", "at", "hash", F.slice("words", F.col("at") + 1, WINDOW).alias("window"), F.size("words").alias("n_words"))
    literals = F.size(F.filter("window", lambda w: F.substring(w, 1, 1) != _SLOT))
    kept = cut.where(literals >= MIN_LITERALS)
    sizes = kept.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))
    return kept.join(sizes, "item_id")


def _joined(words: Column) -> Column:
    """Template words as one text, in which slots have no values."""
    types = F.transform(words, lambda w: F.when(F.substring(w, 1, 1) == _SLOT, F.substring(w, 1, 2)).otherwise(w))
    return F.concat(F.lit(" "), F.array_join(types, " "), F.lit(" "))


def _places() -> Column:
    """The places in a document that a matching window speaks for.

    A question's windows lie at one offset between question and document where its words are
    unchanged.  Inserted or missing words move the offset, so stretches as long as the question
    are places too.  Each overlaps half of the next, and versions in a row never share one.
    """
    offset, half = F.col("pos") - F.col("at"), F.greatest(F.floor(F.col("n_words") / 2), F.lit(1))
    stretch = F.floor(offset / half)
    kinds = (("same offset", offset), ("stretch", stretch), ("stretch", stretch - 1))
    return F.array(*(F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number")) for kind, number in kinds))


def _sentences(text: Column) -> Column:
    """Lower-case words, numbers and signs of arithmetic with single spaces, and a bar around each sentence."""
    tokens = F.transform(F.regexp_extract_all(F.lower(text), F.lit(_TOKENS), F.lit(0)), lambda t: F.when(F.lit(_BREAKS).contains(t), "|").otherwise(t))
    return F.regexp_replace(F.concat(F.lit(" | "), F.array_join(tokens, " "), F.lit(" | ")), r"\|(?:\s+\|)++", "|")


def _without_bars(sentences: Column) -> Column:
    return F.replace(sentences, F.lit(" |"), F.lit(""))


def _word_for_word(keyed: DataFrame, questions: DataFrame) -> DataFrame:
    """(row, item_id, n_slots) of the questions that a text holds word for word, with the same values.

    A question with few literal words may be part of an ordinary sentence, so it counts only
    where it stands as a sentence of its own.
    """
    slots = F.array_distinct(F.filter(template_with_values(F.col("text")), lambda w: F.substring(w, 1, 1) == _SLOT))
    asked = (
        questions.select("item_id", _sentences(F.col("text")).alias("asked"), F.size(slots).alias("n_slots"))
        .withColumn("words", F.array_remove(F.split(_without_bars(F.col("asked")), " "), "")).where(F.size("words") > 0).checkpoint()
    )
    widths = sorted(r["width"] for r in asked.select(F.least(F.size("words"), F.lit(WINDOW)).alias("width")).distinct().collect())
    if not widths:
        return asked.select(F.lit(None).cast(keyed.schema["row"].dataType).alias("row"), "item_id", "n_slots")
    alone = F.size(F.filter("words", lambda w: w.rlike(r"^\p{L}"))) < MIN_LITERALS
    first = F.coalesce(*(F.when(F.least(F.size("words"), F.lit(WINDOW)) == n, window_hashes(F.col("words"), n)[0]) for n in widths))
    asked = asked.select("item_id", "asked", "n_slots", alone.alias("alone"), first.alias("hash")).checkpoint()
    held = keyed.select("row", F.array_remove(F.split(_without_bars(_sentences(F.col("text"))), " "), "").alias("words"))
    starts = F.array_distinct(F.flatten(F.array(*(F.coalesce(window_hashes(F.col("words"), n), F.array().cast("array<long>")) for n in widths))))
    likely = held.select("row", F.explode(starts).alias("hash")).join(bounded(asked), "hash").drop("hash").distinct().checkpoint()
    texts = keyed.join(bounded(likely.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"]).select("row", _sentences(F.col("text")).alias("held"))
    there = F.when(F.col("alone"), F.contains("held", "asked")).otherwise(F.contains(_without_bars(F.col("held")), _without_bars(F.col("asked"))))
    return likely.join(texts, "row").where(there).groupBy("row", "item_id").agg(F.max("n_slots").alias("n_slots"))


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents that hold a question of ``benchmark`` (item_id, text), one row per document and question.

    Columns: doc_id, text_hash, item_id, share (of the question's windows found),
    n_slots and n_changed (slot values of the question, and those that differ in
    the document), all at the place that holds most of the question.  A question without
    a window of enough literal words is found word for word only.  Rows of ``docs`` with a
    null text match nothing.  A null or repeated doc_id is told apart by ``text_hash``;
    repeated rows are reported once.
    """
    questions = _question_windows(benchmark).checkpoint()
    keyed = docs.select(F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("row"), F.col(text).alias("text"))
    hashes = keyed.select("row", F.posexplode(window_hashes(template(F.col("text")))).alias("pos", "hash"))
    hits = hashes.join(bounded(questions.select("hash", "item_id", "at", "n_windows", "n_words")), "hash").drop("hash").distinct().checkpoint()

    by_place = ["row", "item_id", "place"]
    enough = (
        hits.select("row", "item_id", "at", "n_windows", F.explode(_places()).alias("place"))
        .groupBy(*by_place, "n_windows").agg(F.countDistinct("at").alias("n"))
        .where(F.col("n") >= F.least("n_windows", F.lit(MIN_WINDOWS)))
        .select(*by_place, (F.col("n") / F.col("n_windows")).alias("share")).where(F.col("share") >= MIN_SHARE).checkpoint()
    )

    with_slots = questions.where(F.exists("window", lambda w: F.substring(w, 1, 1) == _SLOT)).select("item_id", "at", "window")
    asked = hits.join(bounded(with_slots), ["item_id", "at"]).join(bounded(enough.select("row", "item_id").distinct()), ["row", "item_id"], "left_semi")
    texts = keyed.join(bounded(enough.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    words = texts.select("row", template_with_values(F.col("text")).alias("words")).checkpoint()
    held = asked.join(words, "row").select(
        "row", "item_id", _places().alias("places"), F.arrays_zip(F.col("window").alias("asked"), F.slice("words", F.col("pos") + 1, WINDOW).alias("held")).alias("slots")
    )
    pairs = (
        held.select("row", "item_id", F.explode("places").alias("place"), "slots")
        .join(bounded(enough.select(*by_place)), by_place, "left_semi")
        .select(*by_place, F.explode("slots").alias("s")).select(*by_place, "s.asked", "s.held")
        .where(F.substring("asked", 1, 1) == _SLOT)
    )
    per_value = pairs.groupBy(*by_place, "asked", "held").count().groupBy(*by_place, "asked").agg(
        F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("held", F.struct("count", "held")).alias("held")
    )
    slots = per_value.groupBy(*by_place).agg(
        F.count(F.lit(1)).alias("n_slots"), F.count_if(F.col("asked") != F.col("held")).alias("n_changed"),
        (F.sum("most") / F.sum("n")).alias("agreement"),
    )
    judged = enough.join(slots, by_place, "left").where(F.coalesce("agreement", F.lit(1.0)) >= MIN_AGREEMENT).checkpoint()

    short = benchmark.select("item_id", template_with_values(F.col("text")).alias("asked")).join(
        questions.where(F.col("n_windows") <= MIN_WINDOWS).select("item_id").distinct(), "item_id", "left_semi"
    ).checkpoint()
    if not short.isEmpty():
        # A question of a single window is no more than a phrase, so its values must be the same too.
        whole = F.contains(_joined(F.col("words")), _joined(F.col("asked"))) & ((F.size("asked") > WINDOW) | (F.coalesce("n_changed", F.lit(0)) == 0))
        partial = judged.join(bounded(short), "item_id").join(words, "row").groupBy(*by_place).agg(F.max(whole).alias("whole")).where(~F.col("whole"))
        judged = judged.join(partial, by_place, "left_anti")
    unchanged_first = F.struct("share", -F.coalesce("n_changed", F.lit(0)), F.coalesce("n_slots", F.lit(0)))
    best = judged.groupBy("row", "item_id").agg(F.max(unchanged_first.cast("struct<share:double,kept:long,n_slots:long>")).alias("best"))
    found = best.select("row.doc_id", "row.text_hash", "item_id", "best.share", "best.n_slots", (-F.col("best.kept")).alias("n_changed"))

    others = benchmark.dropna(subset=["text"]).join(questions.select("item_id").distinct(), "item_id", "left_anti").checkpoint()
    if others.isEmpty():
        return found
    exact = _word_for_word(keyed, others)
    return found.unionByName(exact.select(
        "row.doc_id", "row.text_hash", "item_id", F.lit(1.0).alias("share"), F.col("n_slots").cast("long").alias("n_slots"), F.lit(0).cast("long").alias("n_changed")
    ))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no question of the benchmark."""
    found = contaminated(docs, benchmark, text, doc_id).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same_row = F.col("doc")[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("doc")[text]) == F.col("_hash"))
    return rows.join(bounded(found.distinct().checkpoint()), same_row, "left_anti").select("doc.*")
