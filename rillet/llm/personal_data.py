"""Personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Values in their usual form are found by strict patterns and always count.  People also
write them in looser forms: ``ann (at) mail dot example``, ``(657) 555-6053``.  For these,
loose generators propose spans, which may overlap.  Boosted trees score
each one by its format and surroundings, and a span is taken when its score reaches the
threshold calibrated for its kind.

No labelled spans are needed.  In all texts, strict finds and loosened rewrites of them are
the examples of personal data; proposals elsewhere, and finds under a wrong kind, are the
counterexamples.  Equal examples are counted, so the trees learn from one row for each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Examples that a worker holds before it hands them on.
EXAMPLE_ROWS = 10_000

TREES, TREE_DEPTH, STEP = 10, 4, 0.8

# Share of right spans, among held-out examples, that a kind's threshold must give.
LEAST_PRECISION = 0.98

# Scores are told apart in steps of one part in this many when a threshold is chosen.
SCORE_LEVELS = 10_000

# Everything but mail addresses lies in runs of these characters, which are found in one pass.
_NUMBERS = re.compile(r"[0-9+(][0-9 .+()\-/]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

_LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().\-/]{0,3}[0-9]){6,18}(?![0-9])")
_LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| dot )[0-9]{1,3}){3}(?![0-9])")
_SPELLED_AT = re.compile(r"(?:[ (\[{]| [(\[{])[aA][tT](?:[)\]}] |[ )\]}])(?=[A-Za-z0-9-]{1,63}(?:\.[A-Za-z]|(?:[ (\[{]| [(\[{])[dD][oO][tT][ )\]}]))")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|(?:[ (\[{]| [(\[{])[dD][oO][tT](?:[)\]}] |[ )\]}]))[A-Za-z0-9-]{1,63}){1,4}")

# Words that announce a value of each kind, in English, German, French and Spanish.
_CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|kontakt|courriel|correo|write|schreib\w*)\W*\w*\W*$"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|adresse|addr)\W*\w*\W*$"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|karte|kreditkarte|carte|tarjeta)\W*\w*\W*$"),
    "phone": re.compile(r"(?i)\b(?:tel\w*|phone|call|fax|mobile|handy|anruf\w*|appel\w*|llam\w*)\W*\w*\W*$"),
}

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind) of every value in its usual form, by start and kind; kinds may overlap one another."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        domain = start < at and _DOMAIN.match(text, free)
        if domain:
            found.append((start, domain.end(), "email"))
            free = domain.end()
        at = text.find("@", free)
    for area in _NUMBERS.finditer(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            for match in pattern.finditer(text, *area.span()):
                value = match[0]
                if kind == "ip":
                    parts = [p.lstrip("0") or "0" for p in value.split(".")]
                    right = all(len(p) <= 3 and int(p) <= 255 for p in parts)
                else:
                    digits = _digits(value)
                    right = 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
                if right:
                    found.append((*match.span(), kind))
    return _ordered(found)


def proposed_spans(text: str) -> list[Span]:
    """Spans that might be a value in a looser form; a number can be proposed under two kinds."""
    found: list[Span] = []
    for area in _NUMBERS.finditer(text):
        for match in _LOOSE_NUMBER.finditer(text, *area.span()):
            size = len(_digits(match[0]))
            found += [(*match.span(), kind) for kind, least, most in (("card", 12, 19), ("phone", 7, 15)) if least <= size <= most]
    if "[.]" in text or "(.)" in text or " dot " in text:
        found += [(*match.span(), "ip") for match in _LOOSE_IP.finditer(text)]
    for match in _SPELLED_AT.finditer(text):
        before = text[max(match.start() - 64, 0) : match.start()]
        start = match.start() - len(before) + len(before.rstrip(_LOCAL))
        domain = _SPELLED_DOMAIN.match(text, match.end())
        if start < match.start() and domain:
            found.append((start, domain.end(), "email"))
    return _ordered(found)


def span_features(text: str, span: Span) -> list[float]:
    """Format of a span and what surrounds it."""
    start, end, kind = span
    value, before, after = text[start:end], text[max(start - 30, 0) : start], text[end : end + 30]
    digits, groups = _digits(value), [len(g) for g in re.findall("[0-9]+", value)] or [0]
    signs = [value.count(c) for c in "+(.-/ @["]
    around = [c.isalnum() or c in "$€£%#=_" for c in (before[-1:] or " ", after[:1] or " ")]
    return [
        *(float(kind == k) for k in KINDS), len(value), len(digits), len(groups), max(groups), min(groups), groups[-1], *signs,
        luhn(digits) if len(digits) >= 12 else 0, sum(c.isalpha() for c in value), " dot " in value.lower(),
        *around, len(_digits(before)), len(_digits(after)), bool(_CUES[kind].search(before)),
    ]


def _loosened(value: str, kind: str) -> list[str]:
    """Other ways in which people write a value."""
    if kind == "email":
        return [value.replace("@", " at ").replace(".", " dot "), value.replace("@", " (at) "), value.replace("@", "[at]")]
    if kind == "ip":
        return [value.replace(".", "[.]")]
    if kind == "card":
        digits = _digits(value)
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in (".", "  ", "/")]
    local = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", value)
    return [local, re.sub("[ ()-]+", ".", local).strip("."), "00" + value[1:]]


def examples(text: str) -> Iterator[tuple[str, list[float], bool]]:
    """(kind, features, is personal data) of spans that the trees can learn from."""
    strict = strict_spans(text)
    for start, end, kind in strict:
        head, tail = text[max(start - 30, 0) : start], text[end : end + 30]
        for value in _loosened(text[start:end], kind):
            yield kind, span_features(head + value + tail, (len(head), len(head) + len(value), kind)), True
        for other in KINDS[2:]:
            if kind in KINDS[2:] and other != kind:
                yield other, span_features(text, (start, end, other)), False
    for span in _clear_of(proposed_spans(text), strict):
        yield span[2], span_features(text, span), False


class SpanScorer:
    """Boosted trees as plain arrays, with the threshold of each kind."""

    def __init__(self, model: GBTClassificationModel, thresholds: dict[str, float]):
        self.thresholds = thresholds
        self._trees = [(weight, self._read(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]

    @staticmethod
    def _read(root) -> list[tuple[int, float, int, int]]:
        """Nodes as (feature, limit, left, right); a leaf has feature -1 and its value as limit."""
        nodes, waiting = [], [(root, None, 0)]
        while waiting:
            node, parent, side = waiting.pop()
            if parent is not None:
                nodes[parent][side] = len(nodes)
            if node.subtreeDepth():
                waiting += [(node.leftChild(), len(nodes), 2), (node.rightChild(), len(nodes), 3)]
                nodes.append([node.split().featureIndex(), node.split().threshold(), 0, 0])
            else:
                nodes.append([-1, node.prediction(), 0, 0])
        return nodes

    def score(self, features: list[float]) -> float:
        """Probability that a span is personal data."""
        total = 0.0
        for weight, nodes in self._trees:
            feature, limit, left, right = nodes[0]
            while feature >= 0:
                feature, limit, left, right = nodes[left if features[feature] <= limit else right]
            total += weight * limit
        return 1 / (1 + math.exp(-2 * total))

    def added_spans(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposed spans whose score reaches the threshold, best first where they overlap; none touches a strict one."""
        scored = ((self.score(span_features(text, s)), s) for s in _clear_of(proposed_spans(text), strict))
        good = sorted((-score, s) for score, s in scored if score >= self.thresholds[s[2]])
        taken = np.zeros(0, np.int64)
        added: list[Span] = []
        for _, span in good:
            at = int(np.searchsorted(taken, span[0], "right"))
            # Borders of taken spans are kept in order: an even place lies between two of them.
            if at % 2 == 0 and (at == len(taken) or taken[at] >= span[1]):
                taken = np.insert(taken, at, span[:2])
                added.append(span)
        return added


def _clear_of(spans: list[Span], strict: list[Span]) -> Iterator[Span]:
    """Spans, ordered by start, that overlap none of ``strict``."""
    waiting, reached = iter(strict), -1
    following = next(waiting, None)
    for span in spans:
        while following and following[0] < span[1]:
            reached = max(reached, following[1])
            following = next(waiting, None)
        if reached <= span[0]:
            yield span


def example_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each example (kind, features, label) occurs in all texts; a quarter of the texts is held out."""
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    texts = texts.select("text", (F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(4)) == 0).alias("held_out"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((*row, out) for t, out in zip(batch["text"], batch["held_out"]) for row in examples(t))
            while rows := list(islice(found, EXAMPLE_ROWS)):
                yield pd.DataFrame(rows, columns=["kind", "features", "label", "held_out"])

    rows = texts.mapInPandas(find, "kind string, features array<double>, label boolean, held_out boolean")
    return rows.groupBy("kind", "features", "label", "held_out").agg(F.count(F.lit(1)).cast("double").alias("n"))


def learn_spans(docs: DataFrame, text: str = "text") -> SpanScorer | None:
    """Trees and thresholds from all texts of ``docs``; None when these hold no examples of both sorts."""
    rows = example_counts(docs, text)
    rows = rows.select("kind", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"), "held_out", "n").checkpoint()
    learned = rows.where("not held_out")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=STEP, seed=7, weightCol="n").fit(learned)
    level = (F.floor(vector_to_array("probability")[1] * SCORE_LEVELS) / SCORE_LEVELS).alias("score")
    scored = model.transform(rows.where("held_out")).groupBy("kind", level).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    levels = scored.toPandas()
    return SpanScorer(model, {kind: _threshold(levels[levels["kind"] == kind]) for kind in KINDS})


def _threshold(levels: pd.DataFrame) -> float:
    """The lowest score from which on at least ``LEAST_PRECISION`` of the examples are right; 2 when there is none."""
    above = levels.set_index("score")[["right", "n"]].sort_index(ascending=False).cumsum()
    good = above.index[above["right"] >= LEAST_PRECISION * above["n"]]
    return max(float(good.min()), 0.5) if len(good) else 2.0


def find_personal_data(scorer: SpanScorer | None, text: Column) -> Column:
    """struct<strict, added>: arrays of (start, end, kind) in a whole text, in code points, end exclusive.

    A null text counts as empty.  ``strict`` has every value in its usual form, ``added`` what the
    trees select besides; without a scorer nothing is added.
    """
    spans = "array<struct<start:int,end:int,kind:string>>"

    @F.pandas_udf(f"strict {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            strict = strict_spans(t or "")
            added = scorer.added_spans(t, strict) if scorer and t else []
            rows.append([[dict(zip(("start", "end", "kind"), s)) for s in found] for found in (strict, _ordered(added))])
        return pd.DataFrame(rows, columns=["strict", "added"], dtype=object)

    return find(text)


def redact(text: Column, found: Column) -> Column:
    """The text with every found span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, strict: pd.Series, added: pd.Series) -> pd.Series:
        cleaned = []
        for t, *lists in zip(texts, strict, added):
            parts, at = [], 0
            for span in sorted((s for spans in lists for s in spans), key=lambda s: (s["start"], -s["end"])) if t else ():
                if span["start"] >= at:
                    parts += [t[at : span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            cleaned.append(None if t is None else "".join(parts) + t[at:])
        return pd.Series(cleaned, dtype=object)

    return cut(text, found["strict"], found["added"])
