"""Finding personal data, against plain patterns and loose spellings; every value and text is made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rillet.llm import personal_data as pii

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _plain(text):
    found = [(*m.span(), "email") for m in re.finditer(MAIL, text)]
    found += [(*m.span(), "ip") for m in re.finditer(ADDRESS, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(CARD, text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(PHONE, text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def _card(pick):
    digits = "4" + "".join(pick.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if pii.luhn(digits + d))


def _value(pick, kind):
    if kind == "email":
        return f"{pick.choice(['ann', 'bo.li', 'max+x'])}{pick.randrange(99)}@mail{pick.randrange(9)}.example.com"
    if kind == "ip":
        return ".".join(str(pick.randrange(256)) for _ in range(4))
    if kind == "card":
        return _card(pick)
    return f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"


def test_strict_spans_equal_plain_patterns():
    pick = random.Random(5)
    pieces = ["@", ".", "+", "-", " ", "  ", "(", ")", "é", "a@b", "a.b", "1.2.3.4", "256.1.1.1", "0000.1.2.3", "1.2.3.4.5.6.7.8.9", "+49 30 1234567", "x", "\n"]
    for _ in range(3000):
        parts = [pick.choice([pick.choice(pieces), str(pick.randrange(10 ** pick.randint(1, 16))), _value(pick, pick.choice(pii.KINDS))]) for _ in range(pick.randint(0, 14))]
        text = "".join(parts)
        assert pii.strict_spans(text) == _plain(text), text


@pytest.mark.parametrize("piece", ["1", "@", "a", "1.", "+1", "1 ", "a@", " at a", "(at)b.", "- ", "4.4.4.4 "])
def test_very_long_runs_take_linear_time(piece):
    text = piece * (400_000 // len(piece))
    strict = pii.strict_spans(text)
    assert len(list(pii._clear_of(pii.proposed_spans(text), strict))) <= len(text)


@pytest.fixture(scope="module")
def scorer(spark):
    pick = random.Random(1)
    words = "the river was green and they sold bread near the old bridge".split()
    texts = []
    for i in range(400):
        filler = " ".join(pick.choices(words, k=12))
        other = pick.choice([f"order {pick.randrange(10**7, 10**9)}", f"total {pick.randrange(10**11, 10**13)} units", f"{pick.randrange(1900, 2030)}/{pick.randrange(10, 99)}/{pick.randrange(100, 999)}"])
        texts.append((i, f"{filler} {_value(pick, pii.KINDS[i % 4])} {filler} {other} {filler}", 0))
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    return pii.learn_spans(docs)


def test_trees_add_loose_spellings_and_leave_other_numbers(spark, scorer):
    rows = [
        "they sold bread (657) 555-6053 near the river", "bread from ann5 (at) mail3.example.com and the river", "they sold 75[.]239[.]96[.]12 near",
        "order 48213377 and the bridge 2024/45/678", None, "", "1", "mail ann5@mail3.example.com now",
    ]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    found = docs.select("text", pii.find_personal_data(scorer, F.col("text")).alias("f")).select("text", "f.*", pii.redact(F.col("text"), F.col("f")).alias("clean")).collect()
    assert [r.clean for r in found] == [
        "they sold bread <phone> near the river", "bread from <email> and the river", "they sold <ip> near", "order 48213377 and the bridge 2024/45/678",
        None, "", "1", "mail <email> now",
    ]
    assert [len(r.strict) for r in found] == [0, 0, 0, 0, 0, 0, 0, 1]


def test_no_examples_give_no_scorer(spark):
    assert pii.learn_spans(spark.createDataFrame([(None,), ("",), ("plain words",)], "text string")) is None
    assert pii.learn_spans(spark.createDataFrame([], "text string")) is None


def test_every_example_of_every_text_counts(spark):
    text = " and ".join(f"ann{i}x@mail.example.com" for i in range(50))
    docs = spark.createDataFrame([(text,), (text,), ("bread",), (None,)], "text string")
    counts = pii.example_counts(docs).groupBy("kind", "label").agg(F.sum("n")).collect()
    assert [tuple(r) for r in counts] == [("email", True, 2 * 50 * 3.0)]
