"""The source audit and the sample towards a target, each against a plain version; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from rillet.llm import source_divergence as audit
from rillet.llm import target_sample as sample

SCHEMA = "doc_id long, text string, lang string, source string, rank int, number int"
WORDS = "river Stone cloud paper green größe walks été under lamp-post x9y bright seven Élan ИЛИ quiet north".split()


def _rows(n, sources, seed=3):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        text = pick.choice([" ", "\n", " "]).join(pick.choices(WORDS, weights=range(1, len(WORDS) + 1), k=pick.randint(0, 60)))
        rows.append((i, text, pick.choice(["en", "de"]), f"s{pick.randrange(sources)}", 1, 2))
    odd = [(None, None, "en", "s0", 1, 2), (n, "", "xx", None, 1, 2), (n + 1, "12 34", None, "only", 1, 2), (n + 2, "long " * 200_000, "de", "s1", 1, 2)]
    return rows + odd + rows[:3]


def _plain_audit(rows, top):
    groups, lang_terms, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        lang, source = lang or "", source or ""
        groups[lang, source].update(found)
        lang_terms[lang].update(found)
        docs[lang].update(set(found))
    expected = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        def ranked(part, found):
            return {(lang, source, part, i, v, r) for r, (i, v) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode())), 1)}

        p, q = share(own), share(lang_terms[lang])
        others = {s: share(c) for (l, s), c in groups.items() if l == lang and s != source}
        expected |= ranked("pair", [(s, sum((p[t] - o[t]) ** 2 // o[t] for t in kept)) for s, o in others.items()])
        expected |= {r for r in ranked("term", [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if own[t] and p[t] > q[t]]) if r[5] <= top}
    return expected


@pytest.mark.parametrize("block,part", [(256, 64), (4, 3)])
def test_audit_equals_plain_sums(spark, monkeypatch, block, part):
    monkeypatch.setattr(audit, "BLOCK_TERMS", block)
    monkeypatch.setattr(audit, "PART_GROUPS", part)
    monkeypatch.setattr(audit, "HELD_TERMS", 40)
    rows = _rows(120, 8)
    got = [tuple(r) for r in audit.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=5).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain_audit(rows, 5)


def test_audit_of_an_empty_table(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def _plain_sample(rows, target, percent, least):
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    def bucket(word):
        return zlib.crc32(word.encode()) % 10000

    raw = Counter(bucket(w) for r in rows for w in words(r[1]))
    wanted = Counter(bucket(w) for t in target for w in words(t))
    s_all, t_all = raw.total() + 10000, wanted.total() + 10000
    scored = []
    for doc_id, text, *_ in rows:
        found = words(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((raw[b] + 1) * t_all))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = defaultdict(list)
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        ranks[row[0]].append(rank)
    return scored, ranks


@pytest.mark.parametrize("few_keys", [10_000, 1])
def test_sample_equals_plain_sort(spark, monkeypatch, few_keys):
    monkeypatch.setattr(sample, "FEW_KEYS", few_keys)
    rows, target = _rows(150, 3), ["The river Stone bright", None, "", "seven seven X9Y"]
    got = sample.draw_like_target(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    scored, ranks = _plain_sample(rows, target, 30, 20)
    assert sorted((r.doc_id or -1, r.n_features, r.weight, r.score) for r in got) == sorted((r[0] or -1, *r[1:]) for r in scored)
    drawn = defaultdict(list)
    for row in got:
        if row["rank"]:
            drawn[row.doc_id].append(row["rank"])
    assert {i: sorted(r) for i, r in drawn.items()} == ranks


def test_kth_key_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(sample, "FEW_KEYS", 1)
    pairs = [(random.Random(i).randrange(4), i % 5) for i in range(300)]
    keys = spark.createDataFrame(pairs, "first long, second long").repartition(5)
    for k in (1, 17, 150, 299, 300):
        assert sample.kth_key(keys, k) == sorted(pairs)[k - 1]


def test_sample_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert sample.draw_like_target(nothing, nothing).collect() == []
