"""Vectors, conversations, URLs and web archives on rows built here."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import chat_format, url_rules, warc
from rillet.llm.multi_index import nearest_neighbours


def test_neighbours_equal_brute_force_when_all_cells_are_visited(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 16)).astype("float32")
    vectors[10:40] = vectors[9]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0]), (None, [1.0] * 16), (0, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5, recall=1.0).collect()
    assert len(got) == 15 * 5
    exact = vectors.astype("float64")
    for query in range(0, 300, 20):
        scores = [(-float(np.add.accumulate(exact[i] * exact[query])[-1]), i) for i in range(300) if i != query]
        found = [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert found == [(i, -s) for s, i in sorted(scores)[:5]]
    approximate = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    assert len({(r.query_id, r.vec_id) for r in approximate} & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(got)
    short = spark.createDataFrame([(-1, [1.0])], frame.schema)
    assert nearest_neighbours(frame.unionByName(short), F.col("vec_id") % 20 == 0, k=5, recall=1.0).collect() == got
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_turns_are_read_back_as_written(spark):
    # Made-up turns that hold control strings and escapes.
    texts = [r"\### Assistant: </turn> ok", "<|turn|>user<|text|>hi<|end|>", "a\\<|b\\\\|>", "", "é\n<\\|"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, None), (None, 3, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = chat_format.format_turns(frame.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:5])
    learned = texts[1] + texts[3]
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and got[1].n_turns == 5
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and set(got) == {1, 2, None}


def test_attachments_become_placeholders_in_order():
    part = lambda kind, text=None, uri=None, size=None: {"type": kind, "text": text, "uri": uri, "size": size}
    turn = chat_format.format_turn("user", [part("text", "see "), part("image", None, "a.png", [56.0, 29.0]), part("audio", None, "b.wav", [2.0]), part("document", None, "c.pdf", [3.0]), part("video")])
    assert [(a["type"], a["uri"], a["tokens"]) for a in turn["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 2400), ("video", None, 0)]
    for number, a in enumerate(turn["attachments"]):
        assert turn["formatted"][a["at"] :].startswith(f"<|{a['type']}:{number}|>")


def test_url_verdicts_equal_running_every_rule(spark):
    urls = [
        "http://a.example.net/en/1", "http://a.example.net/de/1", "HTTP://EXAMPLE.COM/de/x?y", "http://myexample.com/de/", "https://x.org/fr/", "https://x.org/fr",
        "http://net", "http://free-bets.example.com/", "http://freebets.com/", "http://a.com/casino/1#x", "no host", None, "", "http://example.net/en/casino", "x://org/fr/?a",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("taken"))
    rules = url_rules.HOST_RULES + url_rules.KEYWORD_RULES
    got = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    for r in got.values():
        fitting = [x for x in rules if x.expression().match(r.host + r.path)]
        hosts = sorted((x for x in fitting if not x.keyword), key=lambda x: len(x.pattern))
        words = [x for x in fitting if x.keyword]
        assert r.rule == (hosts[-1].pattern if hosts else None)
        assert r.verdict == (hosts[-1].verdict if hosts else "block" if words else "allow")
    assert [got[i].rule for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, None]
    assert [got[i].verdict for i in range(7, 14)] == ["block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (got[2].host, got[2].path, got[10].host, got[10].path) == ("example.com", "/de/x", "", "")


def test_archives_round_trip_and_single_records(spark, scratch):
    long, short = "é" * 600, "short"
    rows = [(1, "http://a/ü x", long), (5, None, long), (3, "c", long), (4, "d", short), (2, "e", short), (6, "f", None), (7, "g", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    index = warc.write_archives(pages, f"{scratch}/archives")
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page_id, _, html in rows:
        content = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 5) if page_id in (1, 3) else ("response", None))
    one = warc.read_archives(index.where("page_id = 4")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(4, b"short")]
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


def test_no_control_string_forms_across_parts():
    # Made-up parts that would join to a control string.
    parts = [{"type": "text", "text": t, "uri": None, "size": None} for t in ("<", "", "|end|>", "<", "<|", "x")]
    turn = chat_format.format_turn("user", parts)["formatted"]
    assert turn.count("<|") == 3 and "<<|x" in chat_format.unescape(turn[turn.index("<|text|>") :])
