"""Operators on documents, each against a plain version or planted rows; all texts are made up."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import decontaminate, importance, language_id
from rillet.llm.jaccard_join import least_matches, shingles, similar_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud paper green walks under bright seven lamp garden quiet north bread music often window salt early train".split()
OTHER = "fluss stein wolke papier gehen unter hell lampe garten ruhig norden brot musik fenster salz zug und der die nicht".split()


def _prose(seed, n=60, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def test_similar_texts_equal_brute_force(spark):
    texts = []
    for group in range(6):
        base = _prose(group, 80).split()
        for copy in range(6):
            changed = list(base)
            for at in random.Random(100 * group + copy).sample(range(80), copy):
                changed[at] = f"x{copy}{at}"
            texts.append((len(texts), " ".join(changed)))
    texts += [(100, texts[0][1].upper() + "!"), (101, None), (102, ""), (103, "two words"), (104, "Two words."), (105, "..."), (100, texts[0][1])]
    got = similar_texts(_docs(spark, texts).withColumn("class_id", F.lit("taken"))).collect()
    assert len(got) == len(texts)

    sets = {i: frozenset(shingles(t).tolist()) for i, t in texts}
    different = set(sets.values()) - {frozenset()}
    linked = {s: {o for o in different if o != s and len(s & o) >= 0.8 * len(s | o)} for s in different}
    for row in got:
        own = sets[row.doc_id]
        reached, waiting = {own}, [own]
        while waiting:
            for other in linked.get(waiting.pop(), set()) - reached:
                reached.add(other)
                waiting.append(other)
        ids = [i for i, s in sets.items() if s in reached] if own else [row.doc_id]
        assert (row.class_id, row.n_links) == (min(ids), len(linked.get(own, ()))), row


def test_fewer_matches_are_needed_with_a_lower_threshold():
    assert all(a < b for a, b in zip(least_matches(0.5, 1e-6), least_matches(0.8, 1e-6)))


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "Then the baker Tom sells 12 loaves for 30 dollars and keeps 5 loaves for his friend Ann until the evening market closes"
    changed = question.replace("12", "40").replace("30", "75").replace("Tom", "Max").replace("Ann", "Eva")
    mixed = re.sub(r"\d+", "9", changed)
    rows = [(1, f"Some words before. {question}. And after."), (2, f"Intro.\n{changed}."), (3, _prose(1)), (4, None), (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"), (7, mixed)]
    benchmark = spark.createDataFrame([(0, question), (1, None), (2, "too short"), (3, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    docs = _docs(spark, rows).withColumns({c: F.lit("taken") for c in ("text_hash", "_id", "_hash", "doc")})
    got = {r.doc_id: r for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert set(got) == {1, 2, 7} and {r.item_id for r in got.values()} == {0}
    assert got[1].n_changed == 0 and got[2].n_changed == 4
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_each_version_of_a_question_is_judged_on_its_own(spark):
    question = "then the baker sells 12 loaves for 30 dollars and keeps 5 loaves for the friend who comes before the evening market closes"
    other = question.replace("12", "41").replace("30", "76").replace("5 loaves", "8 loaves")
    third = question.replace("12", "17").replace("30", "29").replace("5 loaves", "3 loaves")
    longer = other.replace("and keeps", "and then also keeps")
    rows = [(1, f"{question}. {other}."), (None, f"{other}. {_prose(1)}. {third}."), (3, f"{longer}. {longer.replace('41', '52')}."), (4, _prose(2))]
    benchmark = spark.createDataFrame([(0, question)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contaminated(_docs(spark, rows), benchmark).collect()}
    assert set(got) == {1, None, 3}
    assert (got[1].share, got[1].n_changed, got[None].share, got[None].n_changed) == (1.0, 0, 1.0, 3)
    assert [r.doc_id for r in decontaminate.without_contaminated(_docs(spark, rows), benchmark).collect()] == [4]


def test_a_common_phrase_is_no_benchmark_question(spark):
    questions = [
        "Sales rose from 5 to 10 percent of the total.", "It rose from 5 to 10.",
        "Add 1 2 3 4 5 6 7 to what you get from 5 and to the rest.",
    ]
    clean = ["Prices fell from 3 to 7 percent of the average.", "It rose from 3 to 7.", "That is what you get from 8 and to the left."]
    leaks = ["Sales rose from 3 to 7 percent of the total.", questions[1], questions[2].replace("5", "9")]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = list(enumerate(f"{_prose(i)}. {t} {_prose(9 + i)}." for i, t in enumerate(leaks + clean)))
    got = decontaminate.contaminated(_docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (2, 2)]


def test_short_and_number_heavy_questions_are_found_word_for_word(spark):
    questions = ["What is the capital of France?", "12 + 7 - 3 + 8 - 5 + 9 + 4 = ?", "Who wrote Hamlet?"]
    others = ["What is the capital of Spain?", "12 + 7 - 3 + 8 - 5 + 9 + 6 = ?", "It was the man who wrote Hamlet in a year."]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = list(enumerate(f"{_prose(i)}. {t} {_prose(9 + i)}." for i, t in enumerate(questions + others)))
    got = decontaminate.contaminated(_docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_changed) for r in got) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]


def test_very_long_lists_of_numbers_and_names_become_slots(spark):
    rows = spark.createDataFrame([("we saw " + "1." * 50_000,), ("we saw" + " Abc" * 50_000,)], "text string")
    for words in (decontaminate.template, decontaminate.template_with_values):
        assert [r.n for r in rows.select(F.size(words(F.col("text"))).alias("n")).collect()] == [4, 3]


def test_very_long_runs_of_numbers_and_breaks_become_sentences(spark):
    rows = spark.createDataFrame([("1." * 50_000,), ("?! " * 50_000,)], "text string")
    assert [r.n for r in rows.select(F.length(decontaminate._sentences(F.col("text"))).alias("n")).collect()] == [100_005, 3]


def test_language_of_held_out_texts(spark):
    learned = [(i, _prose(i, words=WORDS if i % 2 else OTHER)) for i in range(60)]
    docs = _docs(spark, learned).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    dictionaries = language_id.learn_dictionaries(docs)
    new = [(i, _prose(1000 + i, words=WORDS if i % 2 else OTHER)) for i in range(40)] + [(90, None), (91, ""), (92, "123 !?"), (93, "½ ² Ⅷ ①")]
    found = _docs(spark, new).select("doc_id", language_id.predict_language(dictionaries, F.col("text")).alias("p"))
    got = {r.doc_id: r.p for r in found.collect()}
    assert all(got[i].lang == ("en" if i % 2 else "de") and 0 <= got[i].score <= 1 for i in range(40))
    assert all(got[i].lang == "und" and not got[i].accepted for i in (90, 91, 92, 93))


def test_language_is_learned_from_the_whole_text(spark):
    texts = [(i, "x1 " * 500 + _prose(i, 900, WORDS if i % 2 else OTHER)) for i in range(40)]
    docs = _docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    classifier = language_id.CompressionClassifier(language_id.learn_dictionaries(docs))
    assert all(classifier.classify(_prose(500 + i, words=WORDS if i % 2 else OTHER))[0] == ("en" if i % 2 else "de") for i in range(20))


def test_copies_of_one_text_do_not_fill_a_dictionary(spark):
    passage = " ".join(OTHER[:3] * 60)
    texts = [_prose(i, 150) for i in range(300)]
    several = [(i, t) for i, t in enumerate(texts)]
    once = language_id.learn_dictionaries(_docs(spark, several + [(900, passage)]))
    often = language_id.learn_dictionaries(_docs(spark, several + [(900 + i, passage) for i in range(500)]))
    assert once == often and len(once["en"]) <= language_id.DICTIONARY_BYTES
    # Counted plainly over whole texts: what more texts hold than the first phrase without room is all in.
    held = Counter()
    for words in {t: t.split() for t in [*texts, passage]}.values():
        held.update({" ".join(words[max(i - 2, 0) : i + 1]) for i in range(len(words))})
    room, least = language_id.DICTIONARY_BYTES, 0
    for phrase, count in held.most_common():
        room -= len(phrase) + 1
        if room < 0:
            least = count
            break
    common = [p for p, count in held.items() if count > least]
    assert len(common) > 100 and all(f" {p} ".encode() in b" " + once["en"] for p in common)


def test_very_long_texts_and_words_teach_within_bounds(spark):
    letters = "".join(random.Random(3).choices("abcdefgh", k=300_000))
    late = "x1 " * 100_000 + _prose(4, 2_000, OTHER) + " 77" * 100_000
    docs = spark.createDataFrame([(letters, "one word"), (late, "late"), (None, "late"), ("...", "signs"), ("word", None)], "text string, lang string")
    learned = language_id.learn_dictionaries(docs)
    assert {lang: 10_000 < len(d) <= language_id.DICTIONARY_BYTES for lang, d in learned.items()} == {"one word": True, "late": True}
    assert language_id.CompressionClassifier(learned).classify(_prose(5, words=OTHER))[0] == "late"


def test_importance_sample_prefers_texts_like_the_target(spark):
    good = [(i, _prose(i, 200)) for i in range(300)]
    bad = [(1000 + i, " ### ".join(OTHER[i % 5 :] * 9)) for i in range(60)]
    docs = _docs(spark, good + bad + [(2000, None), (2001, " ")])
    model = importance.learn_importance(docs, docs.where("doc_id < 150").select("doc_id"))
    weights, threshold = importance.resample(docs, model)
    kept = {r.doc_id for r in weights.where(F.col("sampling_key") >= threshold).collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & {i for i, _ in bad} and not kept & {2000, 2001}
    few, threshold = importance.resample(docs, model, k=10)
    assert few.where(F.col("sampling_key") >= threshold).count() == 10


def test_copies_do_not_change_the_importance_of_a_text(spark):
    texts = [(i, _prose(i, 200)) for i in range(40)]
    labelled = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    once = importance.learn_importance(_docs(spark, texts), labelled)
    often = importance.learn_importance(_docs(spark, texts + [(100 + i, texts[30][1]) for i in range(300)]), labelled)
    assert all(once.log_weight(t) == often.log_weight(t) for _, t in texts)


def test_kth_largest_equals_sorting(spark):
    values = [random.Random(1).gauss(0, 9) for _ in range(500)] + [3.0] * 50 + [None]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    expected = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 100, 222, 550):
        assert importance.kth_largest(frame, "v", k, bins=8, sort_at_most=5) == expected[k - 1]
    assert importance.kth_largest(frame, "v", 551) == float("-inf")


def test_one_document_of_each_class_stays_with_repeated_and_missing_ids(spark, scratch):
    first, second, third = (_prose(i, 80) for i in (1, 2, 3))
    rows = [(1, first), (2, first + " end"), (2, second), (None, third), (None, third + " end"), (None, third)]
    kept = corpus_pipeline.keep_one_of_each_class(spark, _docs(spark, rows), scratch).collect()
    assert sorted(r.text[:60] for r in kept) == sorted(t[:60] for t in (first, second, third))
    assert {r.doc_id for r in kept} == {1, 2, None}


def test_stages_take_odd_and_empty_documents(spark, scratch):
    spark.createDataFrame([(1, 1), (1, 1), (None, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, _prose(5, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, _prose(1), "en", "s", 1), (1, _prose(1), "en", "s", 1), (None, _prose(2), None, None, None), (3, None, None, None, None), (4, "", "en", "s", 0)]
    odd = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, odd.limit(0)):
            got = stage(spark, docs, scratch)
            assert name == corpus_pipeline.STAGES[-1][0] or got.columns == docs.columns
            assert got.count() <= docs.count()
