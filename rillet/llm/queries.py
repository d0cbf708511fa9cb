"""The text operators applied to whole tables, with their production settings.

Every function takes the session and the folder of tables.  Where an operator
returns long texts, spans or files, the function here returns digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import byte_bpe, decontaminate, importance, jaccard_join, language_id, multi_index, personal_data, piece_count, source_divergence, target_sample, url_rules, warc
from rillet.llm.session import prepare
from rillet.session import scratch_path
from rillet.sources.tables import read_table


def vocabulary_path() -> str:
    """The multilingual byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    prepare(spark)
    bpe = byte_bpe.BpeColumns(spark, vocabulary_path())
    encoded = read_table(spark, base, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of words, word pieces and unknown words of every document."""
    prepare(spark)
    counted = piece_count.piece_counts(spark, vocabulary_path(), F.col("text"))
    return read_table(spark, base, "documents").select("doc_id", counted.alias("c")).select("doc_id", "c.*")


def is_held_out(doc_id: str = "doc_id"):
    """The fold of documents that the language classifier never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    prepare(spark)
    docs = read_table(spark, base, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(F.col("doc_id").isNotNull() & ~is_held_out()))
    found = language_id.predict_language(dictionaries, F.col("text"))
    return docs.select("doc_id", is_held_out().alias("held_out"), found.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.margin", "p.accepted"
    )


def good_ids(spark: SparkSession, base: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return read_table(spark, base, "labels").where("quality = 1").select("doc_id")


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents drawn by importance resampling towards those labelled as good."""
    prepare(spark)
    docs = read_table(spark, base, "documents")
    model = importance.learn_importance(docs, good_ids(spark, base))
    weights, threshold = importance.resample(docs, model)
    return weights.where(F.col("sampling_key") >= threshold)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class, copies and links of every document."""
    prepare(spark)
    return jaccard_join.similar_texts(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark question, also one with other numbers, names or units."""
    prepare(spark)
    return decontaminate.contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    prepare(spark)
    return multi_index.nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rules and verdict of every page's URL."""
    prepare(spark)
    return url_rules.judge_urls(read_table(spark, base, "pages"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page to web archives and returns what is read back from them."""
    prepare(spark)
    pages = read_table(spark, base, "pages").select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    index = warc.write_archives(pages, scratch_path(spark, "web-archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words depart from those of the other sources and of its whole language."""
    prepare(spark)
    return source_divergence.source_divergence(read_table(spark, base, "documents"))


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every document towards the benchmark's words, and the rank of those drawn."""
    prepare(spark)
    drawn = target_sample.draw_like_target(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and digest of values in their usual form, and the places of all found."""
    prepare(spark)
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(personal_data.learn_spans(docs), F.col("text"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    both = F.array_sort(F.transform(F.concat("f.strict", "f.added"), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"])))
    named = F.transform("f.strict", lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return docs.select("doc_id", found.alias("f")).select(
        "doc_id", *counts, F.sha2(_span_list(F.col("f.strict")), 256).alias("base_sha256"), _span_list(both).alias("spans")
    )
