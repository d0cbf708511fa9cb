"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage gets the documents that the one before it kept.  All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import byte_bpe, decontaminate, importance, jaccard_join, language_id, queries
from rillet.llm.session import prepare
from rillet.session import scratch_path
from rillet.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled as good."""
    prepare(spark)
    model = importance.learn_importance(docs, queries.good_ids(spark, sf_dir))
    return importance.drawn_documents(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    prepare(spark)
    dictionaries = language_id.learn_dictionaries(docs)
    found = language_id.predict_language(dictionaries, F.col("text"))
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where("found.accepted").select("doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id, and without repeats of it.

    Ids may be missing or repeated, so a document is known by its id and text; one without an id comes last.
    """
    prepare(spark)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    classes = jaccard_join.similar_texts(docs.select(key.alias("doc_id"), "text"))
    others = classes.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("other")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    return rows.join(others, F.col("key").eqNullSafe(F.col("other")), "left_anti").select("doc.*").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    prepare(spark)
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    prepare(spark)
    bpe = byte_bpe.BpeColumns(spark, queries.vocabulary_path())
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; what each stage returns is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
