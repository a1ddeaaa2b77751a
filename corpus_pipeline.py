"""From raw documents to training sequences, in five stages.

Every stage is a function of ``(spark, docs, sf_dir)``: it works on all documents that the stage
before it kept and returns a DataFrame.  All but the last keep the columns of the documents,
whatever they are, beside ``doc_id`` and ``text``.  ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.decontaminate import find_contamination
from jobpulse.llm.jaccard_join import similar_groups
from jobpulse.llm.packing import pack_documents
from jobpulse.llm.quality import CUT, fit_quality, score_quality
from jobpulse.llm.repeated_spans import remove_repeats
from jobpulse.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learned from ``labels``, places above its cut."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, score_column="__quality").filter(F.col("__quality") >= CUT).drop("__quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that links of at least 0.8 similarity over
    5-word shingles join.  Rows without an id stay; rows that repeat id and text stay once."""
    copies = (similar_groups(spark, docs, words_per_shingle=5, percent=80)
              .filter("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier document holds.  Characters that a
    cut splits go too, and so do documents of which nothing but white space is left."""
    cut = remove_repeats(spark, docs, into="__repeats").withColumn("__text", F.col("__repeats.kept").cast("string"))
    whole = F.when(F.is_valid_utf8("__text"), F.col("__text")).otherwise(
        F.replace(F.make_valid_utf8("__text"), F.lit("�"), F.lit("")))
    changed = F.col("__repeats.n_removed") > 0
    text = F.when(changed, whole).otherwise(F.col("text"))
    cut = cut.filter(~changed | (F.trim(F.regexp_replace(whole, r"\s+", " ")) != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.char_length(whole)).otherwise(F.col("n_chars")))
    return cut.withColumn("text", text).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``.  Texts are told apart by their digest, so that
    rows without an id are judged too."""
    keyed = docs.withColumn("__digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    leaks = (find_contamination(spark, keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "__digest")
             .select("__digest").distinct())
    return keyed.join(leaks, "__digest", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark, docs, tokenizer, capacity=4096, end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir))
    return docs
