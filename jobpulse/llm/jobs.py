"""The operators applied to a folder of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  ``data_dir`` holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.decontaminate import find_contamination
from jobpulse.llm.html_text import extract_main_text
from jobpulse.llm.importance import draw_documents, importance_weights
from jobpulse.llm.jaccard_join import similar_groups
from jobpulse.llm.language import fit_languages, identify_languages
from jobpulse.llm.packing import pack_documents
from jobpulse.llm.quality import CUT, fit_quality, score_quality
from jobpulse.llm.repeated_spans import remove_repeats
from jobpulse.llm.token_counts import token_counts
from jobpulse.llm.top_k import top_k
from jobpulse.llm.toxicity import fit_toxicity, score_toxicity
from jobpulse.llm.warc import read_archive, write_archive
from jobpulse.session import work_dir

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone; null ids are in no fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector, over components in
    units of 1/1024.  Vectors without an id, or with missing or non-finite components, take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (_table(spark, data_dir, "embeddings")
               .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
                       .alias("vector")))
    queries = vectors.filter(F.col("vec_id") % 100 == 0).dropDuplicates(["vec_id"])
    return top_k(spark, vectors, queries, 10)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, fold = _table(spark, data_dir, "documents"), _fold(4)
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").filter(fold != 2))
    return (score_toxicity(docs, model)
            .select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 4096 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(spark, docs, _tokenizer_file(), SEQUENCE_TOKENS, END_TOKEN)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_contamination(spark, _table(spark, data_dir, "documents"),
                              _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (remove_repeats(spark, docs, 50)
            .select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                    F.sha2("repeats.kept", 256).alias("kept_sha256")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as it is read back from a new archive in the session's work folder."""
    folder = f"{work_dir(spark)}/page-archive-{uuid.uuid4().hex}"
    record_set = write_archive(_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder, record_set).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of at least 0.85 Jaccard similarity over 4-word shingles join."""
    return similar_groups(spark, _table(spark, data_dir, "documents"), 4, 85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, fold = _table(spark, data_dir, "documents").select("doc_id", "text"), _fold(5)
    model = fit_quality(docs, _table(spark, data_dir, "labels").filter(fold != 0))
    return (score_quality(docs, model)
            .select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= CUT).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts(_table(spark, data_dir, "documents"), _tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs, fold = _table(spark, data_dir, "documents").select("doc_id", "text", "lang"), _fold(5)
    found = identify_languages(docs, fit_languages(docs.filter(fold != 0)))
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents with at least 20 words, drawn by how much they read like the benchmark."""
    weighted = importance_weights(spark, _table(spark, data_dir, "documents"),
                                  _table(spark, data_dir, "benchmark"))
    return draw_documents(spark, weighted, percent=25, least_words=20, seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
