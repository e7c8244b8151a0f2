"""The corpus operations over whole tables: ``(spark, data_dir) -> DataFrame``.

Tokenizer files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.llm import (
    byte_bpe,
    centroids,
    html_text,
    languages,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    surrogates,
    token_counts,
    top_k,
    warc,
)
from stationkit.llm.common import read

#: Longest context of the model that the corpus is for.
CONTEXT_TOKENS = 1024


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed to smoothed weights; ``copy`` numbers a document's copies."""
    return mixing.mixed(read(spark, data_dir, "documents"), copy="copy")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality.quality_report(read(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = read(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = token_counts.with_token_counts(sized, _tokenizer("byte_bpe_50k.json"), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and checksums of ids and bytes."""
    return token_digests(read(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    rows = byte_bpe.digests(docs, ranks, ["doc_id"], "digest")
    return rows.select("doc_id", "digest.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by its text. A quarter of them, ``held_out``, teaches nothing."""
    docs = read(spark, data_dir, "documents")
    docs = docs.select("doc_id", F.coalesce(languages.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text", "lang")
    model = languages.learned(docs.where("not held_out"))
    return languages.with_language(docs, model, ["doc_id", "held_out"])


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster of 16, its distance, and the inertia of the clustering."""
    return centroids.clusters(read(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives and lists the records read back from them."""
    index = warc.write_archives(read(spark, data_dir, "pages"))
    return warc.read_records(index, payloads=False).drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one."""
    vectors = top_k.quantised(read(spark, data_dir, "embeddings"))
    return top_k.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.extracted(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, and how many were.

    The key comes from the setting ``spark.stationkit.surrogateKey``; without
    one, surrogates protect against readers, not against whoever knows this code.
    """
    key = spark.conf.get("spark.stationkit.surrogateKey", "stationkit")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key, "n_replaced")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by three-word shingles."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), 3, 90)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many it lost."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, "n_removed")
