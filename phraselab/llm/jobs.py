"""Jobs over whole corpus tables: each reads its table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.llm import archives, extraction, lexical_search, line_runs, mixing, ngram_join, packing, quality
from phraselab.llm import repeated_bytes, secret_scan, token_counts, top_k
from phraselab.session import fresh_path, read_table

QUERY_EVERY = 50
NEAREST = 5


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list every capture."""
    path = fresh_path(spark, "corpus", "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), path)
    return archives.list_captures(archives.read_captures(spark, path))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document in a mixture balanced by source, language and topic."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of similar texts of every document."""
    return ngram_join.join_similar(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.exact_top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEAREST)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extraction.extract_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a checksum of the known ones' places, all places."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(F.col("known_spans").cast("binary"), 256).alias("base_sha256"),
        "spans",
        "n_entropy",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it and its host pass."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def delete_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return line_runs.delete_repeated_passages(read_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for the words of each benchmark item."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.rank_documents(docs, items)


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
