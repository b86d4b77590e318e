"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phraselab.llm import line_runs, mixing, ngram_join, packing, quality
from phraselab.llm.jobs import vocabulary
from phraselab.llm.tables import saved
from phraselab.session import read_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return quality.keep_good_documents(docs)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents made of nothing else."""
    return line_runs.drop_repeated_passages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return ngram_join.keep_one_of_each(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics are balanced."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", reject_bad_documents),
    ("passages", delete_repeated_passages),
    ("near_copies", drop_near_copies),
    ("mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
