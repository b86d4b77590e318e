"""Upsert of labelled feed messages into a phrase table.

The table is a folder of versions.  A merge joins the newest complete version
with the feed's latest labelled message per phrase and writes the result once,
as the next version, which counts from the moment its completion marker is
there.  Readers therefore see the old table whole until the new one is, and a
merge that dies leaves only a version that nobody reads and the next merge
replaces.  A version names the feed it applied; applying that again writes
nothing.

A row taken from a feed keeps the times and id of its message, and only a later
message replaces it.  So feeds may be applied in any order, and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.sources import io
from phraselab.session import fresh_path
from phraselab.streaming.feed import LATEST, latest_feed_labels

COLUMNS = ["phrase_id", "sentence_id", "phrase", "sentiment", "origin"]
MESSAGE = "struct<event_time:timestamp,arrival_time:timestamp,feed_id:bigint>"


def current_version(spark: SparkSession, table: str) -> tuple[int, dict] | None:
    """Number and marker of the newest complete version."""
    fs, path = io._fs_path(spark, table)
    if not fs.exists(path):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(path))
    for number in sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True):
        info = io.completion_info(spark, f"{table}/v={number}")
        if info is not None:
            return number, info
    return None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the table."""
    return _stored(spark, table).select(*COLUMNS)


def _stored(spark: SparkSession, table: str) -> DataFrame:
    number, _ = current_version(spark, table)
    return spark.read.parquet(f"{table}/v={number}")


def base_table(spark: SparkSession, data_dir: str, staging: str) -> DataFrame:
    """Valid phrases, one row per phrase id (the smallest by class value, phrase and sentence)."""
    report = io.ingest_phrases(spark, data_dir, staging)
    valid = io.read_valid_phrases(spark, report)
    one = valid.groupBy("phrase_id").agg(
        F.min_by(F.struct("sentence_id", "phrase", "sentiment"), F.struct("sentiment", "phrase", "sentence_id")).alias("r")
    )
    return one.select("phrase_id", "r.*", F.lit("base").alias("origin"))


def merge(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows replace or add phrases, unless a later message has already; everything else is kept.

    ``message`` holds what tells a row's message from later ones; a table
    without that column is taken as one that no feed has changed.
    """
    if "message" not in current.columns:
        current = current.withColumn("message", F.lit(None).cast(MESSAGE))
    latest = latest_feed_labels(feed).withColumn("message", F.struct(*LATEST)).alias("new")
    joined = current.alias("old").join(latest, F.col("old.phrase_id").eqNullSafe(F.col("new.phrase_id")), "full_outer")
    replaced = F.col("new.sentiment").isNotNull() & (
        F.col("old.message").isNull() | (F.col("new.message") > F.col("old.message"))
    )

    def newest(column: str):
        return F.when(replaced, F.col(f"new.{column}")).otherwise(F.col(f"old.{column}")).alias(column)

    return joined.select(
        F.coalesce("old.phrase_id", "new.phrase_id").alias("phrase_id"),
        *[newest(c) for c in ("sentence_id", "phrase", "sentiment")],
        F.when(replaced, F.lit("feed")).otherwise(F.col("old.origin")).alias("origin"),
        newest("message"),
    )


def merge_feed(
    spark: SparkSession, data_dir: str, feed: DataFrame, table: str, feed_key: str | None = None
) -> DataFrame:
    """Apply ``feed`` to the table at ``table`` (begun from the phrases when absent).

    ``feed_key`` names the feed's version; applying the version the table
    already holds writes nothing.
    """
    number, info = current_version(spark, table) or (0, {})
    if feed_key is not None and info.get("feed") == feed_key:
        return read_table(spark, table)
    staging = fresh_path(spark, "merge_ingest")
    try:
        current = _stored(spark, table) if number else base_table(spark, data_dir, staging)
        version = f"{table}/v={number + 1}"
        merge(current, feed).write.mode("overwrite").parquet(version)
        io.mark_complete(spark, version, {"feed": feed_key})
    finally:
        fs, path = io._fs_path(spark, staging)
        fs.delete(path, True)
    return read_table(spark, table)
