"""Feed jobs: stream the feed table through the streaming operators, then
read each job's final result once everything that has arrived is processed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.operators import metrics as mt
from phraselab.plans import classifier as clf
from phraselab.plans.model_jobs import _tuned
from phraselab.session import read_table, table_path, work_path
from phraselab.streaming import feed as fd

# Raised when what a job keeps in its folder changes form.
LAYOUT = 3


def _source(data_dir: str) -> str:
    return table_path(data_dir, "phrase_feed")


def _job_folder(spark: SparkSession, job: str, data_dir: str, *settings: object) -> str:
    """Where a feed job keeps its progress and result: one folder per source and settings.

    Running the job again goes on from there with what has arrived since.
    """
    key = "|".join(map(str, (LAYOUT, _source(data_dir), *settings)))
    return work_path(spark, job, hashlib.sha1(key.encode()).hexdigest()[:16])


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first deliveries of every feed message."""
    folder = _job_folder(spark, "stream_clean_feed", data_dir)
    fd.run_clean_feed(spark, _source(data_dir), folder)
    return fd.read_clean_feed(spark, folder)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of unlabelled feed messages by the tuned model of the phrase table."""
    _, _, info = _tuned(spark, data_dir)
    folder = _job_folder(spark, "stream_score_feed", data_dir, info["model_id"])
    fd.run_score_feed(spark, _source(data_dir), info["folder"] + "/model", folder)
    return fd.read_score_feed(spark, folder)


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages per UTC event hour and class, up to two hours late."""
    folder = _job_folder(spark, "stream_label_counts", data_dir)
    fd.run_label_counts(spark, _source(data_dir), folder)
    return fd.read_label_counts(spark, folder)


def stream_class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and bucket, summed token counts of labelled feed messages."""
    folder = _job_folder(spark, "stream_class_term_counts", data_dir)
    fd.run_class_term_counts(spark, _source(data_dir), folder)
    return fd.read_class_term_counts(spark, folder)


def stream_incremental_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes table of training phrases plus labelled feed messages, kept current."""
    cfg = clf.ClassifierConfig()
    training = clf.input_fingerprint(spark, [table_path(data_dir, "phrases")])
    folder = _job_folder(spark, "stream_incremental_model", data_dir, training, cfg.key())
    fd.base_counts(clf.shared_training_table(spark, data_dir, cfg), fd.DEFAULT_WIDTH, folder)
    fd.run_incremental_model(spark, _source(data_dir), folder)
    return fd.read_incremental_model(spark, folder)


def stream_feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each run against the latest class the feed gives a phrase."""
    folder = _job_folder(spark, "stream_feedback_accuracy", data_dir)
    fd.run_feed_labels(spark, _source(data_dir), folder)
    labels = fd.read_feed_labels(spark, folder).select("phrase_id", F.col("sentiment").alias("feed_label"))
    log = read_table(spark, data_dir, "prediction_log").select("run_id", "phrase_id", "predicted_sentiment")
    rows = log.join(labels, "phrase_id").select(
        "run_id",
        F.lit(0.0).alias("label"),
        F.when(F.col("predicted_sentiment") == F.col("feed_label"), 0.0).otherwise(1.0).alias("prediction"),
    )
    return mt.accuracy(rows, ["run_id"])


def merge_feed_into_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest labelled feed message of each phrase into the phrase table."""
    from phraselab.plans.merge import merge_feed

    table = work_path(spark, f"phrase_table-{LAYOUT}", clf.input_fingerprint(spark, [table_path(data_dir, "phrases")]))
    feed = spark.read.schema(fd.FEED_SCHEMA).parquet(_source(data_dir))
    return merge_feed(spark, data_dir, feed, table, clf.input_fingerprint(spark, [_source(data_dir)]))


# --- final results of feed jobs in plain SQL, over views named after the tables --

_PADDING_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

STREAM_LABEL_COUNTS_SQL = f"""
WITH f AS (
  SELECT feed_id, NULLIF(trim(sentiment, {_PADDING_SQL}), '') AS sentiment, event_time, arrival_time,
    row_number() OVER (PARTITION BY feed_id ORDER BY arrival_time) AS delivery
  FROM phrase_feed
),
w AS (
  SELECT sentiment, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS window_start, arrival_time
  FROM f WHERE delivery = 1 AND sentiment IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start, sentiment, CAST(count(*) AS BIGINT) AS n FROM w
WHERE arrival_time <= window_start + INTERVAL 3 HOUR
GROUP BY window_start, sentiment
"""

STREAM_FEEDBACK_ACCURACY_SQL = f"""
WITH f AS (
  SELECT phrase_id, NULLIF(trim(sentiment, {_PADDING_SQL}), '') AS sentiment, event_time, arrival_time, feed_id
  FROM phrase_feed
),
l AS (
  SELECT phrase_id, sentiment AS feed_label,
    row_number() OVER (PARTITION BY phrase_id ORDER BY event_time DESC, arrival_time DESC, feed_id DESC) AS r
  FROM f WHERE sentiment IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.run_id, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE p.predicted_sentiment = l.feed_label) AS BIGINT) AS correct,
  count(*) FILTER (WHERE p.predicted_sentiment = l.feed_label) / count(*) AS accuracy
FROM prediction_log p JOIN l ON p.phrase_id = l.phrase_id AND l.r = 1
GROUP BY p.run_id
"""


def feed_lateness_profile(spark: SparkSession, data_dir: str, lateness_hours: int = 2) -> DataFrame:
    """How late feed messages arrive, per UTC hour of arrival.

    Each message counts once (its first delivery).  Its kind is ``no_time``
    (no event time), ``skewed`` (arrived before its event time), ``on_time``
    (arrived within its event hour), ``late`` (after the hour but within the
    lateness allowance) or ``too_late``.  One row per arrival hour and kind:
    ``arrival_hour``, ``kind``, ``n``, and ``share`` of that hour's messages.
    """
    from pyspark.sql import Window

    feed = spark.read.schema(fd.FEED_SCHEMA).parquet(_source(data_dir))
    first = feed.groupBy("feed_id").agg(F.min_by(F.struct("event_time", "arrival_time"), "arrival_time").alias("m"))

    def hour(c):
        return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)

    event, arrival = F.col("m.event_time"), F.col("m.arrival_time")
    window_end = hour(event) + F.expr("INTERVAL 1 HOUR")
    kind = (
        F.when(event.isNull(), "no_time")
        .when(arrival < event, "skewed")
        .when(arrival < window_end, "on_time")
        .when(arrival <= window_end + F.expr(f"INTERVAL {lateness_hours} HOURS"), "late")
        .otherwise("too_late")
    )
    counts = first.select(hour(arrival).alias("arrival_hour"), kind.alias("kind")).groupBy("arrival_hour", "kind").agg(
        F.count("*").alias("n")
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("arrival_hour")))
