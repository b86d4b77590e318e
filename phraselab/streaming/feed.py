"""Structured Streaming jobs over the phrase feed.

The feed is a folder (or file) of Parquet messages read as a stream in
arrival order.  A message is one ``feed_id``; redeliveries repeat it with a
later ``arrival_time``, and a message's first delivery is the one that
counts.  Every job:

* takes each message's earliest delivery of a batch and leaves out messages
  that an earlier batch accepted (their ids are kept beside the result);
* writes one folder per batch id with overwrite, so a batch replayed after a
  failure replaces its own output;
* keeps its offsets and state under a checkpoint folder, so stopping and
  restarting it at any point neither loses nor repeats a message.

``run_*`` functions start a query over whatever has arrived
(``availableNow``) and wait for it, or keep it running when
``spark.phraselab.streamInterval`` is set; ``read_*`` functions read the
result from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from phraselab.functions.text import trim_class
from phraselab.operators import stages as st
from phraselab.operators.features import DEFAULT_WIDTH, tokenize
from phraselab.operators.naive_bayes import class_sums, naive_bayes_table
from phraselab.session import spread
from phraselab.sources import io

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("phrase_id", T.LongType()),
        T.StructField("sentence_id", T.LongType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

DEFAULT_LATENESS = "2 hours"
# Session setting that turns the feed jobs into continuously running queries.
STREAM_INTERVAL_CONF = "spark.phraselab.streamInterval"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its declared schema.

    ``source`` is a folder that new files arrive in, or a single file (then
    its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = io._fs_path(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    return reader.parquet(source)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message, its earliest delivery, with its class trimmed (null when unlabelled)."""
    order = F.struct("arrival_time", *[c for c in feed.columns if c != "arrival_time"])
    first = feed.groupBy("feed_id").agg(F.min_by(F.struct(*feed.columns), order).alias("first"))
    return first.select("first.*").withColumn("sentiment", trim_class("sentiment"))


def _run(writer, checkpoint: str, name: str) -> StreamingQuery:
    """Start a query with its checkpoint.

    By default it processes what has arrived (``availableNow``) and returns
    once done.  With ``spark.phraselab.streamInterval`` set on the session
    (e.g. ``"1 minute"``) it keeps running with that trigger interval and
    returns the running query.
    """
    spark = SparkSession.getActiveSession()
    interval = spark.conf.get(STREAM_INTERVAL_CONF, None) if spark is not None else None
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _run_messages(
    stream: DataFrame, folder: str, name: str, write: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Give ``write`` the new messages of every batch, each message once over all batches."""
    accepted = folder + "/accepted"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch)
        if batch_id and io.path_exists(batch.sparkSession, accepted):
            seen = batch.sparkSession.read.schema("feed_id long, batch long").parquet(accepted)
            fresh = fresh.join(seen.where(F.col("batch") < batch_id), "feed_id", "left_anti")
        fresh.persist()
        try:
            write(fresh, batch_id)
            fresh.select("feed_id").write.mode("overwrite").parquet(f"{accepted}/batch={batch_id}")
        finally:
            fresh.unpersist()

    return _run(stream.writeStream.foreachBatch(process), folder + "/checkpoint", name)


def _clean(df: DataFrame) -> DataFrame:
    return PipelineModel(stages=st.cleaning_stages("phrase")).transform(df)


# --- cleaned feed -------------------------------------------------------------


def run_clean_feed(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean every new message into ``folder/table``."""

    def write(messages: DataFrame, batch_id: int) -> None:
        cleaned = _clean(messages).select("feed_id", "phrase_id", "sentiment", "event_time", "coluna_stemmer")
        cleaned.write.mode("overwrite").parquet(f"{folder}/table/batch={batch_id}")

    return _run_messages(feed_stream(spark, source, max_files_per_trigger), folder, "clean_feed", write)


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What a job wrote to its table; no rows when no message has arrived yet."""
    if not io.path_exists(spark, folder + "/table"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder + "/table").drop("batch")


def read_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _written(
        spark, folder, "feed_id long, phrase_id long, sentiment string, event_time timestamp, coluna_stemmer string"
    )


# --- scored feed --------------------------------------------------------------


def run_score_feed(
    spark: SparkSession, source: str, model_dir: str, folder: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Score every new unlabelled message with the saved model (loaded once)."""
    from phraselab.plans.classifier import score

    model = io.load_model(model_dir)

    def write(messages: DataFrame, batch_id: int) -> None:
        rows = score(model, messages.where(F.col("sentiment").isNull()).drop("sentiment")).select(
            "feed_id", "phrase_id", "prediction", "predicted_sentiment", F.col("probability_arr").alias("probability")
        )
        rows.write.mode("overwrite").parquet(f"{folder}/table/batch={batch_id}")

    return _run_messages(feed_stream(spark, source, max_files_per_trigger), folder, "score_feed", write)


def read_score_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _written(
        spark,
        folder,
        "feed_id long, phrase_id long, prediction double, predicted_sentiment string, probability array<double>",
    )


# --- hourly label counts ------------------------------------------------------


def _hour_window(df: DataFrame, lateness: str) -> DataFrame:
    # UTC hour, independent of the session time zone.
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_time")) / 3600) * 3600)
    deadline = start + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")
    return df.withColumn("window_start", start).withColumn(
        "timely", F.col("event_time").isNotNull() & (F.col("arrival_time") <= deadline)
    )


def run_label_counts(
    spark: SparkSession,
    source: str,
    folder: str,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Record counted and too-late labelled messages.

    A labelled message (its first delivery) counts in the UTC hour of its
    ``event_time`` when it arrived no later than that hour's end plus
    ``lateness``; otherwise, or without an event time, it goes to the
    ``late`` side output with its columns.  Each batch writes
    ``counted/batch=<id>`` and ``late/batch=<id>`` with overwrite, so a
    replayed batch replaces its own output.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        rows = _hour_window(messages.where(F.col("sentiment").isNotNull()), lateness)
        rows.where("timely").select("feed_id", "window_start", "sentiment").write.mode("overwrite").parquet(
            f"{folder}/counted/batch={batch_id}"
        )
        rows.where(~F.col("timely")).drop("timely", "window_start").write.mode("overwrite").parquet(
            f"{folder}/late/batch={batch_id}"
        )

    return _run_messages(feed_stream(spark, source, max_files_per_trigger), folder, "label_counts", write)


def read_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    if not io.path_exists(spark, folder + "/counted"):
        return spark.createDataFrame([], "window_start timestamp, sentiment string, n bigint")
    counted = spark.read.parquet(folder + "/counted")
    return counted.groupBy("window_start", "sentiment").agg(F.count("*").alias("n"))


def read_late_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled messages that arrived too late or have no event time."""
    return spark.read.parquet(folder + "/late").drop("batch")


# --- per-class bucket counts ----------------------------------------------------


def _labelled_tokens(df: DataFrame) -> DataFrame:
    """``(sentiment, words)``: the cleaned tokens of each message."""
    cleaned = _clean(spread(df.select("feed_id", "phrase", "sentiment")))
    return tokenize(cleaned.select("sentiment", "coluna_stemmer"), "coluna_stemmer", "words").select("sentiment", "words")


def run_class_term_counts(
    spark: SparkSession, source: str, folder: str, width: int = DEFAULT_WIDTH, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Per batch, add labelled messages' bucket counts as a partial aggregate.

    Each batch writes ``terms/batch=<id>`` and ``rows/batch=<id>`` with
    overwrite, so a replayed batch replaces its own partials.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        labelled = messages.where(F.col("sentiment").isNotNull())
        _write_partials(_labelled_tokens(labelled), batch_id, folder, width)

    return _run_messages(feed_stream(spark, source, max_files_per_trigger), folder, "class_term_counts", write)


def _write_partials(tokens: DataFrame, batch_id: int, folder: str, width: int) -> None:
    """Bucket counts and rows per class of tokenized rows.

    Each task sums dense vectors per class, so one vector per class and task moves.
    """
    sums = class_sums(tokens, width, "sentiment", "words").persist()
    try:
        terms = sums.select("sentiment", F.posexplode(vector_to_array("sums")).alias("bucket", "tf"))
        terms = terms.withColumn("tf", F.round("tf")).where("tf > 0")  # sums of counts
        terms.write.mode("overwrite").parquet(f"{folder}/terms/batch={batch_id}")
        sums.select("sentiment", "n").write.mode("overwrite").parquet(f"{folder}/rows/batch={batch_id}")
    finally:
        sums.unpersist()


def read_class_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    if not io.path_exists(spark, folder + "/terms"):
        return spark.createDataFrame([], "sentiment string, bucket int, tf double, n_rows bigint")
    terms = spark.read.parquet(folder + "/terms").groupBy("sentiment", "bucket").agg(F.sum("tf").alias("tf"))
    rows = spark.read.parquet(folder + "/rows").groupBy("sentiment").agg(F.sum("n").cast("bigint").alias("n_rows"))
    return terms.where(F.col("tf") > 0).join(rows, "sentiment").select(
        "sentiment", F.col("bucket").cast("int").alias("bucket"), "tf", "n_rows"
    )


# --- incrementally updated model --------------------------------------------------


def base_counts(tokens: DataFrame, width: int, folder: str) -> None:
    """Write the class bucket counts and class rows of tokenized phrases, once."""
    if not io.path_exists(tokens.sparkSession, f"{folder}/rows/batch=-1/_SUCCESS"):
        _write_partials(tokens, -1, folder, width)


def run_incremental_model(
    spark: SparkSession,
    source: str,
    folder: str,
    width: int = DEFAULT_WIDTH,
    smoothing: float = 1.0,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add each batch's labelled messages to the counts and republish the model.

    Running totals are versioned by batch id: version ``b`` is version ``b-1``
    plus the partials of batch ``b`` (a K × width table), and the model
    published for that batch is the Naive Bayes table of those totals with
    the class index re-derived from them.  A replayed batch recomputes the
    same version.  ``folder/terms/batch=-1`` must hold the base counts.
    """

    def publish(messages: DataFrame, batch_id: int) -> None:
        labelled = messages.where(F.col("sentiment").isNotNull())
        _write_partials(_labelled_tokens(labelled), batch_id, folder, width)
        prev = _latest_version(spark, folder, before=batch_id)
        terms = spark.read.parquet(f"{folder}/terms/batch={batch_id}")
        rows = spark.read.parquet(f"{folder}/rows/batch={batch_id}")
        if prev is None:
            base_terms = spark.read.parquet(f"{folder}/terms/batch=-1")
            base_rows = spark.read.parquet(f"{folder}/rows/batch=-1")
        else:
            base_terms = spark.read.parquet(f"{folder}/totals/v={prev}/terms")
            base_rows = spark.read.parquet(f"{folder}/totals/v={prev}/rows")
        tot_terms = base_terms.unionByName(terms).groupBy("sentiment", "bucket").agg(F.sum("tf").alias("tf"))
        tot_rows = base_rows.unionByName(rows).groupBy("sentiment").agg(F.sum("n").alias("n"))
        tot_terms.write.mode("overwrite").parquet(f"{folder}/totals/v={batch_id}/terms")
        tot_rows.write.mode("overwrite").parquet(f"{folder}/totals/v={batch_id}/rows")
        model = model_from_counts(
            spark.read.parquet(f"{folder}/totals/v={batch_id}/terms"),
            spark.read.parquet(f"{folder}/totals/v={batch_id}/rows"),
            width,
            smoothing,
        )
        model.write.mode("overwrite").parquet(f"{folder}/model/v={batch_id}")

    return _run_messages(feed_stream(spark, source, max_files_per_trigger), folder, "incremental_model", publish)


def _latest_version(
    spark: SparkSession, folder: str, before: float = float("inf"), of: str = "totals", last_part: str = "/rows"
) -> int | None:
    """The newest completely written version below ``before``, found by listing."""
    fs, p = io._fs_path(spark, f"{folder}/{of}")
    if not fs.exists(p):
        return None
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and io.path_exists(spark, status.getPath().toString() + last_part + "/_SUCCESS"):
            v = int(name[2:])
            if v < before:
                versions.append(v)
    return max(versions) if versions else None


def model_from_counts(terms: DataFrame, rows: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """Naive Bayes table from class-keyed counts, classes indexed by frequency."""
    order = Window.orderBy(F.col("n").desc(), F.col("sentiment").asc())
    index = rows.withColumn("label", (F.row_number().over(order) - 1).cast("double"))
    counts = terms.join(index.select("sentiment", "label"), "sentiment").select("label", "bucket", "tf")
    return naive_bayes_table(counts.where(F.col("tf") > 0), index.select("label", "n"), width, smoothing, "label")


def read_incremental_model(spark: SparkSession, folder: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    latest = _latest_version(spark, folder, of="model", last_part="")
    if latest is None:
        terms = spark.read.parquet(f"{folder}/terms/batch=-1")
        rows = spark.read.parquet(f"{folder}/rows/batch=-1")
        # No batch published yet: the model of the base counts alone.
        return model_from_counts(terms, rows, width)
    return spark.read.parquet(f"{folder}/model/v={latest}")


# --- feedback ----------------------------------------------------------------------


# What makes one labelled message later than another, the first that differs deciding.
LATEST = ["event_time", "arrival_time", "feed_id"]


def latest_feed_labels(feed: DataFrame) -> DataFrame:
    """Per phrase, the class of its latest labelled message with an event time.

    Latest is by event time, then arrival time, then feed id.
    """
    labelled = feed.withColumn("sentiment", trim_class("sentiment")).where(
        F.col("sentiment").isNotNull() & F.col("event_time").isNotNull()
    )
    order = F.struct(*LATEST)
    return labelled.groupBy("phrase_id").agg(
        F.max_by(F.struct("sentence_id", "phrase", "sentiment", *LATEST), order).alias("latest")
    ).select("phrase_id", "latest.*")


def run_feed_labels(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, keep each phrase's latest label within the batch (a partial)."""
    stream = feed_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(*LATEST)
        labelled = batch.withColumn("sentiment", trim_class("sentiment")).where(
            F.col("sentiment").isNotNull() & F.col("event_time").isNotNull()
        )
        latest = labelled.groupBy("phrase_id").agg(F.max_by(F.struct(*batch.columns), order).alias("latest"))
        latest.select("latest.*").write.mode("overwrite").parquet(f"{folder}/labels/batch={batch_id}")

    return _run(stream.writeStream.foreachBatch(write_batch), folder + "/checkpoint", "feed_labels")


def read_feed_labels(spark: SparkSession, folder: str) -> DataFrame:
    if not io.path_exists(spark, folder + "/labels"):
        return latest_feed_labels(spark.createDataFrame([], FEED_SCHEMA))
    return latest_feed_labels(spark.read.parquet(folder + "/labels").drop("batch"))
