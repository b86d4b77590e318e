"""Sources and sinks: phrase tables, stop lists, predictions and models.

Completeness.  A folder written by a job counts only once it holds a
``_COMPLETE`` marker, written after everything else in it; the marker
carries a fingerprint (for a model) or the fingerprint of the model that
produced it (for predictions).  A job that dies half-way therefore leaves a
folder that readers treat as absent and the next run overwrites.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.functions.text import trim_class
from phraselab.session import read_table

PHRASE_SCHEMA = T.StructType(
    [
        T.StructField("phrase_id", T.LongType()),
        T.StructField("sentence_id", T.LongType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

UNSCORED_SCHEMA = T.StructType(PHRASE_SCHEMA.fields[:3])

MARKER = "_COMPLETE"


# --- small files through the Hadoop file system of the session ------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file, replacing it, via a temporary file and rename."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str, info: dict) -> None:
    write_text(spark, folder.rstrip("/") + "/" + MARKER, json.dumps(info, sort_keys=True))


def completion_info(spark: SparkSession, folder: str) -> dict | None:
    """The marker of a completely written folder, or None if it is not complete."""
    raw = read_text(spark, folder.rstrip("/") + "/" + MARKER)
    return json.loads(raw) if raw else None


# --- phrase tables ---------------------------------------------------------


def read_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled phrases with the declared schema."""
    return read_table(spark, data_dir, "phrases", PHRASE_SCHEMA)


def read_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unscored_phrases", UNSCORED_SCHEMA)


def read_phrases_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled phrases from a tab-separated file with a header line.

    Columns are ``PhraseId, SentenceId, Phrase, Sentiment`` as in the
    classic sentiment-treebank export; they are renamed to the table's
    names and typed with the declared schema.  An empty field is null;
    double quotes protect tabs, and are doubled inside them; backslashes are
    plain characters; short rows are padded with nulls, surplus fields dropped.
    """
    return spark.read.csv(path, sep="\t", header=True, schema=PHRASE_SCHEMA, quote='"', escape='"', mode="PERMISSIVE")


def with_class(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Replace the class column by its trimmed value (null when missing)."""
    return df.withColumn(col, trim_class(col))


def labelled(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Rows that have a class, the class trimmed."""
    return with_class(df, col).where(F.col(col).isNotNull())


def ingest_phrases(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Validate raw phrases and split them into a typed table and a quarantine.

    A row is valid when ``phrase_id`` is set and its trimmed ``sentiment`` is
    not empty.  Valid rows (class trimmed, everything else untouched) land in
    ``out_dir/is_valid=true``; the others, with every input column and a
    reason, in ``out_dir/is_valid=false``.  One scan of the input writes
    both.  Returns the two folders and the rows read, kept and quarantined.
    """
    raw = read_phrases(spark, data_dir)
    cls = trim_class("sentiment")
    reason = (
        F.when(F.col("phrase_id").isNull(), F.lit("missing phrase_id"))
        .when(F.col("sentiment").isNull(), F.lit("missing sentiment"))
        .when(cls.isNull(), F.lit("blank sentiment"))
    )
    staged = raw.withColumn("reason", reason).select(
        "phrase_id",
        "sentence_id",
        "phrase",
        F.when(F.col("reason").isNull(), cls).otherwise(F.col("sentiment")).alias("sentiment"),
        "reason",
        F.col("reason").isNull().alias("is_valid"),
    )
    root = out_dir.rstrip("/")
    staged.write.mode("overwrite").partitionBy("is_valid").parquet(root)
    # Partition values read back as text; at most two rows come back.
    counts = {
        str(r["is_valid"]).lower() == "true": r["n"]
        for r in spark.read.parquet(root).groupBy("is_valid").agg(F.count("*").alias("n")).collect()
    }
    report = {
        "valid": root + "/is_valid=true",
        "quarantine": root + "/is_valid=false",
        "read": int(sum(counts.values())),
        "kept": int(counts.get(True, 0)),
        "quarantined": int(counts.get(False, 0)),
    }
    mark_complete(spark, root, report)
    return report


def read_valid_phrases(spark: SparkSession, report: dict) -> DataFrame:
    """The typed table of valid phrases written by :func:`ingest_phrases`."""
    if report["kept"] == 0:
        return spark.createDataFrame([], PHRASE_SCHEMA)
    return spark.read.parquet(report["valid"]).select(*PHRASE_SCHEMA.fieldNames())


def ingest_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words from ``stop_lines``: split at any white space, case kept.

    A missing table is an error (the read fails), never an empty list.
    """
    lines = read_table(spark, data_dir, "stop_lines")
    words = F.explode(F.split(F.col("line"), r"[ \t\n\r\f\x0B]+", -1)).alias("word")
    return lines.select(words).where(F.col("word") != "").distinct()


def read_stop_file(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stop words from a plain text file, any number per line."""
    lines = spark.read.text(path)
    words = F.explode(F.split(F.col("value"), r"[ \t\n\r\f\x0B]+", -1)).alias("word")
    return lines.select(words).where(F.col("word") != "").distinct()


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Gather a stop list, a table of fixed size, for use as a stage parameter."""
    return sorted(r["word"] for r in stop_words.collect())


# --- predictions and models -------------------------------------------------


def write_predictions(df: DataFrame, path: str, info: dict | None = None) -> None:
    """Write scored rows (every column, arrays included), replacing old content."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    mark_complete(spark, path, info or {})


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_model(model: PipelineModel, path: str, info: dict) -> None:
    """Save a fitted pipeline, replacing any earlier content, then mark it complete."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(path)
    mark_complete(spark, path, info)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
