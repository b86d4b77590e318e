"""Session-level helpers: where durable work goes, and how inputs are read."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "phraselab"
# Optional session setting that points one job (or a test) at its own folder.
WORK_DIR_CONF = "spark.phraselab.workDir"
# Optional number of tasks for CPU-heavy row maps.
MAP_TASKS_CONF = "spark.phraselab.mapTasks"


def work_root(spark: SparkSession) -> str:
    """The shared durable folder named by ``spark.checkpoint.dir``.

    Models, predictions, stream checkpoints and staged tables all live under
    it, so that they survive the loss of any executor and are visible to
    every node.  The cluster configuration owns this setting; a checkpoint
    folder set on the context with ``setCheckpointDir`` is used otherwise.
    ``spark.phraselab.workDir``, when set on the session, takes precedence,
    so that one job can be given a folder of its own.
    """
    override = spark.conf.get(WORK_DIR_CONF, None)
    if override:
        return override.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared, durable folder "
            "before running jobs that write models, tables or stream state"
        )
    return root.rstrip("/") + "/" + WORK_SUBDIR


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name under the work root (for one run's output)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to enough tasks for a CPU-heavy row map.

    Phrase tables compress well, so a scan puts millions of rows into one split
    and leaves most cores idle.  ``spark.phraselab.mapTasks`` names the number
    of tasks; unset, it is that of a shuffle, and at least three a core.  Rows are
    hash-partitioned on all their columns: as balanced as round-robin for
    distinct rows, repeatable on retry without the sort that a round-robin
    repartition performs first.
    """
    spark = df.sparkSession
    tasks = spark.conf.get(MAP_TASKS_CONF, None) or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(tasks), *df.columns)
