"""Classification metrics as DataFrame aggregates.

Everything derives from one confusion aggregate: counts per group (e.g.
``run_id``), true class and predicted class.  That aggregate is computed
with map-side partial counts, so its shuffle is one row per group and class
pair per task, whatever the input size or skew; all later steps work on
that small table.

Definitions, per group with N counted rows and class c:
support = rows with label c; tp = rows with label = prediction = c;
predicted = rows with prediction c; precision = tp / predicted (0 when
predicted is 0); recall = tp / support (0 when support is 0);
f1 = 2·p·r / (p + r) (0 when both are 0); fpr = (predicted − tp) /
(N − support), null when N = support.  Weighted values are
Σ metric × support / N over classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_NAMES = ["f1", "accuracy", "weightedPrecision", "weightedRecall"]


def counted(df: DataFrame) -> DataFrame:
    """Rows that count for evaluation: those with a true class."""
    return df.where(F.col("label").isNotNull())


def confusion(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (label, prediction, n)`` for every pair that occurs."""
    return counted(df).groupBy(*keys, "label", "prediction").agg(F.count("*").alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def per_class(conf: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (label, support, tp, predicted, precision, recall, f1, fpr, n_total)``.

    Each confusion cell contributes to its true class and to its predicted
    class; one aggregate over the two contributions gives every class that
    occurs as a label or a prediction.
    """
    sides = F.inline(
        F.array(
            F.struct(
                F.col("label").alias("c"),
                F.col("n").alias("support"),
                F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
                F.lit(0).cast("bigint").alias("predicted"),
            ),
            F.struct(
                F.col("prediction").alias("c"),
                F.lit(0).cast("bigint").alias("support"),
                F.lit(0).cast("bigint").alias("tp"),
                F.col("n").alias("predicted"),
            ),
        )
    )
    per = (
        conf.select(*keys, sides)
        .groupBy(*keys, "c")
        .agg(F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"))
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    precision = _ratio(F.col("tp").cast("double"), F.col("predicted"))
    recall = _ratio(F.col("tp").cast("double"), F.col("support"))
    return (
        per.withColumn("n_total", F.sum("support").over(group))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1",
            F.when(
                (F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
            ).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "fpr",
            F.when(
                F.col("n_total") != F.col("support"),
                (F.col("predicted") - F.col("tp")).cast("double") / (F.col("n_total") - F.col("support")),
            ),
        )
        .withColumnRenamed("c", "label")
    )


def weighted(per: DataFrame, keys: list[str]) -> DataFrame:
    """Support-weighted precision, recall, f1, tpr and fpr, plus n and accuracy."""
    n = F.first("n_total")

    def w(metric: str) -> Column:
        return F.sum(F.col(metric) * F.col("support")) / n

    fpr_missing = F.sum(F.when((F.col("support") > 0) & F.col("fpr").isNull(), 1).otherwise(0)) > 0
    return per.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum("tp") / n).alias("accuracy"),
        w("precision").alias("weighted_precision"),
        w("recall").alias("weighted_recall"),
        w("f1").alias("weighted_f1"),
        w("recall").alias("weighted_tpr"),
        F.when(~fpr_missing, w("fpr")).alias("weighted_fpr"),
    )


def accuracy(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (n, correct, accuracy)`` over rows with a true class."""
    return (
        counted(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)).cast("bigint").alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def evaluate_metric(df: DataFrame, keys: list[str], names: list[str] | None = None) -> DataFrame:
    """One row per group and metric name: ``keys + (metric, value)``.

    Names are case-sensitive: ``f1`` (weighted F1, the default),
    ``accuracy``, ``weightedPrecision``, ``weightedRecall``.
    """
    names = names or ["f1"]
    unknown = [m for m in names if m not in METRIC_NAMES]
    if unknown:
        raise ValueError(f"unknown metric name(s) {unknown}; known: {METRIC_NAMES}")
    source = {
        "f1": "weighted_f1",
        "accuracy": "accuracy",
        "weightedPrecision": "weighted_precision",
        "weightedRecall": "weighted_recall",
    }
    wide = weighted(per_class(confusion(df, keys), keys), keys)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(source[m]).alias("value")) for m in names])
    return wide.select(*keys, F.inline(pairs))
