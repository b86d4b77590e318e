"""Reports over saved predictions (the prediction log of past runs).

All reports start from a confusion-style aggregate keyed by ``run_id`` (and
day or bin where asked), which Spark computes with map-side partial
aggregation: a run holding half of all rows still costs one partial row
per task and key.  Class values come from each run's ``label_order`` in
``model_runs``, a small dimension table; the join lets Spark pick a
broadcast from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phraselab.functions.text import trim_class
from phraselab.operators import metrics as mt
from phraselab.operators.topk import top_k_per_group
from phraselab.session import fresh_path, read_table

RUN = ["run_id"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.counted(_log(spark, data_dir))


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, prediction, label) of every row with a true class."""
    return _counted(spark, data_dir).select("run_id", "prediction", "label")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run, true class and predicted class (pairs that occur)."""
    return mt.confusion(_log(spark, data_dir), RUN)


def confusion_matrix_wide(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """One row per run and true class; columns p0..p{classes-1} count predictions."""
    conf = mt.confusion(_log(spark, data_dir), RUN)
    cells = [
        F.coalesce(F.sum(F.when(F.col("prediction") == float(i), F.col("n"))), F.lit(0)).cast("bigint").alias(f"p{i}")
        for i in range(classes)
    ]
    return conf.groupBy("run_id", "label").agg(*cells)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and false positive rate per run and class."""
    per = mt.per_class(mt.confusion(_log(spark, data_dir), RUN), RUN)
    return per.select("run_id", "label", F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1", "fpr")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run."""
    return mt.accuracy(_log(spark, data_dir), RUN)


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weighted(mt.per_class(mt.confusion(_log(spark, data_dir), RUN), RUN), RUN)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per run."""
    return _weighted(spark, data_dir).select("run_id", "weighted_precision", "weighted_recall", "weighted_f1")


def weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted true and false positive rates per run."""
    return _weighted(spark, data_dir).select("run_id", "weighted_tpr", "weighted_fpr")


def evaluate_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: n, accuracy and the weighted precision, recall, F1, TPR and FPR."""
    return _weighted(spark, data_dir).select(
        "run_id",
        F.col("n").cast("bigint").alias("n"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "weighted_tpr",
        "weighted_fpr",
    )


def evaluate_metric(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Metrics by name per run (all four names unless given)."""
    return mt.evaluate_metric(_log(spark, data_dir), RUN, names or list(mt.METRIC_NAMES))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").select("run_id", "label_order")


def predicted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values of each logged prediction and label via the run's label order."""
    log = _log(spark, data_dir)
    joined = log.join(_runs(spark, data_dir), "run_id", "left")
    order = F.col("label_order")
    predicted = F.get(order, F.col("prediction").cast("int"))
    true = F.get(order, F.col("label").cast("int"))
    return joined.select(
        "run_id",
        "phrase_id",
        "prediction",
        predicted.alias("predicted_value"),
        true.alias("true_value"),
        F.when(order.isNotNull(), predicted == F.col("predicted_sentiment")).alias("matches"),
    )


def predictions_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as a table (twice, the second replacing the first) and read it back."""
    log = _log(spark, data_dir)
    path = fresh_path(spark, "predictions_round_trip")
    log.write.mode("overwrite").parquet(path)
    log.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def utc_day(col: str = "scored_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(col), F.current_timezone()))


def prediction_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted class value per run and UTC day."""
    log = _log(spark, data_dir).withColumn("day", utc_day())
    counts = log.groupBy("run_id", "day", "predicted_sentiment").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("run_id", "day"))
    return counts.withColumn("share", F.col("n") / total)


def class_prior_drift(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Predicted class shares per run and UTC day next to the shares the run was trained on.

    Every class of the run has a row for every day with predictions, and so has
    any other value predicted that day (training share 0).  ``drifted`` marks
    days on which some class moved by more than ``threshold``.  Runs whose
    training counts are unknown have null there.
    """
    counts = (
        _log(spark, data_dir)
        .groupBy("run_id", utc_day().alias("day"), F.col("predicted_sentiment").alias("sentiment"))
        .agg(F.count("*").alias("n"))
    )
    days = counts.groupBy("run_id", "day").agg(F.sum("n").alias("total"))
    runs = read_table(spark, data_dir, "model_runs").join(read_table(spark, data_dir, "run_training"), "run_id")
    rows = F.aggregate("class_rows", F.lit(0).cast("bigint"), lambda a, x: a + x)
    priors = runs.select("run_id", rows.alias("rows"), F.inline(F.arrays_zip("label_order", "class_rows"))).select(
        "run_id", F.col("label_order").alias("sentiment"), (F.col("class_rows") / F.col("rows")).alias("training_share")
    )
    known = days.join(priors, "run_id").select("run_id", "day", "sentiment", "training_share")
    both = counts.join(known, ["run_id", "day", "sentiment"], "full").join(days, ["run_id", "day"])
    of_day = Window.partitionBy("run_id", "day")
    trained = F.max(F.col("training_share").isNotNull()).over(of_day)
    moved = F.abs(F.col("predicted_share") - F.col("training_share")) > threshold
    return (
        both.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
        .withColumn("predicted_share", F.col("n") / F.col("total"))
        .withColumn("training_share", F.when(trained, F.coalesce("training_share", F.lit(0.0))))
        .withColumn("drifted", F.max(moved).over(of_day))
        .select("run_id", "day", "sentiment", "n", "predicted_share", "training_share", "drifted")
    )


def confusion_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run, true class value (trimmed) and predicted class value."""
    log = _log(spark, data_dir).withColumn("true_sentiment", trim_class("sentiment"))
    return (
        log.where(F.col("true_sentiment").isNotNull())
        .groupBy("run_id", "true_sentiment", "predicted_sentiment")
        .agg(F.count("*").alias("n"))
    )


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per run and UTC day of scoring."""
    log = _counted(spark, data_dir).withColumn("day", utc_day())
    return mt.accuracy(log, ["run_id", "day"])


def _confidence():
    return F.get(F.col("probability"), F.col("prediction").cast("int"))


def confident_errors_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per run, the ``k`` wrong predictions with the highest confidence."""
    wrong = _counted(spark, data_dir).where(F.col("prediction") != F.col("label"))
    rows = wrong.select("run_id", "phrase_id", "label", "prediction", _confidence().alias("confidence"))
    ranked = top_k_per_group(
        rows,
        ["run_id"],
        [F.col("confidence").desc(), F.col("phrase_id").asc()],
        k,
        salt_of=["phrase_id", "label", "prediction"],
    )
    return ranked.select("run_id", "rank", "phrase_id", "label", "prediction", "confidence")


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per run and confidence bin: rows, mean confidence and accuracy."""
    rows = _counted(spark, data_dir).withColumn("confidence", _confidence())
    b = F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int")
    return (
        rows.withColumn("bin", b)
        .groupBy("run_id", "bin")
        .agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        )
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of runs: phrases both scored, and how many got equal answers.

    A run's answer for a phrase is the set of class values it predicted for
    it.  The log is dealt by phrase once, which serves both groupings; pairs of
    runs are formed inside the phrase's row (runs are few).
    """
    log = _log(spark, data_dir).select("phrase_id", "run_id", "predicted_sentiment").repartition("phrase_id")
    answers = log.groupBy("phrase_id", "run_id").agg(F.array_sort(F.collect_set("predicted_sentiment")).alias("answer"))
    phrases = answers.groupBy("phrase_id").agg(F.collect_list(F.struct("run_id", "answer")).alias("runs"))

    def pairs_of(a: Column) -> Column:
        return F.transform(
            F.filter("runs", lambda b: b["run_id"] > a["run_id"]),
            lambda b: F.struct(
                a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), (a["answer"] == b["answer"]).alias("equal")
            ),
        )

    return (
        phrases.select(F.inline(F.flatten(F.transform("runs", pairs_of))))
        .groupBy("run_a", "run_b")
        .agg(F.count("*").alias("common"), F.count_if("equal").alias("agreeing"))
        .withColumn("agreement", F.col("agreeing") / F.col("common"))
    )


# --- the same reports in plain SQL, over a view named prediction_log ---------
# (and model_runs); used to check the DataFrame plans on small tables.

PREDICTION_PAIRS_SQL = """
SELECT run_id, prediction, label FROM prediction_log WHERE label IS NOT NULL
"""

CONFUSION_MATRIX_SQL = """
SELECT run_id, label, prediction, CAST(count(*) AS BIGINT) AS n
FROM prediction_log WHERE label IS NOT NULL
GROUP BY run_id, label, prediction
"""

CONFUSION_MATRIX_WIDE_SQL = """
SELECT run_id, label,
  CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS p0,
  CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS p1,
  CAST(count(*) FILTER (WHERE prediction = 2) AS BIGINT) AS p2,
  CAST(count(*) FILTER (WHERE prediction = 3) AS BIGINT) AS p3,
  CAST(count(*) FILTER (WHERE prediction = 4) AS BIGINT) AS p4
FROM prediction_log WHERE label IS NOT NULL
GROUP BY run_id, label
"""

_CLASS_METRICS_CTE = """
WITH c AS (SELECT run_id, label, prediction FROM prediction_log WHERE label IS NOT NULL),
sides AS (
  SELECT run_id, label AS k, 1 AS sup, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp, 0 AS pred FROM c
  UNION ALL
  SELECT run_id, prediction AS k, 0 AS sup, 0 AS tp, 1 AS pred FROM c
),
per AS (
  SELECT run_id, k, sum(sup) AS support, sum(tp) AS tp, sum(pred) AS predicted FROM sides GROUP BY run_id, k
),
tot AS (SELECT run_id, count(*) AS n FROM c GROUP BY run_id),
m AS (
  SELECT per.run_id, k AS label, support, tp, predicted, n,
    CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / support END AS recall,
    CASE WHEN n = support THEN NULL ELSE CAST(predicted - tp AS DOUBLE) / (n - support) END AS fpr
  FROM per JOIN tot USING (run_id)
),
pc AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
),
w AS (
  SELECT run_id, any_value(n) AS n,
    sum(tp) / any_value(n) AS accuracy,
    sum(precision * support) / any_value(n) AS weighted_precision,
    sum(recall * support) / any_value(n) AS weighted_recall,
    sum(f1 * support) / any_value(n) AS weighted_f1,
    sum(recall * support) / any_value(n) AS weighted_tpr,
    CASE WHEN count(*) FILTER (WHERE support > 0 AND fpr IS NULL) > 0 THEN NULL
         ELSE sum(fpr * support) / any_value(n) END AS weighted_fpr
  FROM pc GROUP BY run_id
)
"""

PER_CLASS_METRICS_SQL = _CLASS_METRICS_CTE + """
SELECT run_id, label, CAST(support AS BIGINT) AS support, precision, recall, f1, fpr FROM pc
"""

WEIGHTED_METRICS_SQL = _CLASS_METRICS_CTE + """
SELECT run_id, weighted_precision, weighted_recall, weighted_f1 FROM w
"""

WEIGHTED_RATES_SQL = _CLASS_METRICS_CTE + """
SELECT run_id, weighted_tpr, weighted_fpr FROM w
"""

EVALUATE_SAVED_PREDICTIONS_SQL = _CLASS_METRICS_CTE + """
SELECT run_id, CAST(n AS BIGINT) AS n, accuracy, weighted_precision, weighted_recall, weighted_f1,
       weighted_tpr, weighted_fpr FROM w
"""

EVALUATE_METRIC_SQL = _CLASS_METRICS_CTE + """
SELECT run_id, 'f1' AS metric, weighted_f1 AS value FROM w
UNION ALL SELECT run_id, 'accuracy', accuracy FROM w
UNION ALL SELECT run_id, 'weightedPrecision', weighted_precision FROM w
UNION ALL SELECT run_id, 'weightedRecall', weighted_recall FROM w
"""

ACCURACY_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
  count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM prediction_log WHERE label IS NOT NULL GROUP BY run_id
"""

PREDICTED_SENTIMENT_SQL = """
SELECT l.run_id, l.phrase_id, l.prediction,
  list_extract(r.label_order, CAST(l.prediction AS INTEGER) + 1) AS predicted_value,
  list_extract(r.label_order, CAST(l.label AS INTEGER) + 1) AS true_value,
  CASE WHEN r.label_order IS NULL THEN NULL
       ELSE list_extract(r.label_order, CAST(l.prediction AS INTEGER) + 1) = l.predicted_sentiment END AS matches
FROM prediction_log l LEFT JOIN model_runs r USING (run_id)
"""

PREDICTION_MIX_DAILY_SQL = """
WITH d AS (
  SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, predicted_sentiment FROM prediction_log
),
g AS (SELECT run_id, day, predicted_sentiment, count(*) AS n FROM d GROUP BY ALL)
SELECT run_id, day, predicted_sentiment, CAST(n AS BIGINT) AS n,
  n / sum(n) OVER (PARTITION BY run_id, day) AS share
FROM g
"""

CONFUSION_BY_SENTIMENT_SQL = """
WITH t AS (
  SELECT run_id, NULLIF(trim(sentiment, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')
           AS true_sentiment, predicted_sentiment
  FROM prediction_log
)
SELECT run_id, true_sentiment, predicted_sentiment, CAST(count(*) AS BIGINT) AS n
FROM t WHERE true_sentiment IS NOT NULL GROUP BY ALL
"""

DAILY_ACCURACY_SQL = """
SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
  count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM prediction_log WHERE label IS NOT NULL GROUP BY ALL
"""

CONFIDENT_ERRORS_TOP_K_SQL = """
WITH w AS (
  SELECT run_id, phrase_id, label, prediction,
         probability[CAST(prediction AS INTEGER) + 1] AS confidence
  FROM prediction_log WHERE label IS NOT NULL AND label <> prediction
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, phrase_id ASC) AS rank FROM w
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, phrase_id, label, prediction, confidence FROM r WHERE rank <= 100
"""

CALIBRATION_BINS_SQL = """
WITH c AS (
  SELECT run_id, label, prediction, probability[CAST(prediction AS INTEGER) + 1] AS confidence
  FROM prediction_log WHERE label IS NOT NULL
)
SELECT run_id, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
  avg(confidence) AS mean_confidence, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c GROUP BY ALL
"""

RUN_AGREEMENT_SQL = """
WITH a AS (
  SELECT run_id, phrase_id, list_sort(list_distinct(list(predicted_sentiment))) AS answer
  FROM prediction_log GROUP BY run_id, phrase_id
)
SELECT x.run_id AS run_a, y.run_id AS run_b, CAST(count(*) AS BIGINT) AS common,
  CAST(count(*) FILTER (WHERE x.answer = y.answer) AS BIGINT) AS agreeing,
  count(*) FILTER (WHERE x.answer = y.answer) / count(*) AS agreement
FROM a x JOIN a y ON x.phrase_id = y.phrase_id AND x.run_id < y.run_id
GROUP BY x.run_id, y.run_id
"""


# --- reports added beyond the evaluation basics -----------------------------


def misclassified_stems(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per run, the stems most over-represented in its wrong predictions.

    Each logged prediction with a true class is joined (on ``phrase_id``) to
    the cleaned text of its phrase; a stem's lift is its smoothed share of
    wrong rows over its smoothed share of right rows, which tempers rare
    stems.  The ``k`` highest lifts per run are returned with their row counts,
    ties by stem.  Of a phrase id with several texts the first in order counts.
    """
    from phraselab.operators import features as ft
    from phraselab.plans.classifier import clean
    from phraselab.sources import io
    from phraselab.session import spread

    log = mt.counted(_log(spark, data_dir)).select(
        "run_id", "phrase_id", (F.col("label") == F.col("prediction")).alias("right")
    )
    logged = io.read_phrases(spark, data_dir).join(log.select("phrase_id").distinct(), "phrase_id", "left_semi")
    texts = spread(logged.groupBy("phrase_id").agg(F.min("phrase").alias("phrase")))
    stems = clean(texts).select("phrase_id", F.array_distinct(ft.stems_of(F.col("coluna_stemmer"))).alias("stems"))
    rows = log.join(stems, "phrase_id")
    per_run = rows.groupBy("run_id").agg(
        F.sum(F.when(F.col("right"), 1).otherwise(0)).alias("n_right"),
        F.sum(F.when(F.col("right"), 0).otherwise(1)).alias("n_wrong"),
    )
    exploded = ft.drop_empty(rows.select("run_id", "right", ft.explode_computed("stems").alias("stem")), "stem")
    counts = exploded.groupBy("run_id", "stem").agg(
        F.sum(F.when(F.col("right"), 0).otherwise(1)).cast("bigint").alias("wrong_rows"),
        F.sum(F.when(F.col("right"), 1).otherwise(0)).cast("bigint").alias("right_rows"),
    )
    lift = ((F.col("wrong_rows") + 1) / (F.col("n_wrong") + 2)) / ((F.col("right_rows") + 1) / (F.col("n_right") + 2))
    scored = (
        counts.join(per_run, "run_id")
        .withColumn("lift", lift)
        .select("run_id", "stem", "wrong_rows", "right_rows", "lift")
    )
    ranked = top_k_per_group(scored, ["run_id"], [F.col("lift").desc(), F.col("stem").asc()], k, salt_of=["stem"])
    return ranked.select("run_id", "rank", "stem", "wrong_rows", "right_rows", "lift")
