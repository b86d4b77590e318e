"""Jobs around the classifier: split, class index, fit, tune, score, evaluate.

Tuned runs (cross-validation over the width grid) are expensive, so they
live in a work folder keyed by the input's version and the settings; every
job that needs the tuned model reuses a complete one (see
``classifier.train_or_reuse``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.operators import features as ft
from phraselab.operators import metrics as mt
from phraselab.operators.naive_bayes import class_sums, naive_bayes_table_from_sums
from phraselab.plans import classifier as clf
from phraselab.sources import io
from phraselab.session import fresh_path, spread, table_path, work_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 90/10 split of phrases with a class, and folds of training rows."""
    cfg = clf.ClassifierConfig()
    return clf.labelled_split(spark, data_dir, cfg).select("phrase_id", "is_test", "fold")


def sentence_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 90/10 split by sentence (phrase id when the sentence is unknown)."""
    cfg = clf.ClassifierConfig(split_by="sentence")
    return clf.labelled_split(spark, data_dir, cfg).select("phrase_id", "sentence_id", "is_test")


def _training(spark: SparkSession, data_dir: str, cfg: clf.ClassifierConfig) -> DataFrame:
    return clf.labelled_split(spark, data_dir, cfg).where(~F.col("is_test"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values of the training rows numbered by frequency."""
    train = _training(spark, data_dir, clf.ClassifierConfig())
    return ft.index_labels(train).select("sentiment", "n", "label")


def naive_bayes_fit(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Class priors and per-bucket likelihoods as a table (all buckets, every class)."""
    train = clf.shared_training_table(spark, data_dir, clf.ClassifierConfig())
    # Classes are numbered after the rows are added up, so no row moves for it.
    sums = class_sums(train, width, "sentiment", "words")
    index = ft.index_labels(sums.select("sentiment", "n"), rows="n").select("sentiment", "label")
    return naive_bayes_table_from_sums(sums.join(index, "sentiment"), width, 1.0, "label")


def _fitted_width(spark: SparkSession, data_dir: str, width: int, cfg: clf.ClassifierConfig | None = None):
    """A saved single-width model fitted on all training rows (reused when complete)."""
    cfg = cfg or clf.ClassifierConfig()
    folder = clf.run_folder(spark, data_dir, cfg, job=f"fit-{width}")
    model_dir = folder + "/model"
    info = io.completion_info(spark, model_dir)
    if info is None:
        train = clf.shared_training_table(spark, data_dir, cfg)
        model = clf.fit_classifier(train, width, cfg)
        info = {"num_features": width, "labels": clf.model_labels(model), "model_dir": model_dir}
        io.save_model(model, model_dir, info)
        return model, info
    return io.load_model(model_dir), info


def fit_classifier(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Fit (and save) the raw-text classifier; one row per class with its prior."""
    model, info = _fitted_width(spark, data_dir, width)
    nb = model.stages[-2]
    labels = clf.model_labels(model)
    priors = spark.createDataFrame(
        [(float(i), labels[i], float(p)) for i, p in enumerate(nb.pi.toArray())],
        "label double, sentiment string, log_prior double",
    )
    counts = ft.index_labels(_training(spark, data_dir, clf.ClassifierConfig())).select("sentiment", "n")
    return priors.join(counts, "sentiment").select("label", "sentiment", "n", "log_prior")


def _tuned(spark: SparkSession, data_dir: str, cfg: clf.ClassifierConfig | None = None):
    return clf.train_or_reuse(spark, data_dir, cfg or clf.ClassifierConfig())


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation weighted F1 of every width, and the winner."""
    _, _, info = _tuned(spark, data_dir)
    return spark.createDataFrame(
        info["cv_scores"], "num_features int, grid_index int, mean_f1 double, is_best boolean"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen width, its score, the training rows and the number of classes."""
    _, _, info = _tuned(spark, data_dir)
    n_train = _training(spark, data_dir, clf.ClassifierConfig()).count()
    return spark.createDataFrame(
        [(int(info["num_features"]), float(info["mean_f1"]), int(n_train), len(info["labels"]))],
        "num_features int, mean_f1 double, n_train bigint, n_classes int",
    )


def predict(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Score held-out rows with the single-width model."""
    model, _ = _fitted_width(spark, data_dir, width)
    test = clf.labelled_split(spark, data_dir, clf.ClassifierConfig()).where(F.col("is_test"))
    scored = clf.score(model, spread(test.drop("is_test", "fold")))
    return scored.select(
        "phrase_id", "label", "raw_prediction", F.col("probability_arr").alias("probability"), "prediction"
    )


def model_round_trip(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Save the raw-text model, load it in a new session, compare scores of unlabelled rows."""
    model, info = _fitted_width(spark, data_dir, width)
    path = fresh_path(spark, "model_round_trip")
    io.save_model(model, path, info)
    io.save_model(model, path, info)  # a second save replaces the first
    # Load in a fresh session: nothing cached in this one can leak into it.
    # Stages load in the active session, which creating a table switches.
    other = spark.newSession()
    other.createDataFrame([(0,)], "n int")
    try:
        loaded = PipelineModel.load(path)
    finally:
        spark.createDataFrame([(0,)], "n int")
    rows = spread(io.read_unscored(other, data_dir))
    first = clf.score(model, rows).select(
        "phrase_id",
        "phrase",
        F.col("prediction").alias("prediction_saved"),
        F.col("probability_arr").alias("p_saved"),
    )
    both = clf.score(loaded, first)
    same = (F.col("prediction_saved") == F.col("prediction")) & (F.col("p_saved") == F.col("probability_arr"))
    return both.select(
        "phrase_id",
        "prediction_saved",
        F.col("prediction").alias("prediction_loaded"),
        F.coalesce(same, F.lit(False)).alias("same"),
    )


# --- whole runs ---------------------------------------------------------------


def _class_report(predictions: DataFrame, labels: list[str]) -> DataFrame:
    spark = predictions.sparkSession
    per = mt.per_class(mt.confusion(predictions, []), [])
    values = spark.createDataFrame([(float(i), v) for i, v in enumerate(labels)], "label double, sentiment string")
    return per.join(values, "label", "left").select(
        "label", "sentiment", F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1"
    )


def classify_text(spark: SparkSession, data_dir: str, cfg: clf.ClassifierConfig | None = None) -> DataFrame:
    """Clean, split, tune widths, refit, score held-out rows, report per class."""
    _, predictions, info = _tuned(spark, data_dir, cfg)
    return _class_report(predictions, info["labels"])


def phrases_from_tsv(spark: SparkSession, path: str) -> str:
    """Store a tab-separated file of phrases as a data folder, which any phrase job can read.

    The folder belongs to the file's version and is written once.
    """
    folder = work_path(spark, "phrases_from_tsv", clf.input_fingerprint(spark, [path]))
    if io.completion_info(spark, folder) is None:
        io.read_phrases_tsv(spark, path).write.mode("overwrite").parquet(table_path(folder, "phrases"))
        io.mark_complete(spark, folder, {"source": path})
    return folder


def classify_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``classify_text`` on a tab-separated file of labelled phrases."""
    return classify_text(spark, phrases_from_tsv(spark, path))


def evaluate_trained_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the model just trained, over its held-out phrases.

    One row per figure: ``metric``, ``label``, ``prediction``, ``value``.  The
    confusion matrix has a row per pair of classes that occurs, class metrics
    one per class, overall metrics one each.
    """
    _, predictions, _ = _tuned(spark, data_dir)
    cells = mt.confusion(predictions, [])
    classes = mt.per_class(cells, [])
    none = F.lit(None).cast("double")

    def figures(values: dict[str, str], label: Column) -> Column:
        return F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        label.alias("label"),
                        none.alias("prediction"),
                        F.col(column).cast("double").alias("value"),
                    )
                    for name, column in values.items()
                ]
            )
        )

    overall = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_tpr", "weighted_fpr"]
    return (
        cells.select(F.lit("confusion").alias("metric"), "label", "prediction", F.col("n").cast("double").alias("value"))
        .union(classes.select(figures({f"class_{m}": m for m in ("precision", "recall", "f1")}, F.col("label"))))
        .union(mt.weighted(classes, []).where("n > 0").select(figures({m: m for m in overall}, none)))
    )


def classify_by_sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``classify_text`` with held-out sentences instead of held-out rows."""
    return classify_text(spark, data_dir, clf.ClassifierConfig(split_by="sentence"))


def classify_with_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``classify_text`` with stop-word removal before stemming."""
    words = io.stop_word_list(io.ingest_stop_list(spark, data_dir))
    return classify_text(spark, data_dir, clf.ClassifierConfig(stop_words=words))


def train_or_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the tuned model, reusing whatever a stopped run left."""
    _, predictions, _ = _tuned(spark, data_dir)
    return predictions.select("phrase_id", "label", "prediction")


def score_unscored_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every unlabelled phrase with the saved tuned model; write the result."""
    model, _, info = _tuned(spark, data_dir)
    loaded = io.load_model(info["folder"] + "/model")
    scored = clf.score(loaded, spread(io.read_unscored(spark, data_dir))).select(
        "phrase_id", "prediction", "predicted_sentiment", F.col("probability_arr").alias("probability")
    )
    out = fresh_path(spark, "scored_unlabelled")
    io.write_predictions(scored, out, {"model_id": info["model_id"]})
    return io.read_predictions(spark, out)


def ingest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid phrases; invalid rows go to a quarantine with a reason."""
    report = io.ingest_phrases(spark, data_dir, fresh_path(spark, "ingest_phrases"))
    return io.read_valid_phrases(spark, report)


def ingest_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words of the stop-line table."""
    return io.ingest_stop_list(spark, data_dir)


# --- the same jobs in plain SQL, over views named after the tables -------------

_PADDING_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DRAW_SQL = "CAST(('0x' || substr(md5('1234:' || {key}), 1, 8)) AS UBIGINT)"
_TEST_FROM = "0.9 * 4294967296"

TRAIN_TEST_SPLIT_SQL = f"""
WITH c AS (
  SELECT phrase_id, {_DRAW_SQL.format(key="CAST(phrase_id AS VARCHAR)")} AS u FROM phrases
  WHERE NULLIF(trim(sentiment, {_PADDING_SQL}), '') IS NOT NULL
)
SELECT phrase_id, u >= {_TEST_FROM} AS is_test,
  CASE WHEN u >= {_TEST_FROM} THEN NULL ELSE CAST(u % 3 AS INTEGER) END AS fold
FROM c
"""

SENTENCE_KEYED_SPLIT_SQL = f"""
WITH c AS (
  SELECT phrase_id, sentence_id,
    {_DRAW_SQL.format(key="CASE WHEN sentence_id IS NULL THEN 'p' || CAST(phrase_id AS VARCHAR) ELSE 's' || CAST(sentence_id AS VARCHAR) END")} AS u
  FROM phrases WHERE NULLIF(trim(sentiment, {_PADDING_SQL}), '') IS NOT NULL
)
SELECT phrase_id, sentence_id, u >= {_TEST_FROM} AS is_test FROM c
"""

INDEX_LABELS_SQL = f"""
WITH c AS (
  SELECT NULLIF(trim(sentiment, {_PADDING_SQL}), '') AS sentiment,
    {_DRAW_SQL.format(key="CAST(phrase_id AS VARCHAR)")} AS u FROM phrases
),
g AS (SELECT sentiment, count(*) AS n FROM c WHERE sentiment IS NOT NULL AND u < {_TEST_FROM} GROUP BY sentiment)
SELECT sentiment, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY n DESC, sentiment ASC) - 1 AS DOUBLE) AS label
FROM g
"""

INGEST_PHRASES_SQL = f"""
SELECT phrase_id, sentence_id, phrase, trim(sentiment, {_PADDING_SQL}) AS sentiment FROM phrases
WHERE phrase_id IS NOT NULL AND NULLIF(trim(sentiment, {_PADDING_SQL}), '') IS NOT NULL
"""


def width_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 of every candidate width next to its tuning score.

    Each width of the grid is refit on all training rows (from one pass of
    class bucket sums) and all of them score the test rows in one pass; test rows of classes unseen
    in training are left out.  One row per width: ``num_features``,
    ``grid_index``, ``mean_f1`` (cross-validation mean) and ``test_f1``, to
    see how well the fold scores predict held-out quality.
    """
    from concurrent.futures import ThreadPoolExecutor

    cfg = clf.ClassifierConfig()
    _, _, info = _tuned(spark, data_dir, cfg)
    train = clf.shared_training_table(spark, data_dir, cfg)
    class_rows, sums = clf.class_bucket_sums(train, cfg.widths)
    counts: dict[str, int] = {}
    for (_, c), n in class_rows.items():
        counts[c] = counts.get(c, 0) + n
    index = clf.class_index(list(counts.items()))
    with ThreadPoolExecutor(max_workers=clf._fit_threads(train, len(cfg.widths))) as pool:
        models = list(
            pool.map(
                lambda i: clf.fit_width_from_sums(spark, sums, counts, index, cfg.widths, i, cfg.smoothing),
                range(len(cfg.widths)),
            )
        )
    test = clf.labelled_split(spark, data_dir, cfg).where(F.col("is_test"))
    tokens = clf.tokens_of_clean(clf.clean(spread(test.select("phrase_id", "phrase", "sentiment")), by_word=True))
    scores = clf.weighted_f1_per_model(index.transform(tokens.select("sentiment", "words")), models)
    rows = [
        (int(r["num_features"]), int(r["grid_index"]), float(r["mean_f1"]), scores[r["grid_index"]])
        for r in info["cv_scores"]
    ]
    return spark.createDataFrame(rows, "num_features int, grid_index int, mean_f1 double, test_f1 double")
