"""Jobs that question the classifier: what it rests on, why it decides, and whether a new one is better."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.operators import features as ft
from phraselab.operators import metrics as mt
from phraselab.operators.stages import CLEAN_COLUMNS
from phraselab.plans import classifier as clf
from phraselab.plans import model_jobs
from phraselab.plans.merge import current_version
from phraselab.plans.stream_jobs import merge_feed_into_phrases
from phraselab.session import read_table, spread, table_path, work_path
from phraselab.sources import io

DRAWS = 4_000


# --- a new model from corrected labels --------------------------------------------


def phrases_with_feed(spark: SparkSession, source: str) -> str:
    """A data folder whose phrases are those of ``source`` with the feed's labels merged in.

    The folder belongs to the version of both tables and is written once.
    """
    sources = [table_path(source, name) for name in ("phrases", "phrase_feed")]
    folder = work_path(spark, "phrases_with_feed", clf.input_fingerprint(spark, sources))
    if io.completion_info(spark, folder) is None:
        merged = merge_feed_into_phrases(spark, source).where("phrase_id IS NOT NULL")
        merged.select(*io.PHRASE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(table_path(folder, "phrases"))
        io.mark_complete(spark, folder, {"sources": sources})
    return folder


def publish_model(spark: SparkSession, model, info: dict, folder: str) -> int:
    """Save a model as the folder's next version, which counts once it is complete."""
    number, _ = current_version(spark, folder) or (0, {})
    io.save_model(model, f"{folder}/v={number + 1}", info)
    return number + 1


def published_model(spark: SparkSession, folder: str):
    """The newest complete version that :func:`publish_model` saved."""
    number, _ = current_version(spark, folder)
    return io.load_model(f"{folder}/v={number}")


def retrain_on_feed(
    spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH, publish_to: str | None = None
) -> DataFrame:
    """Train on the phrases with the feed's labels, compare with the current model, publish the better one.

    Both models score the held-out phrases of the merged table.  The split goes by
    phrase id, so neither has trained on any of them.  The current model stays unless
    the candidate's weighted F1 is higher.
    """
    merged = phrases_with_feed(spark, data_dir)
    cfg = clf.ClassifierConfig()
    test = spread(clf.labelled_split(spark, merged, cfg).where("is_test").select("phrase_id", "phrase", "sentiment"))
    found = []
    for name, folder in (("current", data_dir), ("candidate", merged)):
        model, info = model_jobs._fitted_width(spark, folder, width, cfg)
        scored = clf.score(model, test).select(F.col("sentiment").alias("label"), F.col("predicted_sentiment").alias("prediction"))
        figures = mt.weighted(mt.per_class(mt.confusion(scored, []), []), []).first()
        n_train = clf.shared_training_table(spark, folder, cfg).count()
        found.append((name, n_train, figures["n"] or 0, figures["accuracy"], figures["weighted_f1"], model, info))
    best = max(found, key=lambda row: (row[4] or 0.0, row[0] == "current"))
    publish_model(spark, best[5], {**best[6], "model": best[0]}, publish_to or work_path(spark, "published_model"))
    rows = [(*row[:5], row is best) for row in found]
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double, published boolean"
    )


# --- why a phrase got its class ----------------------------------------------------


def explain_predictions(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """How strongly each stem of every unlabelled phrase speaks for its class over the runner-up.

    One row per phrase and distinct token.  With the difference of the two classes'
    priors, a phrase's contributions add up to the difference of their scores.
    """
    model, info = model_jobs._fitted_width(spark, data_dir, width)
    phrases = io.read_unscored(spark, data_dir).dropDuplicates(["phrase_id"])
    first = F.col("prediction").cast("int")
    others = F.transform(
        "raw_prediction", lambda score, i: F.when(i != first, F.named_struct(F.lit("score"), score, F.lit("place"), -i))
    )
    scored = clf.score(model, spread(phrases)).select(
        "phrase_id",
        first.alias("first"),
        (-F.array_max(others)["place"]).alias("second"),
        ft.explode_computed("words").alias("token"),
    )
    counts = ft.drop_empty(scored, "token").groupBy("phrase_id", "first", "second", "token").agg(F.count("*").alias("n"))
    hashed = ft.hashed_term_counts(counts.withColumn("words", F.array("token")), width).drop("count")

    # As large as the model.  Joined by bucket, a frequent token's rows would all meet in one task.
    likelihoods = model_jobs.naive_bayes_fit(spark, data_dir, width).groupBy("bucket").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("label", "log_likelihood"))), lambda c: c["log_likelihood"]).alias("by_class")
    )
    labels = F.array(*[F.lit(v) for v in info["labels"]])
    gain = F.get("by_class", F.col("first")) - F.get("by_class", F.col("second"))
    return hashed.join(F.broadcast(likelihoods), "bucket").select(
        "phrase_id",
        "token",
        "n",
        F.get(labels, F.col("first")).alias("predicted_sentiment"),
        F.get(labels, F.col("second")).alias("runner_up"),
        (F.col("n") * gain).alias("contribution"),
    )


# --- what held-out accuracy rests on -------------------------------------------------


def heldout_overlap(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Held-out accuracy by whether training held the phrase's text, and its sentence.

    Test rows are added up before each join, to one row per text and then per
    sentence, so that a sentence that holds much of the table is a single row.
    """
    cfg = clf.ClassifierConfig()
    model, _ = model_jobs._fitted_width(spark, data_dir, width, cfg)
    rows = clf.labelled_split(spark, data_dir, cfg)
    right = F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)
    text = F.array_join("words", " ").alias("text")
    scored = clf.score(model, spread(rows.where("is_test").drop("is_test", "fold"))).where("label IS NOT NULL")
    tested = scored.select("sentence_id", text, right.alias("right")).groupBy("sentence_id", "text")
    tested = tested.agg(F.count("*").alias("n"), F.sum("right").alias("correct"))

    texts = clf.shared_training_table(spark, data_dir, cfg).select(text).distinct().withColumn("seen_text", F.lit(True))
    sentences = rows.where("NOT is_test").select("sentence_id").distinct().withColumn("seen_sentence", F.lit(True))

    def added_up(rows: DataFrame, *keys: str) -> DataFrame:
        flags = [F.coalesce(k, F.lit(False)).alias(k) if k.startswith("seen_") else F.col(k) for k in keys]
        return rows.groupBy(*flags).agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))

    tested = added_up(tested.join(texts, "text", "left"), "sentence_id", "seen_text")
    tested = added_up(tested.join(sentences, "sentence_id", "left"), "seen_text", "seen_sentence")
    return tested.select("seen_text", "seen_sentence", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


def cleaning_ablation(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Held-out quality of the classifier on text cleaned up to each step of the chain.

    The training rows are cleaned once; one aggregate sums the tokens after every
    step, from which all five models come.  One pass over the test rows scores them.
    """
    names = ["lowercase_text", "strip_tags", "fold_ascii", "remove_stop_words", "stem_corpus"]
    stop_words = io.stop_word_list(io.ingest_stop_list(spark, data_dir))
    split = clf.labelled_split(spark, data_dir, clf.ClassifierConfig())

    def tokens(rows: DataFrame) -> DataFrame:
        rows = spread(rows.select("phrase_id", "sentiment", F.coalesce("phrase", F.lit("")).alias("phrase")))
        rows = clf.clean(rows, stop_words=stop_words, by_word=True)
        for i, column in enumerate(CLEAN_COLUMNS):
            rows = ft.tokenize(rows, column, f"words{i}")
        return rows.select("sentiment", *[f"words{i}" for i in range(len(names))])

    train = split.where("NOT is_test")
    class_rows = {r["sentiment"]: r["count"] for r in train.groupBy("sentiment").count().collect()}
    steps = F.array(*[f"words{i}" for i in range(len(names))])
    after = tokens(train).select("sentiment", F.posexplode_outer(steps).alias("step", "words"))
    counts = ft.token_counts(after, ["sentiment", "step"])
    sums = clf.gathered_sums(counts, ["sentiment", "step"], [width], [(c, i) for c in class_rows for i in range(len(names))])
    index = clf.class_index(list(class_rows.items()))
    models = []
    for i in range(len(names)):
        of_class = {c: sums[c, i, 0] for c in class_rows}
        fitted = clf.naive_bayes_from_sums(spark, of_class, class_rows, index, width, 1.0)
        models.append((ft.hashing(width, f"words{i}", f"counts{i}"), fitted))
    figures = clf.figures_per_model(index.transform(tokens(split.where("is_test"))), models)
    rows = [(i + 1, names[i], r["n"], r["accuracy"], r["weighted_f1"]) for i, r in sorted(figures.items())]
    return spark.createDataFrame(rows, "step int, name string, n_test bigint, accuracy double, weighted_f1 double")


# --- how sure the figures are ----------------------------------------------------------


def _figures(cells: np.ndarray) -> dict[tuple[str, int | None], np.ndarray]:
    """Every figure of many confusion matrices at once (draw, label, prediction)."""
    support, predicted, total = cells.sum(2), cells.sum(1), cells.sum((1, 2))
    right = np.diagonal(cells, axis1=1, axis2=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        precision = np.where(predicted > 0, right / predicted, 0.0)
        recall = np.where(support > 0, right / support, 0.0)
        f1 = np.where(right > 0, 2 * precision * recall / (precision + recall), 0.0)
        others = total[:, None] - support
        false_rate = np.where(support > 0, (predicted - right) / others * support, 0.0)
        found = {("accuracy", None): right.sum(1) / total}
        found["weighted_precision", None] = (precision * support).sum(1) / total
        found["weighted_f1", None] = (f1 * support).sum(1) / total
        found["weighted_fpr", None] = false_rate.sum(1) / total
    for name, values in (("class_precision", precision), ("class_recall", recall), ("class_f1", f1)):
        found |= {(name, i): values[:, i] for i in range(values.shape[1])}
    return found


def metric_intervals(spark: SparkSession, data_dir: str, draws: int = DRAWS, seed: int = 7) -> DataFrame:
    """Every quality figure of each run with a 95% interval, its phrases drawn anew ``draws`` times.

    Phrases whose rows have the same labels and predictions are alike in a draw, so
    only the number of phrases of each such kind is needed.  How often every kind is
    drawn follows from these numbers, however many phrases there are.
    """
    log = mt.counted(read_table(spark, data_dir, "prediction_log"))
    phrases = log.groupBy("run_id", "phrase_id", "label", "prediction").agg(F.count("*").alias("n"))
    cells = F.array_sort(F.collect_list(F.concat_ws(" ", "label", "prediction", "n")))
    phrases = phrases.groupBy("run_id", "phrase_id").agg(F.array_join(cells, ",").alias("kind"))
    kinds = phrases.groupBy("run_id", "kind").agg(F.count("*").alias("phrases"))

    def intervals(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("kind")
        rows = [(k, *map(float, cell.split())) for k, kind in enumerate(run["kind"]) for cell in kind.split(",")]
        classes = sorted({c for _, label, prediction, _ in rows for c in (label, prediction)})
        place = {c: i for i, c in enumerate(classes)}
        of_kind = np.zeros((len(run), len(classes) ** 2))
        for k, label, prediction, n in rows:
            of_kind[k, place[label] * len(classes) + place[prediction]] += n
        counts = run["phrases"].to_numpy()
        drawn = np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), draws)
        shape = (-1, len(classes), len(classes))
        known, sampled = (_figures((times @ of_kind).reshape(shape)) for times in (counts[None], drawn))
        found = []
        for (name, i), value in known.items():
            some = sampled[name, i][np.isfinite(sampled[name, i])]
            ends = np.quantile(some, [0.025, 0.975]) if np.isfinite(value[0]) else (None, None)
            value = value[0] if np.isfinite(value[0]) else None
            found.append((run["run_id"].iloc[0], name, None if i is None else classes[i], value, *ends))
        return pd.DataFrame(found, columns=["run_id", "metric", "label", "value", "low", "high"])

    return kinds.groupBy("run_id").applyInPandas(
        intervals, "run_id bigint, metric string, label double, value double, low double, high double"
    )
