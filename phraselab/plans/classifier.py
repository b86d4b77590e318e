"""Train, tune, save, reuse and score the phrase classifier.

Plan of one run (``train_or_reuse``):

1. Phrases with a class are cleaned once (lowercase, strip tags, fold,
   second fold or stop-word removal, Porter stem), tokenized, given a keyed
   split and written as a compact table under the work folder.  Tuning reads
   that table, which cuts the cleaning out of its lineage and survives the
   loss of executors.
2. Cross-validation searches the hash widths with the fixed ``fold`` column
   (so scores do not depend on partitioning), scoring weighted F1.  One pass
   sums hashed counts per fold, class and width; every fold/width model is
   fitted from those sums; each fold indexes classes on its own fitting rows
   and skips validation rows of unseen classes; all widths of a fold are
   scored in one pass.  The winning width is refit from the sums of all
   training rows.
3. The saved model is a ``PipelineModel`` that takes raw text: the cleaning
   stage (with a null-to-empty text column), the tokenizer, the hashing,
   Naive Bayes and a stage mapping class indices back to class values.
4. Test rows are scored and written with every column.  A folder counts only
   when complete, and predictions count only if written by the same model.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer, StringIndexerModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.functions.terms import term_hash
from phraselab.operators import stages as st
from phraselab.operators.features import (
    DEFAULT_WIDTH,
    WIDTH_GRID,
    bucket_sums,
    hashing,
    token_counts,
    tokenize,
)
from phraselab.operators.split import NUM_FOLDS, SEED, TEST_FRACTION, train_test_split
from phraselab.sources import io
from phraselab.session import spread, table_path, work_path


# Version of what a run folder holds (model stages, tables); a change of
# layout gives new folders instead of reusing ones written differently.
SAVED_LAYOUT = 2
# Tokens whose likelihoods one lookup gathers while scoring.
TOKENS_AT_ONCE = 200_000
# Tokens whose likelihoods are added up together, few enough for a core's cache.
ADDED_AT_ONCE = 4_000


@dataclass
class ClassifierConfig:
    """Settings of a classifier run; numeric defaults are the classic ones."""

    widths: list[int] = field(default_factory=lambda: list(WIDTH_GRID))
    smoothing: float = 1.0
    seed: int = SEED
    test_fraction: float = TEST_FRACTION
    num_folds: int = NUM_FOLDS
    split_by: str = "phrase"
    stop_words: list[str] | None = None
    parallelism: int | None = None

    def key(self) -> str:
        cfg = asdict(self)
        cfg.pop("parallelism")
        cfg["layout"] = SAVED_LAYOUT
        return hashlib.sha1(json.dumps(cfg, sort_keys=True).encode()).hexdigest()[:16]


# --- building blocks --------------------------------------------------------


def clean(
    df: DataFrame, input_col: str = "phrase", stop_words: list[str] | None = None, by_word: bool = False
) -> DataFrame:
    """Add the five cleaning columns (``coluna_min`` ... ``coluna_stemmer``).

    ``by_word`` stems each distinct word once (see :mod:`phraselab.functions.stemming`).
    """
    return PipelineModel(stages=st.cleaning_stages(input_col, stop_words, by_word)).transform(df)


def labelled_split(spark: SparkSession, data_dir: str, cfg: ClassifierConfig) -> DataFrame:
    """Phrases with a (trimmed) class, with ``is_test`` and ``fold``."""
    rows = io.labelled(io.read_phrases(spark, data_dir))
    return train_test_split(
        rows, by=cfg.split_by, seed=cfg.seed, test_fraction=cfg.test_fraction, num_folds=cfg.num_folds
    )


def tokens_of_clean(df: DataFrame) -> DataFrame:
    """Tokens of the stemmed text (null text taken as '')."""
    return tokenize(df, "coluna_stemmer", "words")


def training_table(spark: SparkSession, data_dir: str, cfg: ClassifierConfig, path: str) -> DataFrame:
    """Write the cleaned, tokenized training rows once and read them back."""
    rows = labelled_split(spark, data_dir, cfg).where(~F.col("is_test"))
    rows = rows.select("phrase_id", "phrase", "sentiment", "fold")
    cleaned = tokens_of_clean(clean(spread(rows), stop_words=cfg.stop_words, by_word=True))
    cleaned.select("phrase_id", "sentiment", "fold", "words").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shared_training_table(spark: SparkSession, data_dir: str, cfg: ClassifierConfig) -> DataFrame:
    """The cleaned training rows of one input version and split, written once
    and shared by every job that fits on them (tuning, single fits, tables)."""
    data_cfg = ClassifierConfig(
        seed=cfg.seed,
        test_fraction=cfg.test_fraction,
        num_folds=cfg.num_folds,
        split_by=cfg.split_by,
        stop_words=cfg.stop_words,
        widths=[],
    )
    path = run_folder(spark, data_dir, data_cfg, job="training") + "/table"
    if io.completion_info(spark, path) is None:
        training_table(spark, data_dir, cfg, path)
        io.mark_complete(spark, path, {})
    return spark.read.parquet(path)


def nb_pipeline(width: int, smoothing: float) -> tuple[Pipeline, object]:
    """Class index, hashing and Naive Bayes over a ``words`` column."""
    indexer = StringIndexer(
        inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip"
    )
    htf = hashing(width, "words", "features")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")
    return Pipeline(stages=[indexer, htf, nb]), htf


def scoring_model(fitted: PipelineModel, stop_words: list[str] | None = None) -> PipelineModel:
    """A raw-text model: cleaning + tokenizer + the fitted hashing and NB + class values."""
    indexer, htf, nb = fitted.stages
    cleaning = st.CleanText(inputCol="phrase", tokenTextCol="tokens_text")
    if stop_words is not None:
        cleaning.set(cleaning.stopWords, list(stop_words))
    return PipelineModel(
        stages=[
            cleaning,
            Tokenizer(inputCol="tokens_text", outputCol="words"),
            htf,
            nb,
            st.ClassValues(inputCol="prediction", outputCol="predicted_sentiment", labels=list(indexer.labels)),
        ]
    )


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def model_width(model: PipelineModel) -> int:
    for stage in model.stages:
        if stage.__class__.__name__ == "HashingTF":
            return int(stage.getNumFeatures())
    raise ValueError("model has no hashing stage")


def fit_classifier(train: DataFrame, width: int = DEFAULT_WIDTH, cfg: ClassifierConfig | None = None) -> PipelineModel:
    """Fit one width on tokenized training rows (``fold``, ``sentiment``,
    ``words``); returns a raw-text model.

    One pass gives the class row counts and bucket sums; the class index and
    the stock Naive Bayes model are built from them.
    """
    cfg = cfg or ClassifierConfig()
    class_rows, sums = class_bucket_sums(train, [width])
    counts: dict[str, int] = {}
    for (_, c), n in class_rows.items():
        counts[c] = counts.get(c, 0) + n
    index = class_index(list(counts.items()))
    htf, nb = fit_width_from_sums(train.sparkSession, sums, counts, index, [width], 0, cfg.smoothing)
    return scoring_model(PipelineModel(stages=[index, htf, nb]), cfg.stop_words)


def _fit_threads(df: DataFrame, settings: int) -> int:
    """Fits to run at once: enough to keep the cluster's cores busy."""
    return max(1, min(settings, df.sparkSession.sparkContext.defaultParallelism))


def class_index(counts: list[tuple[str, int]], input_col: str = "sentiment") -> StringIndexerModel:
    """Class index from class counts: most frequent first, ties by value.

    Rows of classes outside the index are skipped when it transforms.
    """
    labels = [c for c, _ in sorted(counts, key=lambda cn: (-cn[1], cn[0]))]
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol="label", handleInvalid="skip")


def class_bucket_sums(train: DataFrame, widths: list[int]) -> tuple[dict, dict]:
    """Rows and summed bucket counts per fold and class, for every width in
    one pass: ``({(fold, class): rows}, {(fold, class, width_index): array of
    length width})``.

    These are the multinomial Naive Bayes sufficient statistics; any set of
    folds is fitted from their sums.  Tokens are counted first and only distinct
    ones hashed.  The result is bounded by folds × classes × the sum of the
    widths whatever the number of rows; like the class vectors of any Naive
    Bayes fit it is gathered on the driver.
    """
    keys = ["fold", "sentiment"]
    counted = train.groupBy(*keys).agg(F.count("*").alias("n")).collect()
    rows = {(r["fold"], r["sentiment"]): int(r["n"]) for r in counted}
    return rows, gathered_sums(token_counts(train, keys), keys, widths, rows)


def gathered_sums(counts: DataFrame, keys: list[str], widths: list[int], groups) -> dict:
    """Bucket sums of token counts as ``{(*group, width_index): array}``, for every group of ``groups``."""
    out = {(*g, i): np.zeros(w) for g in groups for i, w in enumerate(widths)}
    sums = bucket_sums(counts, keys, widths).groupBy(*keys, "width_index")
    vectors = sums.agg(F.collect_list(F.struct("bucket", "tf")).alias("sums")).toArrow()
    for batch in vectors.to_batches():
        names = zip(*[batch.column(k).to_pylist() for k in (*keys, "width_index")])
        for name, found in zip(names, batch.column("sums")):
            out[name][found.values.field("bucket").to_numpy()] = found.values.field("tf").to_numpy()
    return out


def naive_bayes_from_sums(
    spark: SparkSession,
    class_sums: dict,
    class_rows: dict[str, int],
    index: StringIndexerModel,
    width: int,
    smoothing: float,
):
    """Fit stock ``NaiveBayes`` from class bucket sums instead of rows.

    ``class_sums`` maps a class to its summed bucket counts (a NumPy array of
    length ``width``).  Each class becomes two weighted rows: its sums with
    weight 1, and an empty vector with weight ``n - 1``.  The weighted sums
    Naive Bayes forms are then the class's row count and bucket sums, so the
    model is the one a fit on the rows gives, from a job over 2K rows.
    """
    from pyspark.ml.linalg import DenseVector, SparseVector, VectorUDT

    rows = [(c, DenseVector(v), 1.0) for c, v in class_sums.items()]
    rows += [(c, SparseVector(width, [], []), float(n - 1)) for c, n in class_rows.items() if n > 1]
    schema = T.StructType(
        [
            T.StructField("sentiment", T.StringType()),
            T.StructField("features", VectorUDT()),
            T.StructField("weight", T.DoubleType()),
        ]
    )
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label", weightCol="weight")
    return nb.fit(index.transform(spark.createDataFrame(rows, schema)))


def fit_width_from_sums(
    spark: SparkSession,
    sums: dict,
    class_rows: dict[str, int],
    index: StringIndexerModel,
    widths: list[int],
    i: int,
    smoothing: float,
    held_out: int | None = None,
):
    """(hashing, Naive Bayes) of width ``widths[i]`` from the sums of every
    fold but ``held_out``."""
    class_sums: dict = {}
    for (g, c, j), v in sums.items():
        if j == i and g != held_out:
            class_sums[c] = class_sums[c] + v if c in class_sums else v.copy()
    nb = naive_bayes_from_sums(spark, class_sums, class_rows, index, widths[i], smoothing)
    return hashing(widths[i], "words", "features"), nb


def cross_validate(train: DataFrame, cfg: ClassifierConfig):
    """Choose the hash width by k-fold cross-validation on the ``fold`` column.

    One aggregate gives everything the fits need: class row counts and class
    bucket sums per fold and width (one pass for all widths).  A
    held-out fold's class index and models come from the sums of the other
    folds, each model a small job over per-class rows (see
    :func:`naive_bayes_from_sums`), several at a time; validation rows of
    classes unseen there are skipped.  One pass over a fold's validation rows
    scores every width at once.  The score is weighted F1; a width's result
    is the plain mean over folds and the first best wins.  The models are the
    ones stock fits on the rows would give, so the scores equal those of
    ``CrossValidator`` with the same fold column, while the training rows are
    read about three times instead of once per fit.  Returns ``(model fitted
    on all rows with the best width, score rows)``.
    """
    from collections import defaultdict
    from concurrent.futures import ThreadPoolExecutor

    widths = list(cfg.widths)
    folds = list(range(cfg.num_folds))
    class_rows, sums = class_bucket_sums(train, widths)
    per_fold = defaultdict(dict)
    for (g, c), n in class_rows.items():
        per_fold[g][c] = n

    def rows_without(f: int | None) -> dict[str, int]:
        totals: dict[str, int] = defaultdict(int)
        for g, classes in per_fold.items():
            if g != f:
                for c, n in classes.items():
                    totals[c] += n
        return dict(totals)

    indexes = {f: class_index(list(rows_without(f).items())) for f in folds}
    spark = train.sparkSession

    def fit(f: int | None, i: int, index: StringIndexerModel):
        return fit_width_from_sums(spark, sums, rows_without(f), index, widths, i, cfg.smoothing, held_out=f)

    def evaluate(f: int, models) -> dict[int, float]:
        indexed = indexes[f].transform(train.where(F.col("fold") == f).select("sentiment", "words"))
        return weighted_f1_per_model(indexed, models)

    threads = cfg.parallelism or _fit_threads(train, len(widths) * len(folds))
    with ThreadPoolExecutor(max_workers=threads) as pool:
        fits = {(f, i): pool.submit(fit, f, i, indexes[f]) for f in folds for i in range(len(widths))}
        evaluations = [pool.submit(evaluate, f, [fits[(f, i)].result() for i in range(len(widths))]) for f in folds]
        fold_scores = [e.result() for e in evaluations]
    scores = [sum(fs[i] for fs in fold_scores) / len(folds) for i in range(len(widths))]
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    full_index = class_index(list(rows_without(None).items()))
    htf, nb = fit(None, best, full_index)
    rows = [
        {"num_features": int(w), "grid_index": i, "mean_f1": scores[i], "is_best": i == best}
        for i, w in enumerate(widths)
    ]
    return PipelineModel(stages=[full_index, htf, nb]), rows


def predictions_of_models(models):
    """A column function from tokens to the classes that several (hashing, Naive Bayes) models predict.

    A text's score for a class is the class's log prior plus its tokens' log
    likelihoods, as in ``NaiveBayesModel``.  Every distinct token of a batch is
    hashed and looked up once, for all models side by side.
    """
    priors = [nb.pi.toArray() for _, nb in models]
    tables = [np.ascontiguousarray(nb.theta.toArray().T) for _, nb in models]
    ends_of = np.cumsum([len(prior) for prior in priors])
    all_priors = np.concatenate(priors)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def predict(texts: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(texts).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        filled = np.flatnonzero(sizes)
        tokens = texts.flatten()
        classes = np.empty((len(sizes), len(tables)))
        classes[:] = [prior.argmax() for prior in priors]
        # Parts bound what is held when texts are long.
        for some in np.array_split(filled, 1 + len(tokens) // TOKENS_AT_ONCE):
            if not len(some):
                continue
            start = ends[some[0]] - sizes[some[0]]
            encoded = tokens[start : ends[some[-1]]].dictionary_encode()
            hashes = np.array([term_hash(term) for term in encoded.dictionary.to_pylist()])
            likelihoods, places = np.hstack([t[hashes % len(t)] for t in tables]), encoded.indices.to_numpy()
            for part in np.array_split(some, 1 + len(places) // ADDED_AT_ONCE):
                if not len(part):
                    continue
                starts = ends[part] - sizes[part] - start
                found = likelihoods[places[starts[0] : ends[part[-1]] - start]]
                scores = np.add.reduceat(found, starts - starts[0], axis=0) + all_priors
                for m, of_model in enumerate(np.split(scores, ends_of[:-1], axis=1)):
                    classes[part, m] = of_model.argmax(axis=1)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * len(tables)
        return pa.ListArray.from_arrays(offsets, classes.ravel())

    return predict


def figures_per_model(indexed: DataFrame, models) -> dict[int, Row]:
    """``n``, ``accuracy`` and ``weighted_f1`` of several (hashing, Naive Bayes) models on the same rows.

    ``indexed`` holds ``label`` and the hashings' input columns.  The rows are
    read once for all models (see :func:`predictions_of_models`), and one
    confusion aggregate keyed by model position gives every figure.
    """
    from phraselab.operators import metrics as mt

    by_column: dict[str, list[int]] = {}
    for i, (htf, _) in enumerate(models):
        by_column.setdefault(htf.getInputCol(), []).append(i)
    predicted = [predictions_of_models([models[i] for i in places])(column) for column, places in by_column.items()]
    order = F.array(*[F.lit(i) for places in by_column.values() for i in places])
    stacked = indexed.select("label", F.posexplode_outer(F.concat(*predicted)).alias("_at", "prediction")).select(
        "label", F.get(order, F.col("_at")).alias("widx"), "prediction"
    )
    per_model = mt.weighted(mt.per_class(mt.confusion(stacked, ["widx"]), ["widx"]), ["widx"])
    return {r["widx"]: r for r in per_model.select("widx", "n", "accuracy", "weighted_f1").collect()}


def weighted_f1_per_model(indexed: DataFrame, models) -> dict[int, float]:
    """Weighted F1 of several (hashing, Naive Bayes) models on the same rows."""
    return {i: float(r["weighted_f1"]) for i, r in figures_per_model(indexed, models).items()}


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score raw phrases: every model column plus ``label`` (when a class is present),
    ``probability`` and ``raw_prediction`` as arrays."""
    out = model.transform(df)
    labels = model_labels(model)
    if "sentiment" in df.columns:
        pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("sentiment"))
        out = out.withColumn("label", F.when(pos > 0, (pos - 1).cast("double")))
    return out.withColumn("probability_arr", vector_to_array("probability")).withColumn(
        "raw_prediction", vector_to_array("rawPrediction")
    )


# --- whole runs ---------------------------------------------------------------


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every input file's name, size and modification time, to tell data versions apart."""
    parts = []
    for path in paths:
        fs, p = io._fs_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def run_folder(spark: SparkSession, data_dir: str, cfg: ClassifierConfig, job: str = "classifier") -> str:
    """The work folder of a run: one per input version and configuration."""
    fp = input_fingerprint(spark, [table_path(data_dir, "phrases")])
    return work_path(spark, job, f"{fp}-{cfg.key()}")


def train_or_reuse(spark: SparkSession, data_dir: str, cfg: ClassifierConfig | None = None, folder: str | None = None):
    """Restartable train-and-score.

    Reuses a complete saved model without refitting; reuses saved
    predictions only when written by that model, else rescores and rewrites
    them.  Returns ``(model, predictions, info)``; ``info`` holds the model
    id, the chosen width, the cross-validation scores and whether each part
    was reused.
    """
    cfg = cfg or ClassifierConfig()
    folder = folder or run_folder(spark, data_dir, cfg)
    model_dir, pred_dir = folder + "/model", folder + "/predictions"
    info = io.completion_info(spark, model_dir)
    reused_model = info is not None
    if info is None:
        best_fit, rows = cross_validate(shared_training_table(spark, data_dir, cfg), cfg)
        model = scoring_model(best_fit, cfg.stop_words)
        best = next(r for r in rows if r["is_best"])
        spark.createDataFrame(rows, "num_features int, grid_index int, mean_f1 double, is_best boolean").coalesce(
            1
        ).write.mode("overwrite").parquet(folder + "/cv_scores")
        info = {
            "model_id": uuid.uuid4().hex,
            "num_features": best["num_features"],
            "mean_f1": best["mean_f1"],
            "cv_scores": rows,
            "labels": model_labels(model),
        }
        io.save_model(model, model_dir, info)
    else:
        model = io.load_model(model_dir)

    pred_info = io.completion_info(spark, pred_dir)
    reused_predictions = pred_info is not None and pred_info.get("model_id") == info["model_id"]
    if not reused_predictions:
        test = labelled_split(spark, data_dir, cfg).where(F.col("is_test")).drop("is_test", "fold")
        scored = score(model, spread(test)).drop("probability").withColumnRenamed("probability_arr", "probability")
        io.write_predictions(scored, pred_dir, {"model_id": info["model_id"]})
    predictions = io.read_predictions(spark, pred_dir)
    info = dict(info, reused_model=reused_model, reused_predictions=reused_predictions, folder=folder)
    return model, predictions, info
