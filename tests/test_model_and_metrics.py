"""Naive Bayes, class index, hashing and metric cases with exact values."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from phraselab.functions.terms import term_hash
from phraselab.operators import features as ft
from phraselab.operators import metrics as mt
from phraselab.operators.naive_bayes import naive_bayes_table
from phraselab.operators.split import split_by_key
from phraselab.plans import classifier as clf
from phraselab.session import MAP_TASKS_CONF, spread


def test_index_labels_order(spark):
    df = spark.createDataFrame([(v,) for v in "2224310"], "sentiment string")
    got = [r.sentiment for r in ft.index_labels(df).orderBy("label").collect()]
    assert got == ["2", "0", "1", "3", "4"]


def test_bucket_examples(spark):
    df = spark.createDataFrame([(1, [""]), (2, ["good", "good", "bad", "great"])], "phrase_id long, words array<string>")
    got = {(r.phrase_id, r.bucket): r["count"] for r in ft.hashed_term_counts(df, 11000).collect()}
    assert got == {(1, 372): 1.0, (2, 2168): 2.0, (2, 5956): 1.0, (2, 9750): 1.0}


def test_naive_bayes_table_example(spark):
    counts = spark.createDataFrame(
        [(0.0, 0, 3.0), (0.0, 2, 1.0), (1.0, 1, 2.0), (1.0, 2, 1.0)], "label double, bucket int, tf double"
    )
    rows = spark.createDataFrame([(0.0, 2), (1.0, 1)], "label double, n long")
    table = {(r.label, r.bucket): r for r in naive_bayes_table(counts, rows, 3).collect()}
    assert len(table) == 6
    assert math.isclose(math.exp(table[(0.0, 0)].log_prior), 3 / 5)
    assert math.isclose(math.exp(table[(1.0, 0)].log_prior), 2 / 5)
    likes = [[math.exp(table[(c, j)].log_likelihood) for j in range(3)] for c in (0.0, 1.0)]
    for got, want in zip(likes[0] + likes[1], [4 / 7, 1 / 7, 2 / 7, 1 / 6, 1 / 2, 1 / 3]):
        assert math.isclose(got, want)


def test_naive_bayes_predictions(spark):
    train = spark.createDataFrame(
        [(0.0, Vectors.dense([2, 0, 1])), (0.0, Vectors.dense([1, 0, 0])), (1.0, Vectors.dense([0, 2, 1]))],
        ["label", "features"],
    )
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    test = spark.createDataFrame([(Vectors.dense(v),) for v in ([1, 0, 1], [0, 1, 0], [0, 0, 0])], ["features"])
    out = model.transform(test).collect()
    assert [r.prediction for r in out] == [0.0, 1.0, 0.0]
    for r, p0 in zip(out, [0.815094, 0.3, 0.6]):
        assert r.probability[0] == pytest.approx(p0, abs=1e-6)


PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)]


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame(
        [(1, float(a), float(b)) for a, b in PAIRS] + [(1, None, 2.0)], "run_id long, label double, prediction double"
    )


def test_confusion_keeps_predicted_only_classes(pairs):
    got = {(r.label, r.prediction): r.n for r in mt.confusion(pairs, ["run_id"]).collect()}
    assert got == {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 1.0): 1, (1.0, 3.0): 1, (2.0, 0.0): 1}


def test_per_class_example(pairs):
    per = {r.label: r for r in mt.per_class(mt.confusion(pairs, ["run_id"]), ["run_id"]).collect()}
    want = {0.0: (3, 2 / 3, 2 / 3, 1 / 3), 1.0: (2, 1 / 2, 1 / 2, 1 / 4), 2.0: (1, 0, 0, 0), 3.0: (0, 0, 0, 1 / 6)}
    for c, (support, precision, recall, fpr) in want.items():
        r = per[c]
        assert (r.support, r.precision, r.recall) == pytest.approx((support, precision, recall))
        assert r.fpr == pytest.approx(fpr)
    assert per[2.0].f1 == 0.0


def test_weighted_example(pairs):
    w = mt.weighted(mt.per_class(mt.confusion(pairs, ["run_id"]), ["run_id"]), ["run_id"]).collect()[0]
    assert (w.accuracy, w.weighted_precision, w.weighted_recall, w.weighted_f1, w.weighted_tpr) == pytest.approx(
        (0.5, 0.5, 0.5, 0.5, 0.5)
    )
    assert w.weighted_fpr == pytest.approx(0.25)


def test_single_class_fpr_is_null(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 0.0)], "run_id long, label double, prediction double")
    w = mt.weighted(mt.per_class(mt.confusion(df, ["run_id"]), ["run_id"]), ["run_id"]).collect()[0]
    assert w.weighted_fpr is None and w.accuracy == 1.0


def test_metrics_agree_with_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    log = spark.read.parquet(f"{sf001}/prediction_log.parquet").where("label is not null and run_id = 4103")
    ours = mt.evaluate_metric(log, ["run_id"], list(mt.METRIC_NAMES)).collect()
    for r in ours:
        ev = MulticlassClassificationEvaluator(metricName=r.metric, labelCol="label", predictionCol="prediction")
        assert r.value == pytest.approx(ev.evaluate(log), abs=1e-9)


def test_unknown_metric_name_is_an_error(pairs):
    with pytest.raises(ValueError):
        mt.evaluate_metric(pairs, ["run_id"], ["F1"])


def test_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "phrase_id")
    a = split_by_key(df.repartition(1), F.col("phrase_id"))
    b = split_by_key(df.repartition(7), F.col("phrase_id"))
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    test_share = sum(r.is_test for r in rows_a) / len(rows_a)
    assert 0.08 < test_share < 0.12
    assert all((r.fold is None) == r.is_test for r in rows_a)
    assert {r.fold for r in rows_a if not r.is_test} == {0, 1, 2}


def test_rows_of_one_split_are_dealt_to_several_tasks(spark):
    tasks = spark.conf.get(MAP_TASKS_CONF)
    spark.conf.unset(MAP_TASKS_CONF)
    try:
        assert spread(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() >= 3 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set(MAP_TASKS_CONF, tasks)


def test_class_sums_and_joint_predictions_equal_those_of_single_models(spark):
    rows = [("1", ["a", "good", "a"]), ("1", [""]), ("0", ["bad", "a"]), ("0", ["poor", "bad"]), ("0", [])] * 3
    texts = spark.createDataFrame([(c, w, i % 3) for i, (c, w) in enumerate(rows)], "sentiment string, words array<string>, fold int")
    widths = ft.WIDTH_GRID
    class_rows, sums = clf.class_bucket_sums(texts, widths)
    assert sum(class_rows.values()) == len(rows)
    indexed = texts.withColumn("label", F.col("sentiment").cast("double"))
    models, single = [], []
    for i, width in enumerate(widths):
        hashing = ft.hashing(width)
        hashed = hashing.transform(indexed)
        vectors = hashed.select("fold", "sentiment", "features").collect()
        for fold, c in class_rows:
            of_class = [v.features.toArray() for v in vectors if (v.fold, v.sentiment) == (fold, c)]
            assert sum(of_class).tolist() == sums[fold, c, i].tolist()
        fitted = NaiveBayes(smoothing=0.1 + i).fit(hashed)
        models.append((hashing, fitted))
        single.append(fitted.transform(hashed).where("prediction = label").count() / len(rows))
    figures = clf.figures_per_model(indexed, models)
    assert [figures[i]["accuracy"] for i in range(len(widths))] == pytest.approx(single)


def test_term_hashes_give_the_buckets_of_hashing(spark):
    terms = ["", "a", "ab", "abc", "good", "great", "straße", "日本語", "🙂 x", "x" * 501]
    df = spark.createDataFrame([(t, [t]) for t in terms], "term string, words array<string>")
    for width in (11000, 18300):
        got = {r.term: r.bucket for r in ft.hashed_term_counts(df, width).collect()}
        assert got == {t: term_hash(t) % width for t in terms}


def test_tuning_scores_rows_without_hashing_each_of_them(spark):
    rows = [("a", ["x", "y", "x"]), ("b", ["y", "z"]), ("a", ["x"]), ("b", [""])]
    train = spark.createDataFrame([(i % 2, c, w) for i, (c, w) in enumerate(rows * 3)], "fold int, sentiment string, words array<string>")
    class_rows, sums = clf.class_bucket_sums(train, [50, 70])
    counts = {c: sum(n for (_, k), n in class_rows.items() if k == c) for c in ("a", "b")}
    index = clf.class_index(list(counts.items()))
    models = [clf.fit_width_from_sums(spark, sums, counts, index, [50, 70], i, 1.0) for i in range(2)]
    predicted = train.select("words", clf.predictions_of_models(models)("words").alias("found"))
    for i, (htf, nb) in enumerate(models):
        for r in nb.transform(htf.transform(predicted)).collect():
            assert r.found[i] == r.prediction
