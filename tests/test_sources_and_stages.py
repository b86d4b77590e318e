"""Readers, stop lists, stage persistence and the restartable run."""

import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from phraselab.operators import stages as st
from phraselab.plans import classifier as clf
from phraselab.sources import io


def test_stop_file_words(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "stop.txt")
    with open(path, "w") as fh:
        fh.write("the a\n\nis\tthe\n  The \n")
    assert sorted(r.word for r in io.read_stop_file(spark, path).collect()) == ["The", "a", "is", "the"]


def test_missing_stop_table_is_an_error(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        io.ingest_stop_list(spark, empty).collect()


def test_tsv_reader_cases(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "train.tsv")
    with open(path, "w") as fh:
        fh.write("PhraseId\tSentenceId\tPhrase\tSentiment\n")
        fh.write('1\t1\t\t2\n2\t1\t \t2\n3\t1\t"a\tb"\t3\n4\t1\tshort\n5\t1\tlong\t1\textra\n')
    rows = {r.phrase_id: r for r in io.read_phrases_tsv(spark, path).collect()}
    assert rows[1].phrase is None and rows[1].sentiment == "2"
    assert rows[2].phrase == " "
    assert rows[3].phrase == "a\tb"
    assert rows[4].phrase == "short" and rows[4].sentiment is None
    assert rows[5].phrase == "long" and rows[5].sentiment == "1"


def test_ingest_splits_every_row_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = io.ingest_phrases(spark, sf001, out + "/ingest")
    total = spark.read.parquet(f"{sf001}/phrases.parquet").count()
    assert report["read"] == total == report["kept"] + report["quarantined"]
    bad = spark.read.parquet(report["quarantine"])
    assert bad.where(F.col("reason").isNull()).count() == 0
    valid = io.read_valid_phrases(spark, report)
    assert valid.where(F.col("sentiment") != F.btrim("sentiment", F.lit(" \t"))).count() == 0


def test_stages_survive_copy_save_and_load(spark):
    stages = st.cleaning_stages("phrase", stop_words=["the"]) + [
        st.ExpressionStage(inputCol="coluna_stemmer", outputCol="coluna_stemmer", expression="upper({input})")
    ]
    for stage in stages:
        assert type(stage.copy()) is type(stage)
    assert stages[3].copy().getStopWords() == ["the"]
    df = spark.createDataFrame([("<i>The</i> films were GREAT",)], "phrase string")
    model = Pipeline(stages=stages).fit(df)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model.write().overwrite().save(folder + "/m")
    loaded = PipelineModel.load(folder + "/m")
    assert loaded.transform(df).collect() == model.transform(df).collect()
    assert loaded.transform(df).collect()[0].coluna_stemmer == "FILM WERE GREAT "


def test_missing_input_column_raises(spark):
    df = spark.createDataFrame([("x",)], "other string")
    with pytest.raises(ValueError):
        st.Lowercase(inputCol="phrase", outputCol="o").transform(df)


def _small(split_by="phrase"):
    return clf.ClassifierConfig(widths=[11000, 13200], split_by=split_by, parallelism=2)


def test_train_or_reuse_states(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    cfg = _small()
    _, first, info = clf.train_or_reuse(spark, sf0001, cfg, folder)
    assert not info["reused_model"] and not info["reused_predictions"]
    rows = sorted(first.select("phrase_id", "label", "prediction").collect())

    # Both folders complete: nothing is refit or rescored.
    _, again, info2 = clf.train_or_reuse(spark, sf0001, cfg, folder)
    assert info2["reused_model"] and info2["reused_predictions"]
    assert info2["model_id"] == info["model_id"]
    assert sorted(again.select("phrase_id", "label", "prediction").collect()) == rows

    # Model only (predictions left half-written): reuse the model, rescore.
    spark.read.parquet(folder + "/predictions").limit(3).write.mode("overwrite").parquet(folder + "/predictions")
    _, rescored, info3 = clf.train_or_reuse(spark, sf0001, cfg, folder)
    assert info3["reused_model"] and not info3["reused_predictions"]
    assert sorted(rescored.select("phrase_id", "label", "prediction").collect()) == rows

    # Predictions of another model only: train again and rescore.
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    spark.read.parquet(folder + "/predictions").write.parquet(other + "/predictions")
    io.mark_complete(spark, other + "/predictions", {"model_id": "someone-else"})
    _, fresh, info4 = clf.train_or_reuse(spark, sf0001, cfg, other)
    assert not info4["reused_model"] and not info4["reused_predictions"]
    assert sorted(fresh.select("phrase_id", "label", "prediction").collect()) == rows


def test_saved_model_scores_raw_text(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    model, _, info = clf.train_or_reuse(spark, sf0001, _small(), folder)
    raw = io.read_unscored(spark, sf0001)
    a = clf.score(model, raw).select("phrase_id", "prediction", "probability_arr").collect()
    b = clf.score(io.load_model(folder + "/model"), raw).select("phrase_id", "prediction", "probability_arr").collect()
    assert a == b
    assert all(abs(sum(r.probability_arr) - 1.0) < 1e-9 for r in a)


def test_cross_validation_ignores_partitioning(spark, sf0001):
    cfg = _small()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = clf.training_table(spark, sf0001, cfg, folder + "/t")
    _, one = clf.cross_validate(train.repartition(1), cfg)
    _, many = clf.cross_validate(train.repartition(5), cfg)
    assert [r["mean_f1"] for r in one] == pytest.approx([r["mean_f1"] for r in many], abs=1e-12)


def test_cross_validation_matches_stock_cross_validator(spark, sf0001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    cfg = clf.ClassifierConfig(widths=[11000, 12200, 18300])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = clf.training_table(spark, sf0001, cfg, folder + "/t")
    _, ours = clf.cross_validate(train, cfg)
    pipeline, htf = clf.nb_pipeline(cfg.widths[0], 1.0)
    stock = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(htf.numFeatures, cfg.widths).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        numFolds=3,
        foldCol="fold",
    ).fit(train)
    assert [r["mean_f1"] for r in ours] == pytest.approx(list(stock.avgMetrics), abs=1e-12)


def test_clean_text_stage_equals_separate_stages(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/phrases.parquet").select("phrase_id", "phrase")
    for words in (None, ["the", "a"]):
        separate = PipelineModel(stages=st.cleaning_stages("phrase", words)).transform(df)
        stage = st.CleanText(inputCol="phrase")
        if words is not None:
            stage.set(stage.stopWords, words)
        assert sorted(stage.transform(df).collect()) == sorted(separate.collect())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage = st.CleanText(inputCol="phrase", stopWords=["the"], tokenTextCol="t")
    PipelineModel(stages=[stage]).write().overwrite().save(folder + "/m")
    loaded = PipelineModel.load(folder + "/m").stages[0]
    assert loaded.getOrDefault(loaded.stopWords) == ["the"]
    assert sorted(loaded.transform(df).collect()) == sorted(stage.transform(df).collect())


def test_models_from_sums_equal_models_from_rows(spark, sf0001):
    import numpy as np

    cfg = clf.ClassifierConfig(widths=[12200])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = clf.training_table(spark, sf0001, cfg, folder + "/t")
    from_sums, _ = clf.cross_validate(train, cfg)
    from_rows = clf.nb_pipeline(12200, 1.0)[0].fit(train)
    assert list(from_sums.stages[0].labels) == list(from_rows.stages[0].labels)
    a, b = from_sums.stages[2], from_rows.stages[2]
    assert np.array_equal(a.pi.toArray(), b.pi.toArray())
    # The same sums in another order of addition: equal up to one unit in the last place.
    np.testing.assert_array_max_ulp(a.theta.toArray(), b.theta.toArray(), maxulp=1)


def test_command_line_runs_a_job(spark, sf0001):
    from phraselab.__main__ import jobs, main

    assert {"classify_text", "stream_clean_feed", "confusion_matrix"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    assert main(["label_distribution", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 2


def test_quarantine_reasons_on_odd_rows(spark):
    from tests.oracle import duck

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = io.ingest_phrases(spark, odd, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest")
    got = {r.reason: r.n for r in spark.read.parquet(report["quarantine"]).groupBy("reason").count().withColumnRenamed("count", "n").collect()}
    pad = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    want = dict(
        duck(odd)
        .execute(
            f"""SELECT CASE WHEN phrase_id IS NULL THEN 'missing phrase_id'
                            WHEN sentiment IS NULL THEN 'missing sentiment'
                            ELSE 'blank sentiment' END AS reason, count(*)
                FROM phrases
                WHERE phrase_id IS NULL OR nullif(trim(sentiment, {pad}), '') IS NULL
                GROUP BY 1"""
        )
        .fetchall()
    )
    assert got == want
    assert report["kept"] + report["quarantined"] == report["read"]
