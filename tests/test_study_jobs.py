"""Jobs that question the classifier, against independent computations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from phraselab.operators.stages import CLEAN_COLUMNS
from phraselab.plans import classifier as clf
from phraselab.plans import model_jobs, report_jobs, study_jobs
from phraselab.plans.merge import merge_feed
from phraselab.session import read_table
from phraselab.sources import io
from phraselab.streaming.feed import FEED_SCHEMA


def weighted_f1(pairs):
    """Support-weighted F1 of (true, predicted) pairs."""
    cells, total = Counter(pairs), 0.0
    for c in {c for pair in cells for c in pair}:
        right, support = cells[c, c], sum(n for (true, _), n in cells.items() if true == c)
        predicted = sum(n for (_, guess), n in cells.items() if guess == c)
        total += support * (2 * right / (support + predicted) if right else 0.0)
    return total / len(pairs)


def test_retrained_model_is_compared_on_unseen_phrases(spark, sf0001, tmp_path):
    found = {r.model: r for r in study_jobs.retrain_on_feed(spark, sf0001, publish_to=str(tmp_path)).collect()}
    merged = study_jobs.phrases_with_feed(spark, sf0001)
    cfg = clf.ClassifierConfig()
    test = clf.labelled_split(spark, merged, cfg).where("is_test")
    scores = {}
    for name, folder in (("current", sf0001), ("candidate", merged)):
        trained = clf.shared_training_table(spark, folder, cfg)
        assert trained.join(test, "phrase_id").count() == 0
        model, _ = model_jobs._fitted_width(spark, folder, 11000, cfg)
        pairs = [tuple(r) for r in model.transform(test).select("sentiment", "predicted_sentiment").collect()]
        own = found[name]
        scores[name] = weighted_f1(pairs)
        assert (own.n_train, own.n_test) == (trained.count(), len(pairs))
        assert math.isclose(own.accuracy, sum(a == b for a, b in pairs) / len(pairs))
        assert math.isclose(own.weighted_f1, scores[name])
    best = "candidate" if scores["candidate"] > scores["current"] else "current"
    assert [n for n, r in found.items() if r.published] == [best]
    model, _ = model_jobs._fitted_width(spark, sf0001 if best == "current" else merged, 11000, cfg)
    raw = read_table(spark, sf0001, "unscored_phrases")
    both = [m.transform(raw).select("phrase_id", "prediction") for m in (model, study_jobs.published_model(spark, str(tmp_path)))]
    assert sorted(both[0].collect()) == sorted(both[1].collect())


def test_contributions_explain_the_score(spark, sf0001):
    rows = study_jobs.explain_predictions(spark, sf0001).collect()
    model, info = model_jobs._fitted_width(spark, sf0001, 11000)
    scored = clf.score(model, io.read_unscored(spark, sf0001)).select("phrase_id", "words", "raw_prediction").collect()
    priors, by_phrase = model.stages[-2].pi.toArray(), defaultdict(list)
    for r in rows:
        by_phrase[r.phrase_id].append(r)
    assert by_phrase.keys() == {r.phrase_id for r in scored}
    for r in scored:
        order = sorted(range(len(priors)), key=lambda i: (-r.raw_prediction[i], i))
        own = by_phrase[r.phrase_id]
        assert {x.token: x.n for x in own} == Counter(r.words) and len(own) == len(set(r.words))
        assert {(x.predicted_sentiment, x.runner_up) for x in own} == {tuple(info["labels"][i] for i in order[:2])}
        gap = r.raw_prediction[order[0]] - r.raw_prediction[order[1]]
        assert math.isclose(priors[order[0]] - priors[order[1]] + sum(x.contribution for x in own), gap, rel_tol=1e-6, abs_tol=1e-6)


def test_overlap_counts_every_test_row_once(spark, sf001):
    found = {(r.seen_text, r.seen_sentence): (r.n, r.correct) for r in study_jobs.heldout_overlap(spark, sf001).collect()}
    rows = clf.labelled_split(spark, sf001, clf.ClassifierConfig()).withColumn("phrase", F.coalesce("phrase", F.lit("")))
    train, test = (clf.clean(rows.where(F.col("is_test") == side)).collect() for side in (False, True))
    texts, sentences = {r.coluna_stemmer for r in train}, {r.sentence_id for r in train} - {None}
    predicted = model_jobs.predict(spark, sf001).where("label IS NOT NULL")
    known = {r.phrase_id for r in predicted.select("phrase_id").collect()}
    expected = Counter()
    for r in test:
        if r.phrase_id in known:
            expected[r.coluna_stemmer in texts, r.sentence_id in sentences] += 1
    assert {k: n for k, (n, _) in found.items()} == expected
    assert sum(correct for _, correct in found.values()) == predicted.where("prediction = label").count()


def test_every_cleaning_step_equals_a_fit_of_its_own(spark, sf0001):
    found = {r.step: r for r in study_jobs.cleaning_ablation(spark, sf0001).collect()}
    words = io.stop_word_list(io.ingest_stop_list(spark, sf0001))
    rows = clf.labelled_split(spark, sf0001, clf.ClassifierConfig()).withColumn("phrase", F.coalesce("phrase", F.lit("")))
    cleaned = clf.clean(rows, stop_words=words).cache()
    assert [found[i].name for i in range(1, 6)] == ["lowercase_text", "strip_tags", "fold_ascii", "remove_stop_words", "stem_corpus"]
    for step in (1, 4, 5):
        tokens = Tokenizer(inputCol=CLEAN_COLUMNS[step - 1], outputCol="words").transform(cleaned)
        fitted = clf.nb_pipeline(11000, 1.0)[0].fit(tokens.where("NOT is_test"))
        pairs = [tuple(r) for r in fitted.transform(tokens.where("is_test")).select("label", "prediction").collect()]
        assert found[step].n_test == len(pairs)
        assert math.isclose(found[step].accuracy, sum(a == b for a, b in pairs) / len(pairs))
        assert math.isclose(found[step].weighted_f1, weighted_f1(pairs))


def test_intervals_agree_with_drawing_phrases(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = []
    for phrase in range(120):
        for _ in range(1 + (phrase % 10 == 0)):
            label = float(rng.choice([0, 0, 0, 1, 2]))
            rows.append((1, phrase, label, label if rng.random() < 0.7 else float(rng.integers(4))))
    rows += [(1, 500, None, 1.0), (2, 1, 0.0, 0.0), (2, 2, 0.0, 0.0)]
    spark.createDataFrame(rows, "run_id long, phrase_id long, label double, prediction double").write.parquet(f"{tmp_path}/prediction_log.parquet")
    found = {(r.run_id, r.metric, r.label): r for r in study_jobs.metric_intervals(spark, str(tmp_path)).collect()}
    by_phrase = defaultdict(list)
    for run, phrase, label, prediction in rows:
        if run == 1 and label is not None:
            by_phrase[phrase].append((label, prediction))
    phrases = list(by_phrase.values())
    drawn = []
    for _ in range(3000):
        pairs = [pair for i in rng.integers(len(phrases), size=len(phrases)) for pair in phrases[i]]
        twos = [pair for pair in pairs if pair[0] == 2.0]
        drawn.append((weighted_f1(pairs), sum(a == b for a, b in pairs) / len(pairs), sum(a == b for a, b in twos) / max(len(twos), 1)))
    for i, key in enumerate([(1, "weighted_f1", None), (1, "accuracy", None), (1, "class_recall", 2.0)]):
        values = sorted(d[i] for d in drawn)
        assert np.quantile(values, 0.01) <= found[key].low <= np.quantile(values, 0.04)
        assert np.quantile(values, 0.96) <= found[key].high <= np.quantile(values, 0.99)
    one_class = found[2, "weighted_fpr", None]
    assert (one_class.value, one_class.low, one_class.high) == (None, None, None)
    assert found[2, "accuracy", None].low == 1.0
    known = report_jobs.per_class_metrics(spark, str(tmp_path)).collect()
    for r in known:
        for name in ("precision", "recall", "f1"):
            assert math.isclose(found[r.run_id, f"class_{name}", r.label].value, r[name])


@pytest.mark.parametrize("order", ["ABA", "BA", "BAAB"])
def test_feeds_may_be_merged_in_any_order(spark, tmp_path, order):
    noon = datetime(2026, 3, 1, 12)

    def message(feed_id, phrase_id, sentiment, hour):
        at = noon + timedelta(hours=hour)
        return feed_id, phrase_id, 1, f"phrase {phrase_id}", sentiment, at, at

    schema = "phrase_id long, sentence_id long, phrase string, sentiment string"
    spark.createDataFrame([(1, 1, "one", "2"), (2, 1, "two", "3")], schema).write.parquet(f"{tmp_path}/phrases.parquet")
    feeds = {"A": [message(1, 1, "0", 1), message(2, 7, "1", 5)], "B": [message(3, 1, "4", 2), message(4, 7, "2", 3)]}
    for key in order:
        feed = spark.createDataFrame(feeds[key], FEED_SCHEMA)
        merged = merge_feed(spark, str(tmp_path), feed, f"{tmp_path}/table", key)
    assert {r.phrase_id: (r.sentiment, r.origin) for r in merged.collect()} == {1: ("4", "feed"), 2: ("3", "base"), 7: ("1", "feed")}
