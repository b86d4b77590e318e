"""Jobs checked by their results on small built tables, against independent computations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from phraselab.plans import model_jobs, report_jobs, sketch_jobs, stream_jobs, text_jobs
from phraselab.plans.merge import merge_feed
from phraselab.session import read_table
from phraselab.streaming.feed import FEED_SCHEMA, read_score_feed

NOON = datetime(2026, 3, 1, 12)


def message(feed_id, phrase_id, sentiment, minutes, arrived=None):
    event = NOON + timedelta(minutes=minutes)
    return feed_id, phrase_id, 1, f"phrase {phrase_id}", sentiment, event, event + timedelta(minutes=arrived or 1)


def write_phrases(spark, folder, rows):
    schema = "phrase_id long, sentence_id long, phrase string, sentiment string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/phrases.parquet")


def test_merging_again_changes_nothing(spark, tmp_path):
    write_phrases(spark, tmp_path, [(1, 1, "one", "2"), (2, 1, "two", "3")])
    feed = spark.createDataFrame([message(1, 2, "0", 1), message(2, None, "4", 2), message(3, 9, "1", 3)], FEED_SCHEMA)
    table = str(tmp_path / "table")
    before = sorted(map(str, merge_feed(spark, str(tmp_path), feed, table, "a").collect()))
    assert len(before) == 4
    for key in ("b", "c"):
        assert sorted(map(str, merge_feed(spark, str(tmp_path), feed, table, key).collect())) == before


def test_feed_job_goes_on_where_it_stopped(spark, tmp_path):
    feed = str(tmp_path / "phrase_feed.parquet")
    parts = [
        # The later delivery of message 1 comes first in the file.
        [message(1, 1, "2", 0, 170), message(1, 1, "2", 0), message(2, 2, None, 5), message(3, 3, "2", 9, 500)],
        [message(1, 1, "2", 0, 180), message(4, 4, "2", 7), message(5, 5, "0", 70)],
    ]
    for part, expected in zip(parts, ({("2", 12): 1}, {("2", 12): 2, ("0", 13): 1})):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):
            found = stream_jobs.stream_label_counts(spark, str(tmp_path)).collect()
            assert {(r.sentiment, r.window_start.hour): r.n for r in found} == expected


def test_classes_without_stems_and_rows_without_class(spark, tmp_path):
    write_phrases(spark, tmp_path, [(1, 1, "good films", "2"), (2, 1, "123", "3"), (3, 1, None, "3")])
    stems = {r.sentiment: round(r.approx_stems) for r in sketch_jobs.approx_distinct_stems(spark, str(tmp_path)).collect()}
    assert stems == {"2": 2, "3": 0, None: 2}
    shares = {r.sentiment: (r.n, r.share) for r in text_jobs.label_distribution(spark, str(tmp_path)).collect()}
    assert shares[None] == (0, None) and shares["3"] == (2, pytest.approx(2 / 3))


def test_figures_of_the_trained_run(spark, sf0001):
    pairs = Counter(
        (r.label, r.prediction)
        for r in model_jobs.train_or_reuse(spark, sf0001).where(F.col("label").isNotNull()).collect()
    )
    found = {(r.metric, r.label, r.prediction): r.value for r in model_jobs.evaluate_trained_run(spark, sf0001).collect()}
    total = sum(pairs.values())
    assert {k[1:]: v for k, v in found.items() if k[0] == "confusion"} == pairs
    support, predicted = Counter(), Counter()
    for (label, prediction), n in pairs.items():
        support[label] += n
        predicted[prediction] += n
    weighted = 0
    for c in support | predicted:
        precision = pairs[c, c] / predicted[c] if predicted[c] else 0
        recall = pairs[c, c] / support[c] if support[c] else 0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0
        weighted += f1 * support[c] / total
        assert found["class_precision", c, None] == pytest.approx(precision)
        assert found["class_recall", c, None] == pytest.approx(recall)
        assert found["class_f1", c, None] == pytest.approx(f1)
    right = sum(n for (a, b), n in pairs.items() if a == b) / total
    for metric in ("accuracy", "weighted_recall", "weighted_tpr"):
        assert found[metric, None, None] == pytest.approx(right)
    assert found["weighted_f1", None, None] == pytest.approx(weighted)


def test_class_prior_drift(spark, sf0001):
    runs = {r.run_id: r.label_order for r in read_table(spark, sf0001, "model_runs").collect()}
    rows = {r.run_id: r.class_rows for r in read_table(spark, sf0001, "run_training").collect()}
    days = defaultdict(Counter)
    for r in read_table(spark, sf0001, "prediction_log").select("run_id", "scored_at", "predicted_sentiment").collect():
        days[r.run_id, r.scored_at.date()][r.predicted_sentiment] += 1
    expected = {}
    for (run, day), seen in days.items():
        total = sum(seen.values())
        trained = {c: n / sum(rows[run]) for c, n in zip(runs[run], rows[run])} if run in rows and run in runs else None
        drifted = None if trained is None else any(
            abs(seen[c] / total - trained.get(c, 0)) > 0.1 for c in {*seen, *trained}
        )
        for c in {*seen, *(trained or {})}:
            share = None if trained is None else pytest.approx(trained.get(c, 0))
            expected[run, day, c] = (seen[c], pytest.approx(seen[c] / total), share, drifted)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in report_jobs.class_prior_drift(spark, sf0001).collect()}
    assert found == expected


def test_changed_file_of_equal_length_is_a_new_version(spark, tmp_path):
    import os

    from phraselab.plans.classifier import input_fingerprint

    for name in ("a", "b"):
        (tmp_path / name).write_text("same length")
    before = input_fingerprint(spark, [str(tmp_path)])
    assert before == input_fingerprint(spark, [str(tmp_path)])
    (tmp_path / "a").write_text("SAME LENGTH")
    os.utime(tmp_path / "a", (1, 1))
    assert before != input_fingerprint(spark, [str(tmp_path)])


def test_class_report_equals_the_saved_predictions(spark, sf0001):
    pairs = [(r.label, r.prediction) for r in model_jobs.train_or_reuse(spark, sf0001).collect() if r.label is not None]
    for r in model_jobs.classify_text(spark, sf0001).collect():
        right = sum(a == b == r.label for a, b in pairs)
        support, predicted = (sum(pair[i] == r.label for pair in pairs) for i in (0, 1))
        assert r.support == support
        assert r.precision == pytest.approx(right / predicted if predicted else 0.0)
        assert r.recall == pytest.approx(right / support if support else 0.0)
        assert r.f1 == pytest.approx(2 * right / (support + predicted) if right else 0.0)


def test_fitted_priors_and_counts(spark, sf0001):
    training = model_jobs.train_test_split(spark, sf0001).where("NOT is_test").select("phrase_id", "fold")
    classes = read_table(spark, sf0001, "phrases").select("phrase_id", F.trim(F.translate("sentiment", "\t", " ")).alias("c"))
    ids = {r.phrase_id for r in training.collect()}
    counts = Counter(r.c for r in classes.collect() if r.c and r.phrase_id in ids)
    order = sorted(counts, key=lambda c: (-counts[c], c))
    found = {r.label: r for r in model_jobs.fit_classifier(spark, sf0001).collect()}
    assert [found[float(i)].sentiment for i in range(len(order))] == order
    for i, c in enumerate(order):
        prior = math.log((counts[c] + 1) / (counts.total() + len(order)))
        assert found[float(i)].n == counts[c] and found[float(i)].log_prior == pytest.approx(prior)


def test_reloaded_model_and_predictions_are_the_same(spark, sf0001):
    rows = model_jobs.model_round_trip(spark, sf0001).collect()
    assert len(rows) == read_table(spark, sf0001, "unscored_phrases").count() and all(r.same for r in rows)
    log = read_table(spark, sf0001, "prediction_log")
    again = report_jobs.predictions_round_trip(spark, sf0001)
    assert sorted(map(str, again.select(*log.columns).collect())) == sorted(map(str, log.collect()))


def test_a_feed_without_messages_gives_empty_tables(spark, tmp_path):
    (tmp_path / "phrase_feed.parquet").mkdir()
    assert stream_jobs.stream_clean_feed(spark, str(tmp_path)).count() == 0
    assert read_score_feed(spark, str(tmp_path)).columns[0] == "feed_id"
