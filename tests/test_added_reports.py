"""Reports beyond the evaluation basics, against plain Python recomputations."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from phraselab.plans import report_jobs, stream_jobs
from phraselab.plans.classifier import clean
from phraselab.operators.features import stems_of


def test_feed_lateness_profile(spark, sf0001):
    rows = pq.read_table(os.path.join(sf0001, "phrase_feed.parquet")).to_pylist()
    first = {}
    for r in rows:
        if r["feed_id"] not in first or r["arrival_time"] < first[r["feed_id"]]["arrival_time"]:
            first[r["feed_id"]] = r
    want = Counter()
    for r in first.values():
        e, a = r["event_time"], r["arrival_time"]
        hour = a.replace(minute=0, second=0, microsecond=0)
        if e is None:
            kind = "no_time"
        elif a < e:
            kind = "skewed"
        else:
            end = e.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
            kind = "on_time" if a < end else ("late" if a <= end + timedelta(hours=2) else "too_late")
        want[(hour.replace(tzinfo=None), kind)] += 1
    got = {(r.arrival_hour, r.kind): r.n for r in stream_jobs.feed_lateness_profile(spark, sf0001).collect()}
    assert got == dict(want)


def test_misclassified_stems(spark, sf0001):
    from pyspark.sql import functions as F

    log = [r for r in pq.read_table(os.path.join(sf0001, "prediction_log.parquet")).to_pylist() if r["label"] is not None]
    phrases = spark.read.parquet(f"{sf0001}/phrases.parquet").groupBy("phrase_id").agg(F.min("phrase").alias("phrase"))
    stems = {
        r.phrase_id: set(r.s)
        for r in clean(phrases).select("phrase_id", stems_of(F.col("coluna_stemmer")).alias("s")).collect()
    }
    counts = defaultdict(lambda: [0, 0])
    totals = defaultdict(lambda: [0, 0])
    for r in log:
        if r["phrase_id"] not in stems:
            continue
        right = r["label"] == r["prediction"]
        totals[r["run_id"]][right] += 1
        for s in stems[r["phrase_id"]]:
            counts[(r["run_id"], s)][right] += 1
    got = report_jobs.misclassified_stems(spark, sf0001).collect()
    assert got
    for r in got:
        wrong, right = counts[(r.run_id, r.stem)]
        assert (r.wrong_rows, r.right_rows) == (wrong, right)
        n_right, n_wrong = totals[r.run_id][True], totals[r.run_id][False]
        assert r.lift == pytest.approx(((wrong + 1) / (n_wrong + 2)) / ((right + 1) / (n_right + 2)))
    by_run = defaultdict(list)
    for r in got:
        by_run[r.run_id].append(r)
    for run, rs in by_run.items():
        lifts = [x.lift for x in sorted(rs, key=lambda x: x.rank)]
        assert lifts == sorted(lifts, reverse=True)
        eligible = [k for k in counts if k[0] == run]
        assert len(rs) == min(20, len(eligible))
