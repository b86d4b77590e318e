"""Feed streams: restarts neither lose nor repeat messages, and results equal batch ones."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phraselab.functions.text import trim_class
from phraselab.plans.classifier import clean
from phraselab.streaming import feed as fd


@pytest.fixture()
def feed_parts(sf0001):
    """The feed table cut, in file order, into five arriving files."""
    table = pq.read_table(os.path.join(sf0001, "phrase_feed.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged, live = os.path.join(folder, "staged"), os.path.join(folder, "live")
    os.makedirs(staged)
    os.makedirs(live)
    step = -(-table.num_rows // 5)
    names = []
    for i in range(5):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(staged, name))
        names.append(name)
    return folder, staged, live, names


def _arrive(staged, live, names):
    for name in names:
        os.replace(os.path.join(staged, name), os.path.join(live, name))


def _first(feed):
    """Earliest delivery of every message (batch form of the stream rule)."""
    return feed.groupBy("feed_id").agg(F.min_by(F.struct(*feed.columns), "arrival_time").alias("m")).select("m.*")


def _expected_clean(spark, sf0001):
    feed = spark.read.schema(fd.FEED_SCHEMA).parquet(os.path.join(sf0001, "phrase_feed.parquet"))
    first = _first(feed).withColumn("sentiment", trim_class("sentiment"))
    return sorted(
        clean(first).select("feed_id", "phrase_id", "sentiment", "event_time", "coluna_stemmer").collect()
    )


def test_clean_feed_survives_restart(spark, sf0001, feed_parts):
    folder, staged, live, names = feed_parts
    out = os.path.join(folder, "out")
    _arrive(staged, live, names[:2])
    fd.run_clean_feed(spark, live, out, max_files_per_trigger=1)
    _arrive(staged, live, names[2:])
    fd.run_clean_feed(spark, live, out, max_files_per_trigger=1)
    fd.run_clean_feed(spark, live, out, max_files_per_trigger=1)
    got = sorted(fd.read_clean_feed(spark, out).collect())
    assert got == _expected_clean(spark, sf0001)
    assert len({r.feed_id for r in got}) == len(got)


def test_class_term_counts_survive_restart(spark, sf0001, feed_parts):
    folder, staged, live, names = feed_parts
    once = os.path.join(folder, "once")
    _arrive(staged, live, names)
    fd.run_class_term_counts(spark, live, once)
    split = os.path.join(folder, "split")
    fd.run_class_term_counts(spark, live, split, max_files_per_trigger=2)
    a = sorted(fd.read_class_term_counts(spark, once).collect())
    b = sorted(fd.read_class_term_counts(spark, split).collect())
    assert a == b and len(a) > 0


def test_label_counts_late_rows_go_to_side_output(spark, sf0001, feed_parts):
    folder, staged, live, names = feed_parts
    _arrive(staged, live, names)
    out = os.path.join(folder, "labels")
    fd.run_label_counts(spark, live, out, max_files_per_trigger=1)
    counted = spark.read.parquet(out + "/counted").select("feed_id")
    late = fd.read_late_labels(spark, out)
    assert late.join(counted, "feed_id").count() == 0
    feed = spark.read.parquet(live).withColumn("sentiment", trim_class("sentiment"))
    labelled = feed.where(F.col("sentiment").isNotNull()).select("feed_id").distinct().count()
    assert counted.count() + late.count() == labelled


def test_incremental_model_equals_batch_fit(spark, sf0001, feed_parts):
    from phraselab.operators.features import tokenize
    from phraselab.operators.naive_bayes import class_bucket_counts, naive_bayes_table
    from phraselab.plans.classifier import ClassifierConfig, labelled_split

    folder, staged, live, names = feed_parts
    _arrive(staged, live, names)
    out = os.path.join(folder, "model")
    training = labelled_split(spark, sf0001, ClassifierConfig()).where(~F.col("is_test"))
    fd.base_counts(tokenize(clean(training), "coluna_stemmer", "words"), 11000, out)
    fd.run_incremental_model(spark, live, out, max_files_per_trigger=2)
    got = {(r.label, r.bucket): (r.log_prior, r.log_likelihood) for r in fd.read_incremental_model(spark, out).collect()}

    feed = _first(spark.read.parquet(live)).withColumn("sentiment", trim_class("sentiment"))
    both = training.select("phrase", "sentiment").unionByName(
        feed.where(F.col("sentiment").isNotNull()).select("phrase", "sentiment")
    )
    rows = tokenize(clean(both), "coluna_stemmer", "words")
    from phraselab.operators.features import index_labels

    index = index_labels(rows)
    indexed = rows.join(index.select("sentiment", "label"), "sentiment")
    want_df = naive_bayes_table(
        class_bucket_counts(indexed, 11000), indexed.groupBy("label").agg(F.count("*").alias("n")), 11000
    )
    want = {(r.label, r.bucket): (r.log_prior, r.log_likelihood) for r in want_df.collect()}
    assert got.keys() == want.keys()
    for k, (p, ll) in want.items():
        assert got[k][0] == pytest.approx(p, abs=1e-12) and got[k][1] == pytest.approx(ll, abs=1e-12)


def test_clean_feed_keeps_running_with_an_interval(spark, sf0001, feed_parts):
    folder, staged, live, names = feed_parts
    out = os.path.join(folder, "continuous")
    _arrive(staged, live, names[:1])
    spark.conf.set(fd.STREAM_INTERVAL_CONF, "1 second")
    try:
        query = fd.run_clean_feed(spark, live, out, max_files_per_trigger=1)
        assert query.isActive
        query.processAllAvailable()
        _arrive(staged, live, names[1:])
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.unset(fd.STREAM_INTERVAL_CONF)
    assert sorted(fd.read_clean_feed(spark, out).collect()) == _expected_clean(spark, sf0001)


def _odd_feed():
    """The odd copy's feed (disordered, with redeliveries that change content),
    rewritten as one file in arrival order, as a live feed would arrive."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "phrase_feed.parquet")
    table = pq.read_table(odd)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table, os.path.join(folder, "phrase_feed.parquet"))
    return folder


def test_clean_feed_takes_earliest_delivery_of_odd_rows(spark):
    folder = _odd_feed()
    out = os.path.join(folder, "out")
    fd.run_clean_feed(spark, os.path.join(folder, "phrase_feed.parquet"), out)
    assert sorted(fd.read_clean_feed(spark, out).collect()) == _expected_clean(spark, folder)


def test_clean_feed_keeps_one_delivery_per_message_of_disordered_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    fd.run_clean_feed(spark, os.path.join(odd, "phrase_feed.parquet"), out)
    got = fd.read_clean_feed(spark, out)
    assert got.count() == got.select("feed_id").distinct().count()
    feed = spark.read.parquet(os.path.join(odd, "phrase_feed.parquet")).withColumn("sentiment", trim_class("sentiment"))
    keys = ["feed_id", "phrase_id", "event_time", "sentiment"]
    a, b = got.select(*keys).alias("a"), feed.select(*keys).alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert a.join(b, cond, "left_anti").count() == 0


def test_label_counts_of_odd_rows_match_sql(spark):
    from phraselab.plans import stream_jobs
    from tests.oracle import rows_of_df, rows_of_sql

    folder = _odd_feed()
    got = rows_of_df(stream_jobs.stream_label_counts(spark, folder))
    assert got == rows_of_sql(folder, stream_jobs.STREAM_LABEL_COUNTS_SQL)


def test_class_term_counts_equal_batch_counts(spark, sf0001):
    from phraselab.operators.features import hashed_term_counts, tokenize

    source = os.path.join(sf0001, "phrase_feed.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    fd.run_class_term_counts(spark, source, out)
    got = sorted(fd.read_class_term_counts(spark, out).collect())
    feed = spark.read.schema(fd.FEED_SCHEMA).parquet(source)
    first = _first(feed).withColumn("sentiment", trim_class("sentiment")).where("sentiment is not null")
    tokens = tokenize(clean(first.select("feed_id", "phrase", "sentiment")), "coluna_stemmer", "words")
    counts = hashed_term_counts(tokens.select("feed_id", "sentiment", "words"), 11000)
    rows = first.groupBy("sentiment").agg(F.count("*").alias("n_rows"))
    want = (
        counts.groupBy("sentiment", "bucket")
        .agg(F.sum("count").alias("tf"))
        .join(rows, "sentiment")
        .select("sentiment", "bucket", "tf", "n_rows")
    )
    assert got == sorted(want.collect())


def test_scored_feed_equals_batch_scoring(spark, sf0001):
    from phraselab.plans import classifier as clf

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cfg = clf.ClassifierConfig(widths=[11000, 13200])
    model, _, info = clf.train_or_reuse(spark, sf0001, cfg, folder + "/run")
    source = os.path.join(sf0001, "phrase_feed.parquet")
    fd.run_score_feed(spark, source, folder + "/run/model", folder + "/scored")
    got = {r.feed_id: (r.prediction, r.predicted_sentiment) for r in fd.read_score_feed(spark, folder + "/scored").collect()}
    feed = _first(spark.read.schema(fd.FEED_SCHEMA).parquet(source)).withColumn("sentiment", trim_class("sentiment"))
    unlabelled = feed.where("sentiment is null").drop("sentiment")
    want = {r.feed_id: (r.prediction, r.predicted_sentiment) for r in clf.score(model, unlabelled).collect()}
    assert got == want and got
