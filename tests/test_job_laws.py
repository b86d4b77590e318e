"""Laws that tie jobs together, and sketch results against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from phraselab.plans import model_jobs, sketch_jobs, stream_jobs, text_jobs


def test_hashed_counts_sum_to_token_counts(spark, sf0001):
    counts = text_jobs.hashed_term_counts(spark, sf0001).groupBy("phrase_id").agg(F.sum("count").alias("s"))
    tokens = text_jobs.tokenize(spark, sf0001).groupBy("phrase_id").agg(F.sum(F.size("words")).alias("t"))
    bad = counts.join(tokens, "phrase_id", "full").where(~F.col("s").eqNullSafe(F.col("t").cast("double")))
    assert bad.count() == 0


def test_stem_dictionary_rebuilds_stemmed_text(spark, sf0001):
    from phraselab.functions import stemming

    table = {r.word: r.stem for r in text_jobs.stem_dictionary(spark, sf0001).collect()}
    phrases = spark.read.parquet(f"{sf0001}/phrases.parquet").select(
        "phrase", stemming.normalise_words(stemming.extract_words("phrase")).alias("w"), stemming.stem_text("phrase").alias("s")
    )
    for r in phrases.collect():
        if r.phrase is not None:
            assert "".join(table[w] + " " for w in r.w) == r.s


def test_naive_bayes_table_equals_fitted_model(spark, sf0001):
    table = {(r.label, r.bucket): r for r in model_jobs.naive_bayes_fit(spark, sf0001).collect()}
    model, _ = model_jobs._fitted_width(spark, sf0001, 11000)
    nb = model.stages[-2]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    assert len(table) == theta.size
    for (label, bucket), r in table.items():
        assert r.log_prior == pytest.approx(pi[int(label)], abs=1e-9)
        assert r.log_likelihood == pytest.approx(theta[int(label), bucket], abs=1e-9)


def test_merge_is_idempotent(spark, sf0001):
    once = sorted(stream_jobs.merge_feed_into_phrases(spark, sf0001).collect())
    twice = sorted(stream_jobs.merge_feed_into_phrases(spark, sf0001).collect())
    assert once == twice
    assert len({r.phrase_id for r in once}) == len(once)


def _exact_stems(spark, data_dir):
    rows = text_jobs.stems_by_class(spark, data_dir, labelled_only=False)
    return rows.select("sentiment", F.explode("stems").alias("stem"))


def test_distinct_stem_estimates_within_bound(spark, sf001):
    exact = _exact_stems(spark, sf001)
    per_class = {r.sentiment: r.n for r in exact.groupBy("sentiment").agg(F.countDistinct("stem").alias("n")).collect()}
    per_class[None] = exact.select("stem").distinct().count()
    got = {r.sentiment: r.approx_stems for r in sketch_jobs.approx_distinct_stems(spark, sf001).collect()}
    assert set(got) == set(per_class)
    for k, n in per_class.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_stems_within_bound(spark, sf001):
    exact = _exact_stems(spark, sf001).groupBy("stem").count()
    total = exact.agg(F.sum("count")).first()[0]
    counts = {r.stem: r["count"] for r in exact.collect()}
    got = {r.stem: r.approx_count for r in sketch_jobs.approx_heavy_stems(spark, sf001).collect()}
    for stem, n in counts.items():
        if n >= 0.01 * total:
            assert stem in got
        if n < 0.009 * total:
            assert stem not in got
    for stem, c in got.items():
        assert abs(c - counts[stem]) <= 0.001 * total


def test_token_quantiles_within_rank_bound(spark, sf001):
    from phraselab.sources import io

    df = io.with_class(text_jobs._clean_tokens(spark, sf001, ["phrase", "sentiment"])).where("sentiment is not null")
    sizes = {}
    for r in df.select("sentiment", F.size("words").alias("t")).collect():
        sizes.setdefault(r.sentiment, []).append(r.t)
    for r in sketch_jobs.approx_token_quantiles(spark, sf001).collect():
        values = sorted(sizes[r.sentiment])
        n = len(values)
        lo = sum(v < r.tokens for v in values)
        hi = sum(v <= r.tokens for v in values)
        assert lo <= math.ceil(r.q * n + 0.01 * n) and hi >= math.floor(r.q * n - 0.01 * n)


def test_merge_rules_on_built_rows(spark):
    from datetime import datetime

    from phraselab.plans.merge import merge
    from phraselab.streaming.feed import FEED_SCHEMA

    base = spark.createDataFrame(
        [(1, 10, "old one", "2", "base"), (2, 20, "old two", "3", "base")],
        "phrase_id long, sentence_id long, phrase string, sentiment string, origin string",
    )
    t = datetime(2026, 3, 1, 12, 0, 0)
    later = datetime(2026, 3, 1, 13, 0, 0)
    feed = spark.createDataFrame(
        [
            (100, 1, 10, "fixed one", " 4 ", t, t),        # correction of phrase 1
            (101, 1, 10, "fixed again", "0", later, later),  # a later correction wins
            (102, 2, 20, "ignored", None, later, later),     # unlabelled: no change
            (103, 2, 20, "ignored too", "1", None, later),   # no event time: no change
            (104, 3, 30, "new phrase", "\t2", t, t),         # new phrase
            (105, 3, 30, "new phrase", "\t2", t, later),     # redelivery of 104
        ],
        FEED_SCHEMA,
    )
    got = {r.phrase_id: r for r in merge(base, feed).collect()}
    assert (got[1].phrase, got[1].sentiment, got[1].origin) == ("fixed again", "0", "feed")
    assert (got[2].phrase, got[2].sentiment, got[2].origin) == ("old two", "3", "base")
    assert (got[3].phrase, got[3].sentiment, got[3].origin, got[3].sentence_id) == ("new phrase", "2", "feed", 30)
    again = {r.phrase_id: r for r in merge(merge(base, feed), feed).collect()}
    assert again == got


def test_width_curve_agrees_with_tuned_run(spark, sf0001):
    from phraselab.operators import metrics as mt

    curve = {r.num_features: r for r in model_jobs.width_accuracy_curve(spark, sf0001).collect()}
    _, predictions, info = model_jobs._tuned(spark, sf0001)
    best = curve[info["num_features"]]
    assert best.mean_f1 == pytest.approx(info["mean_f1"], abs=1e-12)
    tuned = mt.weighted(mt.per_class(mt.confusion(predictions, []), []), []).first()
    assert best.test_f1 == pytest.approx(tuned.weighted_f1, abs=1e-12)


def test_predictions_equal_scoring_by_hand(spark, sf0001):
    """Score held-out rows from the Naive Bayes table with NumPy and compare."""
    import numpy as np

    table = model_jobs.naive_bayes_fit(spark, sf0001).collect()
    k = int(max(r.label for r in table)) + 1
    prior = np.zeros(k)
    theta = np.zeros((k, 11000))
    for r in table:
        prior[int(r.label)] = r.log_prior
        theta[int(r.label), r.bucket] = r.log_likelihood
    split = model_jobs.train_test_split(spark, sf0001).where("is_test").select("phrase_id").distinct()
    counts = text_jobs.hashed_term_counts(spark, sf0001).join(split, "phrase_id")
    vectors = {}
    for r in counts.dropDuplicates(["phrase_id", "bucket"]).collect():
        vectors.setdefault(r.phrase_id, np.zeros(11000))[r.bucket] = r["count"]
    got = {}
    for r in model_jobs.predict(spark, sf0001).collect():
        got.setdefault(r.phrase_id, set()).add((r.prediction, tuple(np.round(r.probability, 9))))
    assert set(got) == set(vectors)
    for pid, x in vectors.items():
        raw = prior + theta @ x
        p = np.exp(raw - raw.max())
        p /= p.sum()
        want = (float(np.argmax(raw)), tuple(np.round(p, 9)))
        assert got[pid] == {want}


def test_merge_against_plain_recomputation(spark, sf001):
    from tests.oracle import duck

    pad = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    con = duck(sf001)
    feed = con.execute(
        f"""
        SELECT phrase_id, sentence_id, phrase, trim(sentiment, {pad}) AS s FROM (
          SELECT *, row_number() OVER (PARTITION BY phrase_id
                                       ORDER BY event_time DESC, arrival_time DESC, feed_id DESC) AS r
          FROM phrase_feed WHERE nullif(trim(sentiment, {pad}), '') IS NOT NULL AND event_time IS NOT NULL)
        WHERE r = 1"""
    ).fetchall()
    base = con.execute(
        f"""
        SELECT phrase_id, list(DISTINCT trim(sentiment, {pad})) FROM phrases
        WHERE phrase_id IS NOT NULL AND nullif(trim(sentiment, {pad}), '') IS NOT NULL GROUP BY phrase_id"""
    ).fetchall()
    got = {r.phrase_id: r for r in stream_jobs.merge_feed_into_phrases(spark, sf001).collect()}
    from_feed = {r[0]: r for r in feed}
    classes = dict(base)
    assert set(got) == set(from_feed) | set(classes)
    for pid, r in got.items():
        if pid in from_feed:
            assert (r.sentence_id, r.phrase, r.sentiment, r.origin) == (*from_feed[pid][1:], "feed")
        else:
            assert r.origin == "base" and r.sentiment in classes[pid]


def test_hash_collisions_by_hand(spark, sf0001):
    from collections import Counter

    from pyspark.ml.feature import HashingTF

    tokens = {w for r in text_jobs.tokenize(spark, sf0001).collect() for w in r.words}
    widths = [11000, 18300]
    got = {r.num_features: r for r in text_jobs.hash_collisions(spark, sf0001, widths).collect()}
    for w in widths:
        hashing = HashingTF(numFeatures=w)
        per_bucket = Counter(hashing.indexOf(t) for t in tokens)
        shared = [k for k in per_bucket.values() if k >= 2]
        r = got[w]
        assert (r.distinct_tokens, r.used_buckets) == (len(tokens), len(per_bucket))
        assert (r.shared_buckets, r.tokens_in_shared) == (len(shared), sum(shared))


def test_histogram_and_top_stems_by_hand(spark, sf0001):
    from collections import Counter

    from phraselab.sources import io

    tokens = io.with_class(text_jobs._clean_tokens(spark, sf0001, ["phrase", "sentiment"])).collect()
    want = Counter((r.sentiment, len(r.words)) for r in tokens)
    got = {(r.sentiment, r.tokens): r.rows for r in text_jobs.tokens_per_phrase_histogram(spark, sf0001).collect()}
    assert got == dict(want)

    counts = {}
    for r in text_jobs.class_term_counts(spark, sf0001).collect():
        counts.setdefault(r.sentiment, []).append((-r.n, r.stem, r.n))
    top = {}
    for r in text_jobs.top_stems_per_class(spark, sf0001).collect():
        top.setdefault(r.sentiment, {})[r.rank] = (r.stem, r.n)
    for c, items in counts.items():
        expected = sorted(items)[:20]
        assert [top[c][i + 1] for i in range(len(expected))] == [(s, n) for _, s, n in expected]
        assert len(top[c]) == len(expected)


def test_stem_dictionary_counts_every_word(spark, sf0001):
    from phraselab.functions import stemming
    from pyspark.sql import functions as F

    words = spark.read.parquet(f"{sf0001}/phrases.parquet").select(
        F.size(stemming.extract_words("phrase")).alias("n")
    )
    total = words.where("n > 0").agg(F.sum("n")).first()[0]
    dictionary = text_jobs.stem_dictionary(spark, sf0001)
    assert dictionary.agg(F.sum("occurrences")).first()[0] == total
    assert dictionary.count() == dictionary.select("word").distinct().count()


def test_best_model_matches_tuning_and_split(spark, sf0001):
    best = model_jobs.best_model(spark, sf0001).first()
    chosen = [r for r in model_jobs.cross_validate(spark, sf0001).collect() if r.is_best]
    assert len(chosen) == 1
    assert (best.num_features, best.mean_f1) == (chosen[0].num_features, chosen[0].mean_f1)
    split = model_jobs.train_test_split(spark, sf0001)
    assert best.n_train == split.where("not is_test").count()
    assert best.n_classes == model_jobs.index_labels(spark, sf0001).count()


def test_term_counts_take_each_stem_of_a_row_once(spark, tmp_path):
    rows = [(1, 1, "cats cat dog", "a"), (2, 1, "dog", " a"), (3, 2, None, "a"), (4, 2, "dog dog", "b"), (5, 2, "dog", None)]
    phrases = spark.createDataFrame(rows, "phrase_id long, sentence_id long, phrase string, sentiment string")
    phrases.write.parquet(str(tmp_path / "phrases.parquet"))
    counts = text_jobs.class_term_counts(spark, str(tmp_path))
    assert {tuple(r) for r in counts.collect()} == {("a", "cat", 2, 1), ("a", "dog", 2, 2), ("b", "dog", 2, 1)}
    # No lambda runs over the stems, so compiled code counts them.
    assert "lambda" not in counts._jdf.queryExecution().optimizedPlan().toString()
