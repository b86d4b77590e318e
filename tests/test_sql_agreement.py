"""Each query agrees with its plain-SQL statement, run by DuckDB on the same tables."""

import pytest

from phraselab.plans import model_jobs, report_jobs, stream_jobs, text_jobs
from tests.oracle import rows_of_df, rows_of_sql

CASES = [
    (text_jobs.strip_tags, text_jobs.STRIP_TAGS_SQL),
    (text_jobs.fold_ascii, text_jobs.FOLD_ASCII_SQL),
    (text_jobs.remove_stop_words, text_jobs.REMOVE_STOP_WORDS_SQL),
    (text_jobs.label_distribution, text_jobs.LABEL_DISTRIBUTION_SQL),
    (model_jobs.ingest_stop_list, text_jobs.INGEST_STOP_LIST_SQL),
    (model_jobs.train_test_split, model_jobs.TRAIN_TEST_SPLIT_SQL),
    (model_jobs.sentence_keyed_split, model_jobs.SENTENCE_KEYED_SPLIT_SQL),
    (model_jobs.index_labels, model_jobs.INDEX_LABELS_SQL),
    (model_jobs.ingest_phrases, model_jobs.INGEST_PHRASES_SQL),
    (report_jobs.prediction_pairs, report_jobs.PREDICTION_PAIRS_SQL),
    (report_jobs.confusion_matrix, report_jobs.CONFUSION_MATRIX_SQL),
    (report_jobs.confusion_matrix_wide, report_jobs.CONFUSION_MATRIX_WIDE_SQL),
    (report_jobs.per_class_metrics, report_jobs.PER_CLASS_METRICS_SQL),
    (report_jobs.accuracy, report_jobs.ACCURACY_SQL),
    (report_jobs.weighted_metrics, report_jobs.WEIGHTED_METRICS_SQL),
    (report_jobs.weighted_rates, report_jobs.WEIGHTED_RATES_SQL),
    (report_jobs.evaluate_saved_predictions, report_jobs.EVALUATE_SAVED_PREDICTIONS_SQL),
    (report_jobs.evaluate_metric, report_jobs.EVALUATE_METRIC_SQL),
    (report_jobs.predicted_sentiment, report_jobs.PREDICTED_SENTIMENT_SQL),
    (report_jobs.prediction_mix_daily, report_jobs.PREDICTION_MIX_DAILY_SQL),
    (report_jobs.confusion_by_sentiment, report_jobs.CONFUSION_BY_SENTIMENT_SQL),
    (report_jobs.daily_accuracy, report_jobs.DAILY_ACCURACY_SQL),
    (report_jobs.confident_errors_top_k, report_jobs.CONFIDENT_ERRORS_TOP_K_SQL),
    (report_jobs.calibration_bins, report_jobs.CALIBRATION_BINS_SQL),
    (report_jobs.run_agreement, report_jobs.RUN_AGREEMENT_SQL),
    (stream_jobs.stream_label_counts, stream_jobs.STREAM_LABEL_COUNTS_SQL),
    (stream_jobs.stream_feedback_accuracy, stream_jobs.STREAM_FEEDBACK_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, job, sql):
    got = rows_of_df(job(spark, sf001))
    want = rows_of_sql(sf001, sql)
    assert len(got) == len(want)
    assert got == want


# The odd copy's feed is out of arrival order and repeats message ids with
# other content; a stream resolves redeliveries in arrival order, so the
# feed's label counts are checked on that copy in arrival order instead
# (tests/test_streaming.py).
ODD_CASES = [c for c in CASES if c[0] is not stream_jobs.stream_label_counts]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, job, sql):
    """The same on the small copy with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = rows_of_df(job(spark, odd))
    want = rows_of_sql(odd, sql)
    assert got == want
