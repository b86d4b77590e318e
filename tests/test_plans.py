"""Physical plan properties: cleaning stays in the JVM, scans are pruned,
aggregates combine map-side."""


from phraselab.plans import report_jobs, text_jobs
from phraselab.plans.classifier import clean


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_chain_runs_in_the_jvm_without_shuffle(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/phrases.parquet").select("phrase_id", "phrase")
    plan = _plan(clean(df))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert "Exchange" not in plan
    assert "ExistingRDD" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(report_jobs.accuracy(spark, sf0001))
    assert "ReadSchema: struct<run_id:bigint,label:double,prediction:double>" in plan
    assert "isnotnull(label" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(text_jobs.class_term_counts(spark, sf0001))
    assert "partial_sum" in plan


def test_exploded_stems_are_computed_once(spark, sf0001):
    plan = _plan(text_jobs.class_term_counts(spark, sf0001))
    # The stemming projection appears once; no filter repeats it below the shuffle.
    assert plan.count("regexp_extract_all") == 1
    df = text_jobs.stem_dictionary(spark, sf0001)
    assert _plan(df).count("regexp_extract_all") == 1


def test_small_dimension_join_is_broadcast(spark, sf0001):
    plan = _plan(report_jobs.predicted_sentiment(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_naive_bayes_denominator_is_computed_once_per_class(spark, sf0001):
    from phraselab.plans import model_jobs

    plan = _plan(model_jobs.naive_bayes_fit(spark, sf0001))
    generate = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert generate and "_denominator" in generate[0]


def test_stemming_passes_over_whole_texts(spark, sf0001):
    df = text_jobs.stem_corpus(spark, sf0001)
    # One lambda over the text, instead of one a step over every word.
    assert df._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(") == 1


def _first_above_scans(plan: str) -> list[str]:
    """For every scan, the nearest shuffle or aggregate above it."""
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
    return [next(up for up in reversed(lines[:i]) if "Exchange" in up or "Aggregate(" in up) for i in scans]


def test_training_rows_are_added_up_before_any_shuffle(spark, sf0001):
    from phraselab.plans import model_jobs

    found = _first_above_scans(_plan(model_jobs.naive_bayes_fit(spark, sf0001)))
    assert found and all("Aggregate(" in line for line in found), found
