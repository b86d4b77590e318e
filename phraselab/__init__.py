"""phraselab: clean, tokenize and classify short labelled phrases with Spark.

Subpackages: ``functions`` (column expressions for text), ``operators``
(saveable stages, splits, features, Naive Bayes tables, metrics, top-k),
``sources`` (tables, stop lists, models and predictions), ``plans`` (whole
jobs of the form ``(spark, data_dir) -> DataFrame``) and ``streaming`` (feed
jobs on Structured Streaming).  ``python -m phraselab JOB --data DIR --out
DIR`` runs one job from the command line.
"""
