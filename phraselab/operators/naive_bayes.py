"""Multinomial Naive Bayes sufficient statistics and parameters as tables.

The classifier pipeline uses Spark ML's ``NaiveBayes``; these functions give
the same parameters as a distributed table, so they can be inspected, joined
and updated incrementally (per-class bucket counts are additive).  With N
rows, K classes, n[c] rows of class c, V buckets and smoothing λ:

    log_prior[c]        = ln((n[c] + λ) / (N + Kλ))
    log_likelihood[c,j] = ln((tf[c,j] + λ) / (Σj tf[c,j] + Vλ))

V is the hash width, not the number of distinct tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phraselab.operators.features import hashed_term_counts, hashing


def class_bucket_counts(rows: DataFrame, width: int, class_col: str = "label", words_col: str = "words") -> DataFrame:
    """Summed bucket counts ``(class, bucket, tf)`` over token arrays.

    Map-side partial aggregation keeps the shuffle to one row per class and
    bucket per task, however skewed the classes are.
    """
    hashed = hashed_term_counts(rows.select(class_col, words_col), width, words_col)
    return hashed.groupBy(class_col, "bucket").agg(F.sum("count").alias("tf"))


def naive_bayes_table(
    counts: DataFrame,
    class_rows: DataFrame,
    width: int,
    smoothing: float = 1.0,
    class_col: str = "label",
) -> DataFrame:
    """Dense NB parameters: one row per class and bucket 0..width-1.

    ``counts`` holds ``(class, bucket, tf)`` with positive ``tf``;
    ``class_rows`` holds ``(class, n)``.  The K-row class table is expanded to
    every bucket with ``sequence``/``explode`` (no cross join); the size of
    the result is the size of the model, K × width.
    """
    lam = F.lit(float(smoothing))
    everyone = Window.partitionBy()
    totals = counts.groupBy(class_col).agg(F.sum("tf").alias("_total"))
    classes = (
        class_rows.join(totals, class_col, "left")
        .select(
            class_col,
            F.log((F.col("n") + lam) / (F.sum("n").over(everyone) + F.count("*").over(everyone) * lam)).alias(
                "log_prior"
            ),
            (F.coalesce(F.col("_total"), F.lit(0.0)) + F.lit(float(width)) * lam).alias("_denominator"),
        )
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    )
    return (
        classes.join(counts, [class_col, "bucket"], "left")
        .select(
            class_col,
            F.col("bucket").cast("int").alias("bucket"),
            "log_prior",
            F.log((F.coalesce(F.col("tf"), F.lit(0.0)) + lam) / F.col("_denominator")).alias("log_likelihood"),
        )
    )


def class_sums(rows: DataFrame, width: int, class_col: str = "label", words_col: str = "words") -> DataFrame:
    """Per class: row count ``n`` and the dense sum ``sums`` of hashed token counts.

    Each task adds its rows' sparse vectors into one dense vector per class
    (``Summarizer``), so the shuffle carries K vectors per task whatever the
    number of rows or distinct tokens.
    """
    from pyspark.ml.stat import Summarizer

    hashed = hashing(width, words_col, "_features").transform(rows.select(class_col, words_col))
    return hashed.groupBy(class_col).agg(F.count("*").alias("n"), Summarizer.sum(F.col("_features")).alias("sums"))


def naive_bayes_table_from_sums(sums: DataFrame, width: int, smoothing: float = 1.0, class_col: str = "label") -> DataFrame:
    """Dense NB parameters from :func:`class_sums`: one row per class and bucket.

    Every bucket of every class comes from the class's dense sum vector
    (``posexplode``), so no join is needed; the result has K × width rows.
    """
    from pyspark.ml.functions import vector_to_array

    lam = F.lit(float(smoothing))
    everyone = Window.partitionBy()
    arr = vector_to_array(F.col("sums"))
    classes = sums.select(
        class_col,
        F.log((F.col("n") + lam) / (F.sum("n").over(everyone) + F.count("*").over(everyone) * lam)).alias("log_prior"),
        arr.alias("_tf"),
    )
    # The per-class denominator is computed once per class, in its own
    # projection below the explode (in the same projection Spark would
    # evaluate it again for every exploded bucket).
    total = F.aggregate("_tf", F.lit(0.0), lambda acc, x: acc + x)
    per_class = classes.select(class_col, "log_prior", "_tf", (total + F.lit(float(width)) * lam).alias("_denominator"))
    return per_class.select(
        class_col,
        "log_prior",
        "_denominator",
        F.posexplode("_tf").alias("bucket", "tf"),
    ).select(
        class_col,
        F.col("bucket").cast("int").alias("bucket"),
        "log_prior",
        F.log((F.col("tf") + lam) / F.col("_denominator")).alias("log_likelihood"),
    )
