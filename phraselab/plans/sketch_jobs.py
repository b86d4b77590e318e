"""Approximate term statistics with mergeable sketches.

Each sketch is built per task and merged up the aggregation tree, so memory
per task is bounded by the sketch size rather than by the number of
distinct values, and a hot class or stem costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.operators import features as ft
from phraselab.plans.text_jobs import _clean_tokens, class_term_counts, stems_by_class
from phraselab.sources import io

# HyperLogLog with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
# Frequent-items sketch map size: error at most about 3.5 / 65536 of the total.
HEAVY_MAX_ITEMS = 65536
# KLL sketch size: normalised rank error about 0.2% at k = 2000.
KLL_K = 2000


def approx_distinct_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stems per class, and over all rows (``sentiment`` null).

    One pass builds a sketch per class (rows without a class have their own);
    the few sketches are then merged for the total.  A class without stems has 0.
    """
    rows = stems_by_class(spark, data_dir, labelled_only=False)
    stems = rows.select("sentiment", F.explode_outer("stems").alias("stem"))
    per_class = stems.groupBy("sentiment").agg(F.hll_sketch_agg(F.nullif("stem", F.lit("")), HLL_LG_K).alias("sketch"))
    of_class = F.struct(F.lit(False).alias("is_total"), F.col("sentiment"))
    of_all = F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("sentiment"))
    merged = (
        per_class.select(F.explode(F.array(of_class, of_all)).alias("of"), "sketch")
        .where("of.is_total OR of.sentiment IS NOT NULL")
        .groupBy("of")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return merged.select("of.sentiment", F.hll_sketch_estimate("sketch").cast("double").alias("approx_stems"))


def approx_heavy_stems(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Stems making up at least ``share`` of all stem occurrences, with estimated counts.

    A frequent-items sketch tracks candidates; a stem is reported when its
    estimate reaches 0.95 × share of the exact total, which the sketch's
    error bound separates from stems under 0.9 × share.
    """
    rows = stems_by_class(spark, data_dir, labelled_only=False)
    stems = ft.drop_empty(rows.select(ft.explode_computed("stems").alias("stem")), "stem")
    k = int(1 / share) * 2
    summary = stems.agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(stem, {k}, {HEAVY_MAX_ITEMS})").alias("top")
    )
    return (
        summary.select("total", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("stem"), F.col("t.count").cast("double").alias("approx_count"), "total")
        .where(F.col("approx_count") >= F.lit(0.95 * share) * F.col("total"))
        .select("stem", "approx_count")
    )


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per phrase, per class (KLL sketches)."""
    df = io.with_class(_clean_tokens(spark, data_dir, ["phrase", "sentiment"])).where(F.col("sentiment").isNotNull())
    sketches = df.groupBy("sentiment").agg(F.kll_sketch_agg_bigint(F.size("words").cast("bigint"), F.lit(KLL_K)).alias("sketch"))
    qs = [0.5, 0.9, 0.99]
    return sketches.select(
        "sentiment",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias("tokens")
                    )
                    for q in qs
                ]
            )
        ),
    )


def approx_class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and stem, a count no lower than the true one.

    The per-class stem aggregate is exact and computed with partial
    aggregation and spilling, so it already runs in bounded memory per task;
    its counts meet any over-estimate bound.
    """
    exact = class_term_counts(spark, data_dir)
    return exact.select("sentiment", "stem", F.col("n").cast("double").alias("approx_n"))
