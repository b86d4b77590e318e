"""Class index, tokens, hashed term counts and per-class term statistics."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash widths searched by cross-validation, in grid order.
WIDTH_GRID = [11000, 12200, 13200, 13500, 13600, 13700, 14700, 15000, 18000, 18300]
DEFAULT_WIDTH = 11000


def index_labels(df: DataFrame, col: str = "sentiment", rows: str | None = None) -> DataFrame:
    """Class values numbered 0..K-1, most frequent first, ties by value.

    ``rows`` names a column saying how many rows each row stands for (default one).

    Returns ``(sentiment, n, label)``.  The input is aggregated to one row per
    class (map-side partial counts, one small shuffle); only the K-row result
    is ranked, in one task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("sentiment"))
    counts = counts.agg((F.sum(rows) if rows else F.count("*")).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("sentiment").asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def tokenize(df: DataFrame, input_col: str, output_col: str = "words") -> DataFrame:
    """Lowercase and split at every white-space character (stock ``Tokenizer``).

    Leading and inner empty tokens are kept and trailing ones dropped, so ''
    gives ``[""]``.  Null text is taken as ''.
    """
    tmp = f"__{output_col}_text"
    prepared = df.withColumn(tmp, F.coalesce(F.col(input_col), F.lit("")))
    return Tokenizer(inputCol=tmp, outputCol=output_col).transform(prepared).drop(tmp)


def hashing(width: int, input_col: str = "words", output_col: str = "features") -> HashingTF:
    """Unweighted token counts per Murmur3 (seed 42) bucket of a given width."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=width)


def token_counts(rows: DataFrame, keys: list[str], words_col: str = "words") -> DataFrame:
    """Occurrences ``n`` of every ``token`` per combination of ``keys``."""
    tokens = rows.select(*keys, explode_computed(F.col(words_col)).alias("token"))
    return drop_empty(tokens, "token").groupBy(*keys, "token").agg(F.count("*").alias("n"))


def bucket_sums(counts: DataFrame, keys: list[str], widths: list[int]) -> DataFrame:
    """Summed counts ``(keys, width_index, bucket, tf)`` of :func:`token_counts`, for every width.

    Each distinct token is hashed once a width, however often it occurs.
    """
    of_token = F.struct(*keys, "n")
    hashed = counts.groupBy("token").agg(F.collect_list(of_token).alias("_found")).withColumn("_term", F.array("token"))
    for i, w in enumerate(widths):
        hashed = hashing(w, "_term", f"_h{i}").transform(hashed)
    buckets = F.array(*[F.unwrap_udt(F.col(f"_h{i}"))["indices"][0] for i in range(len(widths))])
    placed = hashed.select("_found", buckets.alias("_buckets")).select(
        "_found", F.posexplode_outer("_buckets").alias("width_index", "bucket")
    )
    return (
        placed.select("width_index", "bucket", F.inline_outer("_found"))
        .groupBy(*keys, "width_index", "bucket")
        .agg(F.sum("n").cast("double").alias("tf"))
    )


def explode_computed(arr: Column) -> Column:
    """Explode an array computed by an expensive expression.

    ``explode`` lets the optimizer infer a ``size(array) > 0`` filter and push
    it below earlier operators, which evaluates the array expression twice
    (once in that filter, once for the output), possibly before a
    repartition.  ``explode_outer`` infers nothing; it yields one null row
    for an empty array, so follow it with :func:`drop_empty`.
    """
    return F.explode_outer(arr)


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop the null rows ``explode_computed`` yields for empty arrays."""
    return df.where(F.col(col).isNotNull())


def sparse_entries(vector_col: str) -> Column:
    """Explodable ``array<struct<bucket:int, count:double>>`` of a sparse vector."""
    v = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(v["indices"].alias("bucket"), v["values"].alias("count"))


def hashed_term_counts(df: DataFrame, width: int = DEFAULT_WIDTH, words_col: str = "words") -> DataFrame:
    """One row per input row and occupied bucket: the row's columns, ``bucket``, ``count``."""
    hashed = hashing(width, words_col, "__features").transform(df)
    entry = explode_computed(sparse_entries("__features")).alias("e")
    keep = [c for c in df.columns if c != words_col]
    return drop_empty(hashed.select(*keep, entry), "e").select(
        *keep, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.count").alias("count")
    )


def stems_of(stemmed: Column) -> Column:
    """Stems of a stemmed text: pieces between single spaces, empty ones dropped."""
    return F.array_remove(F.split(F.coalesce(stemmed, F.lit("")), " ", -1), "")
