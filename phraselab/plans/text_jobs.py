"""Batch jobs over the phrase table: cleaning, tokens, stems and term statistics.

Every job reads whole tables and is a per-row projection (no shuffle) unless
it aggregates; aggregations use map-side partial aggregation, so a class or
stem holding a third of all rows costs one partial row per task, not one
overloaded reducer.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phraselab.functions import stemming, text
from phraselab.operators import features as ft
from phraselab.operators import stages as st
from phraselab.operators.topk import top_k_per_group
from phraselab.plans.classifier import clean
from phraselab.sources import io
from phraselab.session import fresh_path, spread


def _phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_phrases(spark, data_dir)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phrase with its Unicode lowercase form."""
    df = _phrases(spark, data_dir)
    return df.select("phrase_id", "phrase", text.lowercase("phrase").alias("lowered"))


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phrase with its one-line tags deleted."""
    df = _phrases(spark, data_dir)
    return df.select("phrase_id", "phrase", text.strip_tags("phrase").alias("stripped"))


def fold_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased phrases folded to ASCII letters and single spaces."""
    df = _phrases(spark, data_dir)
    return df.select("phrase_id", text.fold_ascii(text.lowercase("phrase")).alias("folded"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases with the stop list's words removed (case-sensitive)."""
    words = io.stop_word_list(io.ingest_stop_list(spark, data_dir))
    return _phrases(spark, data_dir).select("phrase_id", text.remove_stop_words("phrase", words).alias("without_stop"))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every phrase replaced by its Porter stem."""
    df = spread(_phrases(spark, data_dir))
    return df.select("phrase_id", stemming.stem_text("phrase").alias("stemmed"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning chain with every intermediate column, written as a table."""
    df = spread(_phrases(spark, data_dir)).select("phrase_id", "phrase")
    out = fresh_path(spark, "clean_text")
    clean(df).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _clean_tokens(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Phrases (chosen columns) with ``coluna_stemmer`` and its ``words``."""
    df = spread(_phrases(spark, data_dir)).select(*cols)
    cleaned = clean(df, by_word=True)
    return ft.tokenize(cleaned.select(*cols, "coluna_stemmer"), "coluna_stemmer", "words")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every cleaned phrase (stock tokenizer, null text as '')."""
    return _clean_tokens(spark, data_dir, ["phrase_id", "phrase"]).select("phrase_id", "words")


def apply_text_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's SQL transform as saveable stages: one appends, one replaces in place.

    The stages squeeze runs of white space in ``phrase`` into ``squeezed``
    and then trim ``squeezed`` in place; the two-stage pipeline is saved and
    loaded back before it runs, to show the stages survive persistence.
    """
    df = _phrases(spark, data_dir).select("phrase_id", "phrase")
    model = PipelineModel(
        stages=[
            st.ExpressionStage(
                inputCol="phrase", outputCol="squeezed", expression=r"regexp_replace({input}, '\\s+', ' ')"
            ),
            st.ExpressionStage(inputCol="squeezed", outputCol="squeezed", expression="trim({input})"),
        ]
    )
    path = fresh_path(spark, "apply_text_stage")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(df)


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word with its stem and number of occurrences.

    Words are counted first (partial counts per task), and each distinct word
    is stemmed once; the table is the lookup a join-based stemmer would use.
    """
    df = _phrases(spark, data_dir)
    words = df.select(ft.explode_computed(stemming.normalise_words(stemming.extract_words("phrase"))).alias("word"))
    counts = ft.drop_empty(words, "word").groupBy("word").agg(F.count("*").alias("occurrences"))
    return counts.select("word", stemming.stem_word(F.col("word")).alias("stem"), "occurrences")


# --- term statistics ----------------------------------------------------------


def stems_by_class(spark: SparkSession, data_dir: str, labelled_only: bool = True) -> DataFrame:
    """``(sentiment, stems)`` for every phrase row; the class trimmed."""
    df = io.with_class(spread(_phrases(spark, data_dir)).select("phrase", "sentiment"))
    if labelled_only:
        df = df.where(F.col("sentiment").isNotNull())
    cleaned = clean(df, by_word=True)
    return cleaned.select("sentiment", ft.stems_of(F.col("coluna_stemmer")).alias("stems"))


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and stem: occurrences ``n`` and the number of class rows holding it.

    A row's stems are sorted and stand beside the one before them, so the first
    of equal stems counts the row; one aggregate gives both, with no row ids and
    no join.
    """
    rows = stems_by_class(spark, data_dir, labelled_only=True).select("sentiment", F.sort_array("stems").alias("stems"))
    before = F.concat(F.array(F.lit(None).cast("string")), "stems")
    placed = rows.select("sentiment", F.inline_outer(F.arrays_zip(F.col("stems").alias("stem"), before.alias("before"))))
    return (
        ft.drop_empty(placed, "stem")
        .groupBy("sentiment", "stem")
        .agg(F.count("*").alias("n"), F.sum(F.when(F.col("before") == F.col("stem"), 0).otherwise(1)).alias("rows"))
    )


def top_stems_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent stems of each class, ties by stem."""
    counts = class_term_counts(spark, data_dir).select("sentiment", "stem", "n")
    ranked = top_k_per_group(counts, ["sentiment"], [F.col("n").desc(), F.col("stem").asc()], k, salt_of=["stem"])
    return ranked.select("sentiment", "rank", "stem", "n")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class and their share, plus a null-class row for rows without one."""
    df = io.with_class(_phrases(spark, data_dir).select("sentiment"))
    none = spark.createDataFrame([(None, 0)], "sentiment string, n bigint")
    counts = df.groupBy("sentiment").agg(F.count("*").alias("n")).union(none)
    counts = counts.groupBy("sentiment").agg(F.sum("n").alias("n"))
    labelled_total = F.sum(F.when(F.col("sentiment").isNotNull(), F.col("n"))).over(Window.partitionBy())
    return counts.select(
        "sentiment", "n", F.when(F.col("sentiment").isNotNull(), F.col("n") / labelled_total).alias("share")
    )


def tokens_per_phrase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases per class (null included) and token count."""
    df = io.with_class(_clean_tokens(spark, data_dir, ["phrase", "sentiment"]))
    return df.groupBy("sentiment", F.size("words").cast("int").alias("tokens")).agg(
        F.count("*").cast("bigint").alias("rows")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str, width: int = ft.DEFAULT_WIDTH) -> DataFrame:
    """Bucket counts of every phrase's tokens for one hash width."""
    tokens = _clean_tokens(spark, data_dir, ["phrase_id", "phrase"]).select("phrase_id", "words")
    return ft.hashed_term_counts(tokens, width)


def hash_collisions(spark: SparkSession, data_dir: str, widths: list[int] | None = None) -> DataFrame:
    """Per candidate width: distinct tokens, used buckets, shared buckets, tokens in them."""
    widths = widths or ft.WIDTH_GRID
    exploded = _clean_tokens(spark, data_dir, ["phrase"]).select(ft.explode_computed("words").alias("token"))
    tokens = ft.drop_empty(exploded, "token").distinct()
    hashed = tokens.select(F.array("token").alias("words"))
    for i, w in enumerate(widths):
        hashed = ft.hashing(w, "words", f"h{i}").transform(hashed)
    per_width = F.array(
        *[
            F.struct(F.lit(w).alias("num_features"), F.unwrap_udt(F.col(f"h{i}"))["indices"][0].alias("bucket"))
            for i, w in enumerate(widths)
        ]
    )
    buckets = hashed.select(F.inline(per_width)).groupBy("num_features", "bucket").agg(F.count("*").alias("k"))
    return buckets.groupBy("num_features").agg(
        F.sum("k").cast("bigint").alias("distinct_tokens"),
        F.count("*").cast("bigint").alias("used_buckets"),
        F.sum(F.when(F.col("k") >= 2, 1).otherwise(0)).cast("bigint").alias("shared_buckets"),
        F.sum(F.when(F.col("k") >= 2, F.col("k")).otherwise(0)).cast("bigint").alias("tokens_in_shared"),
    )


# --- the same jobs in plain SQL, over views named after the tables -------------

# White space trimmed from class values, as a SQL string expression.
_PADDING_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

STRIP_TAGS_SQL = r"""
SELECT phrase_id, phrase, regexp_replace(phrase, '<[^<>\n]*>', '', 'g') AS stripped FROM phrases
"""

FOLD_ASCII_SQL = f"""
SELECT phrase_id,
  rtrim(regexp_replace(translate(lower(phrase), '{text.FOLD_FROM}', '{text.FOLD_TO}'), '[^A-Za-z]+', ' ', 'g'), ' ')
    AS folded
FROM phrases
"""

_STOP_WORDS_CTE = r"""
WITH pieces AS (SELECT unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS word FROM stop_lines),
stop AS (SELECT DISTINCT word FROM pieces WHERE word <> '')
"""

INGEST_STOP_LIST_SQL = _STOP_WORDS_CTE + "SELECT word FROM stop"

REMOVE_STOP_WORDS_SQL = _STOP_WORDS_CTE + """,
words AS (SELECT list(word) AS words FROM stop)
SELECT phrase_id,
  array_to_string(list_filter(string_split(rtrim(phrase, ' '), ' '), lambda x: NOT list_contains(words.words, x)), ' ')
    AS without_stop
FROM phrases, words
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT NULLIF(trim(sentiment, {_PADDING_SQL}), '') AS sentiment FROM phrases),
g AS (SELECT sentiment, count(*) AS n FROM c GROUP BY sentiment)
SELECT sentiment, CAST(n AS BIGINT) AS n,
  CASE WHEN sentiment IS NULL THEN NULL
       ELSE n / sum(CASE WHEN sentiment IS NOT NULL THEN n END) OVER () END AS share
FROM g
"""
