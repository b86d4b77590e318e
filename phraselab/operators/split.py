"""Repeatable train/test splits and cross-validation folds.

``randomSplit`` draws per row from a partition-seeded generator, so its
membership changes with partitioning.  These splits instead hash a key: a
row's draw ``u`` is the unsigned 32-bit number given by the first 8 hex
digits of ``md5("<seed>:<key>")``.  A row is a test row when
``u >= test_fraction * 2^32``; a training row's fold is ``u mod folds``.  The
result is a pure per-row projection: no shuffle, and the same on any
partitioning, row order or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 1234
TEST_FRACTION = 0.1
NUM_FOLDS = 3


def key_draw(key: Column, seed: int = SEED) -> Column:
    """Unsigned 32-bit draw of a key: the first 8 hex digits of md5(seed:key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _test_threshold(test_fraction: float) -> float:
    return (1.0 - test_fraction) * 2.0**32


def split_by_key(
    df: DataFrame,
    key: Column,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``is_test`` (bool) and ``fold`` (int, null for test rows)."""
    u = F.col("_u")
    is_test = u.cast("double") >= F.lit(_test_threshold(test_fraction))
    return (
        df.withColumn("_u", key_draw(key, seed))
        .withColumn("is_test", is_test)
        .withColumn("fold", F.when(~F.col("is_test"), (u % num_folds).cast("int")))
        .drop("_u")
    )


def phrase_key() -> Column:
    """Split key of the row split: the phrase id."""
    return F.col("phrase_id")


def sentence_key() -> Column:
    """Split key of the sentence split: 's<sentence_id>', or 'p<phrase_id>' without one."""
    return F.when(
        F.col("sentence_id").isNotNull(), F.concat(F.lit("s"), F.col("sentence_id").cast("string"))
    ).otherwise(F.concat(F.lit("p"), F.col("phrase_id").cast("string")))


def train_test_split(df: DataFrame, by: str = "phrase", **kw) -> DataFrame:
    """Keyed 90/10 split with folds; ``by`` is ``"phrase"`` or ``"sentence"``.

    All rows of one key fall on one side, so repeated rows never straddle
    the split; the sentence split also keeps every phrase cut from one
    sentence together.
    """
    key = {"phrase": phrase_key, "sentence": sentence_key}[by]()
    return split_by_key(df, key, **kw)
