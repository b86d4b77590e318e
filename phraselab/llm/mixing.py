"""Mixing a corpus to target weights of source, language and topic at once.

Documents are counted into cells, one per combination.  Raking then scales the
share to keep of each cell so that the tokens kept per source, per language and
per topic each approach their targets, one dimension after another until nothing
moves (iterative proportional fitting).  Documents are drawn with the share of
their cell as probability, by a hash, so that a rerun draws the same ones.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.llm.tables import discard, map_texts, saved, spare_name

TOPIC_BITS = 3
TOPIC_WORD_BYTES = 6
TEMPERATURE = 0.7
KEEP = 0.8
SETTLED = 0.01
CELLS_AT_ONCE = 100_000
DIMENSIONS = ["source", "lang", "topic"]


def describe(text: str) -> tuple[int, int]:
    """Words of a text, and its topic: texts that share long words tend to share it.

    Each bit of the topic is the majority among the hashes of the distinct long words.
    """
    words = text.encode().split()
    long_words = [crc32(w) for w in set(words) if len(w) > TOPIC_WORD_BYTES]
    hashes = np.array(long_words, np.int64)
    bits = [2 * np.count_nonzero(hashes >> b & 1) > len(hashes) for b in range(TOPIC_BITS)]
    return len(words), sum(1 << b for b, on in enumerate(bits) if on)


@F.arrow_udf(T.StructType([T.StructField("tokens", T.LongType()), T.StructField("topic", T.IntegerType())]))
def _describe(text: pa.Array) -> pa.Array:
    return map_texts(text, describe, [("tokens", pa.int64()), ("topic", pa.int32())])


def _category(column: Column) -> Column:
    """A value as a category; null and empty are one, the unknown."""
    return F.coalesce(column.cast("string"), F.lit(""))


def tempered_targets(cells: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``(dimension, category, share)`` in proportion to tokens to the power ``temperature``."""
    dims = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in DIMENSIONS]))
    sizes = (
        cells.select("tokens", dims.alias("of"))
        .groupBy("of.dimension", "of.category")
        .agg(F.pow(F.sum("tokens").cast("double"), temperature).alias("size"))
    )
    total = sizes.groupBy("dimension").agg(F.sum("size").alias("total"))
    return sizes.join(total, "dimension").select("dimension", "category", (F.col("size") / F.col("total")).alias("share"))


def _rake_few(cells: DataFrame, settled: float) -> DataFrame:
    """The sweeps of :func:`rake` in memory."""
    few = cells.orderBy(*DIMENSIONS).toPandas()
    tokens, p = few["tokens"].to_numpy(float), few["probability"].to_numpy(float)
    places = [(few.groupby(d).ngroup().to_numpy(), few[f"{d}_goal"].to_numpy(float)) for d in DIMENSIONS]
    moved = settled
    while len(p) and moved >= settled:
        before = p
        for category, goal in places:
            kept = np.bincount(category, tokens * p)[category]
            p = np.minimum(1, p * np.divide(goal, kept, out=np.zeros(len(p)), where=kept > 0))
        moved = np.abs(p - before).max()
    rows = [(*names, float(chance)) for names, chance in zip(few[DIMENSIONS].itertuples(index=False, name=None), p)]
    schema = T.StructType([*(cells.schema[d] for d in DIMENSIONS), T.StructField("probability", T.DoubleType())])
    return saved(cells.sparkSession.createDataFrame(rows, schema), "probabilities")


def rake(
    cells: DataFrame, targets: DataFrame, keep: float = KEEP, settled: float = SETTLED, at_once: int = CELLS_AT_ONCE
) -> DataFrame:
    """Add ``probability`` to cells so that tokens kept meet the targets' shares.

    Goes on until no probability moves by ``settled`` in a sweep over the dimensions.
    Up to ``at_once`` cells are swept in memory, more of them as a table, to the
    same result.

    ``cells`` holds the dimensions and ``tokens``; ``keep`` is the share of all
    tokens to keep.  A category with fewer tokens than its target is kept whole;
    one without a target is dropped.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("probability", F.lit(float(keep)))
    for d in DIMENSIONS:
        goal = targets.where(F.col("dimension") == d).select(
            F.col("category").alias(d), (F.col("share") * keep * total).alias(f"{d}_goal")
        )
        cells = cells.join(goal, d, "left").fillna(0.0, [f"{d}_goal"])
    cells = saved(cells, "cells")
    if cells.count() <= at_once:
        return _rake_few(cells, settled)
    while True:
        before = cells
        cells = cells.withColumn("before", F.col("probability"))
        for d in DIMENSIONS:
            kept = cells.groupBy(d).agg(F.sum(F.col("tokens") * F.col("probability")).alias("kept"))
            scaled = F.col("probability") * F.coalesce(F.col(f"{d}_goal") / F.nullif(F.col("kept"), F.lit(0.0)), F.lit(0.0))
            step = saved(cells.join(kept, d).withColumn("probability", F.least(F.lit(1.0), scaled)).drop("kept"), "cells")
            discard(before)
            before = cells = step
        moved = cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0]
        cells = cells.drop("before")
        cells._saved_path = before._saved_path
        if not moved or moved < settled:
            break
    return cells.select(*DIMENSIONS, "probability")


def reached_shares(cells: DataFrame, probabilities: DataFrame, targets: DataFrame) -> DataFrame:
    """``(dimension, category, share, reached)``: each target next to the share of tokens kept.

    The two differ where a category has too few tokens for its target.
    """
    kept = cells.join(probabilities, DIMENSIONS).withColumn("kept", F.col("tokens") * F.col("probability"))
    total = kept.agg(F.sum("kept")).first()[0] or 1.0
    dims = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in DIMENSIONS]))
    sizes = kept.select("kept", dims.alias("of")).groupBy("of.dimension", "of.category").agg((F.sum("kept") / total).alias("reached"))
    return targets.join(sizes, ["dimension", "category"], "left").fillna(0.0, ["reached"])


def _described(docs: DataFrame, text: str, about: str) -> DataFrame:
    """Add a struct of the dimensions and the tokens of each document."""
    docs = docs.withColumn(about, _describe(F.col(text)))
    dims = [_category(F.col("source")).alias("source"), _category(F.col("lang")).alias("lang")]
    topic = _category(F.col(about)["topic"]).alias("topic")
    return docs.withColumn(about, F.struct(*dims, topic, F.col(about)["tokens"].alias("tokens")))


def _probabilities(described: DataFrame, about: str, targets: DataFrame | None, keep: float) -> DataFrame:
    cells = saved(
        described.select(f"{about}.*").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells"
    )
    return rake(cells, tempered_targets(cells) if targets is None else targets, keep)


def _draw(docs: DataFrame, text: str, seed: int) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(text)), F.lit(1 << 53)) / float(1 << 53)


def mix_documents(
    docs: DataFrame, text: str = "text", targets: DataFrame | None = None, keep: float = KEEP, seed: int = 0
) -> DataFrame:
    """One row per document: its cell, tokens, probability, and whether it is drawn.

    Without ``targets`` large categories are tempered.  Null sources and languages
    are a category of their own; null and empty texts have no tokens and are
    drawn like their cell.  Repeated rows are drawn together; other columns are
    ignored.
    """
    described = saved(
        _described(docs, text, spare_name(docs, "about")).select(
            "doc_id", F.col(spare_name(docs, "about")).alias("about"), _draw(docs, text, seed).alias("draw")
        ),
        "described",
    )
    cells = _probabilities(described, "about", targets, keep)
    return (
        described.select("doc_id", "about.*", "draw")
        .join(cells, DIMENSIONS)
        .select("doc_id", *DIMENSIONS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("drawn"))
    )


def sample_mixture(
    docs: DataFrame, text: str = "text", targets: DataFrame | None = None, keep: float = KEEP, seed: int = 0
) -> DataFrame:
    """The rows, with all their columns, that ``mix_documents`` draws."""
    about = spare_name(docs, "about")
    described = _described(docs, text, about)
    cells = _probabilities(described, about, targets, keep)
    cells = cells.select(F.struct(*DIMENSIONS).alias(spare_name(docs, "cell")), F.col("probability").alias(spare_name(docs, "chance")))
    cell, chance = cells.columns
    of = F.struct(*[F.col(about)[d].alias(d) for d in DIMENSIONS])
    drawn = described.join(cells, of == F.col(cell)).where(_draw(docs, text, seed) < F.col(chance))
    return drawn.select(*docs.columns)
