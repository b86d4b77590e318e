"""Similarity join of texts on their sets of word n-grams.

Texts with equal sets are one class from the start.  MinHash bands bring
candidates together; within such a group signatures are compared a few values at
a time, and a pair is dropped as soon as the chance, given the matches so far,
that its Jaccard similarity reaches the threshold falls below a tolerance.  The
pairs left are verified on the sets themselves.

Groups are cut into tiles of bounded size, and a tile reports counts and one
link per text instead of its pairs, so that a group of many near copies neither
lands in one task nor multiplies rows.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from phraselab.llm.components import connected_components
from phraselab.llm.tables import map_texts, saved, spare_name

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
STEP = 25  # signature values compared at a time
TILE_TEXTS = 64
COLUMNS_AT_ONCE = 8192
REMEMBERED = 500_000

_random = np.random.default_rng(7)
MULTIPLIERS = _random.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)
PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; all words if there are fewer."""
    words = text.encode().split()
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        runs += hashes[place : place + len(runs)] * PLACES[place]
    return np.unique(_mixed(runs))


def signature(runs: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(runs), 2048):
        hashed = runs[at : at + 2048, None] * MULTIPLIERS + OFFSETS
        least = np.minimum(least, hashed.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signed(text: str) -> tuple[bytes | None, list[int]]:
    runs = shingles(text)
    if not len(runs):
        return None, []
    bands = signature(runs).reshape(BANDS, BAND_VALUES)
    return xxh3_128_digest(runs.tobytes()), [
        xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63 for i, band in enumerate(bands)
    ]


@F.arrow_udf(T.StructType([T.StructField("set", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]))
def _sign(text: pa.Array) -> pa.Array:
    return map_texts(text, _signed, [("set", pa.binary()), ("bands", pa.list_(pa.int64()))])


@F.arrow_udf(T.BinaryType())
def _shingles(text: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py() or "").tobytes() for t in text], pa.binary())


@lru_cache
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For every number of compared values, the fewest matches that keep a pair.

    With an even prior, the posterior chance that the similarity reaches the
    threshold after ``m`` matches of ``n`` is that of at most ``m`` successes in
    ``n + 1`` trials at the threshold.
    """
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def candidates(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float):
    """The pairs whose signatures leave them a chance, compared step by step."""
    matches = np.zeros(len(left), np.int64)
    for step, least in enumerate(least_matches(threshold, tolerance)):
        part = signatures[:, step * STEP : (step + 1) * STEP]
        matches += (part[left] == part[right]).sum(axis=1)
        alive = matches >= least
        left, right, matches = left[alive], right[alive], matches[alive]
    return left, right


def similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the Jaccard similarity of each pair reaches the threshold, exactly."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        here = (column >= at) & (column < at + COLUMNS_AT_ONCE)
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        held[row[here], column[here] - at] = 1
        common += held @ held.T
    both = common[left, right].astype(np.int64)
    limit = Fraction(str(threshold))
    return both * limit.denominator >= limit.numerator * (sizes[left] + sizes[right] - both)


def compare_tile(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, across: bool, threshold: float, tolerance: float):
    """Per linked text: the smallest text it hangs together with here, and its links.

    ``across``: pairs between the two blocks of the tile; else within its block.
    """
    left, right = np.triu_indices(len(ids), 1)
    if across:
        apart = block[left] != block[right]
        left, right = left[apart], right[apart]
    signatures = np.array([signature(s) for s in sets])
    left, right = candidates(signatures, left, right, threshold, tolerance)
    if len(left):
        alike = similar(sets, left, right, threshold)
        left, right = left[alike], right[alike]
    links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
    root = np.arange(len(ids))
    while True:  # ids ascend, so the least index is the smallest text
        least = root.copy()
        np.minimum.at(least, left, root[right])
        np.minimum.at(least, right, root[left])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = links > 0
    return ids[linked], ids[root[linked]], links[linked]


def _tiles(members: DataFrame) -> DataFrame:
    """Deal each group's texts to blocks, and every block to its pairs with the others."""
    sizes = members.groupBy("component").agg(F.count("*").alias("texts"))
    side = F.greatest(F.lit(float(TILE_TEXTS)), F.sqrt("texts"))
    blocks = F.ceil(F.col("texts") / side)
    return (
        members.join(sizes.select("component", blocks.alias("blocks")), "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )


def _verified(tiles: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    fields = [("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, first = np.unique(tile.column("node").to_numpy(), return_index=True)
        sets = [np.frombuffer(tile.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
        across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
        found = compare_tile(ids, sets, tile.column("block").to_numpy()[first], across, threshold, tolerance)
        return pa.table([pa.array(c, t) for c, (_, t) in zip(found, fields)], names=[n for n, _ in fields])

    columns = ["component", "low", "high", "block", "node", "shingles"]
    return tiles.select(*columns).groupBy("component", "low", "high").applyInArrow(compare, "node long, root long, links long")


def _classes(docs: DataFrame, text: str, threshold: float, tolerance: float) -> DataFrame:
    """Per row: its ``doc_id`` and ``text_hash``, the leading row of its class, links and copies."""
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    rows = saved(
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"), _sign(F.col(text)).alias("signed"))
        .select("doc_id", "text_hash", "signed.*", F.monotonically_increasing_id().alias("node")),
        "signatures",
    )
    sets = saved(
        rows.where("set IS NOT NULL").groupBy("set").agg(
            F.min("node").alias("node"), F.min(identity).alias("lead"), (F.count("*") - 1).alias("n_copies")
        ),
        "sets",
    )
    banded = rows.join(sets.select("node"), "node").select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("texts")).where("texts > 1")
    groups = saved(connected_components(banded.join(buckets, "band").select("node", "least")), "groups")
    members = groups.join(rows.select("node", "doc_id", "text_hash"), "node").alias("m")
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).alias("t")
    same = F.expr("m.doc_id <=> t.doc_id AND m.text_hash = t.text_hash")
    members = texts.join(members, same).select("m.component", "m.node", _shingles("t.text").alias("shingles"))
    links = saved(_verified(_tiles(saved(members, "shingles")), threshold, tolerance), "links")
    components = connected_components(links.select("node", "root"))
    linked = links.groupBy("node").agg(F.sum("links").alias("n_links")).join(components, "node")
    linked = linked.join(sets.select("node", "lead"), "node")
    leads = linked.groupBy("component").agg(F.min("lead").alias("class_lead"))
    linked = linked.join(leads, "component").select("node", "n_links", "class_lead")
    sets = saved(
        sets.join(linked, "node", "left").select(
            "set", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_lead", "lead").alias("lead")
        ),
        "classes",
    )
    return rows.join(sets, "set", "left").select(
        "doc_id",
        "text_hash",
        F.coalesce("lead", identity).alias("lead"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def join_similar(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    Documents linked by similar texts, directly or through others, share a class,
    named by its smallest document id.  ``n_links`` counts the other texts whose
    similarity to this one reaches the threshold, ``n_copies`` the other rows with
    the same n-grams.  Texts without words, null ones included, are alone in their
    class.  Repeated rows are copies of each other; other columns are ignored.
    """
    found = _classes(docs, text, threshold, tolerance)
    return found.select("doc_id", F.col("lead.doc_id").alias("class_id"), "n_links", "n_copies")


def keep_one_of_each(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows, with all their columns, that lead their class: one of each.

    Of rows that repeat both id and text one stays.
    """
    leads = _classes(docs, text, threshold, tolerance).where(
        "doc_id <=> lead.doc_id AND text_hash <=> lead.text_hash"
    )
    leads = saved(leads.select("doc_id", "text_hash").distinct(), "leads").alias("lead")
    text_hash, turn = spare_name(docs, "text_hash"), spare_name(docs, "turn")
    own = docs.withColumn(text_hash, F.xxhash64(text)).alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col(f"own.{text_hash}") == F.col("lead.text_hash"))
    first = Window.partitionBy("doc_id", text_hash).orderBy(F.lit(0))
    kept = own.join(leads, same, "left_semi").withColumn(turn, F.row_number().over(first))
    return kept.where(F.col(turn) == 1).select(*docs.columns)
