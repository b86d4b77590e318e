"""Exact ranked search for words, pruned by hashed sketches of the documents.

What a word adds to a document's score, its impact, does not depend on the query.
The impacts of a document's words are folded into a short sketch: a word's hash names
a coordinate, which keeps the greatest impact that falls on it.  Summing the coordinates
of a query's words then gives a bound that the document's score can't exceed, for many
documents and queries at once.  Documents are scored exactly in order of falling bounds,
until the next bound lies below the last score that still counts.

Queries are taken in blocks of bounded length, and each block meets all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phraselab.llm.tables import saved, text_slices

TOP = 50
COORDINATES = 1024
BLOCK_CHARS = 4_000_000
PIECE_BYTES = 4_000_000
DOCS_AT_ONCE = 2048
SCORED_AT_ONCE = 64

# Letters and digits stay, A-Z as a-z; other ASCII signs part words; bytes of other letters stay.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length."""
    data = text.encode().translate(FOLDED)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass
class Queries:
    """A block of queries with the numbers of their words."""

    ids: list
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, rows: list) -> Queries:
        """From ``(id, text)`` rows; texts of equal ids are one query."""
        vocabulary: dict[bytes, int] = {}
        found: dict[object, set[int]] = {}
        for key, text in rows:
            own = found.setdefault(key, set())
            for words in words_of(text or ""):
                own.update(vocabulary.setdefault(word, len(vocabulary)) for word in words)
        return cls(list(found), [np.array(sorted(own), np.int64) for own in found.values()], vocabulary)


def _ragged(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, pa.int32()))


def count_words(docs: DataFrame, queries: Queries, text: str) -> DataFrame:
    """``(doc_id, n, words, times)``: length of every document in words, and how often it holds those asked for."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            start = 0
            for part in text_slices(batch.column(1)):
                lengths, words, times, held = [], [], [], []
                for one in part:
                    n, asked = 0, np.zeros(0, np.int64)
                    for found in words_of(one):
                        n += len(found)
                        numbers = np.fromiter(map(number, found, repeat(-1)), np.int64, len(found))
                        asked = np.concatenate([asked, numbers[numbers >= 0]])
                    own, often = np.unique(asked, return_counts=True)
                    lengths.append(n)
                    held.append(len(own))
                    words.append(own)
                    times.append(often)
                ids = batch.column(0).slice(start, len(part))
                start += len(part)
                columns = [ids, pa.array(lengths, pa.int64()), _ragged(np.concatenate(words), held), _ragged(np.concatenate(times), held)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "words", "times"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text)
    return rows.mapInArrow(count, "doc_id long, n long, words array<int>, times array<int>")


def word_weights(counts: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """The weight of every word asked for: the rarer, the greater."""
    held = np.zeros(size, np.int64)
    for word, n in counts.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held[word] = n
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)


@dataclass
class Documents:
    """Some documents with the impacts of their words, laid end to end."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    impacts: np.ndarray

    def sketches(self, coordinate: np.ndarray, width: int) -> np.ndarray:
        """One row for each coordinate, one column for each document."""
        folded = np.zeros(width * len(self.ids), np.int64)
        column = np.repeat(np.arange(len(self.ids)), self.sizes)
        np.maximum.at(folded, coordinate[self.words] * len(self.ids) + column, self.impacts)
        return folded.reshape(width, len(self.ids))

    def scores(self, at: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of the documents ``at``, none of which is empty; ``asked`` flags the query's words."""
        sizes = self.sizes[at]
        begins = np.cumsum(sizes) - sizes
        entries = np.repeat(self.starts[at] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(np.where(asked[self.words[entries]], self.impacts[entries], 0), begins)


class TopList:
    """The best documents of one query so far; equal scores by id."""

    def __init__(self, length: int):
        self.length = length
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return self.scores[-1] if len(self.scores) == self.length else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        best = np.lexsort((ids, -scores))[: self.length]
        self.scores, self.ids = scores[best], ids[best]


def search(docs: Documents, bounds: np.ndarray, asked: np.ndarray, top: TopList) -> int:
    """Score documents by falling bounds until none can enter the list; returns how many were scored."""
    near = np.flatnonzero(bounds >= top.least)
    near = near[np.argsort(-bounds[near], kind="stable")]
    done = 0
    while done < len(near) and bounds[near[done]] >= top.least:
        at = near[done : done + SCORED_AT_ONCE]
        top.add(docs.scores(at, asked), docs.ids[at])
        done += len(at)
    return done


def _rank_block(docs: DataFrame, rows: list, id_type: str, text: str, k: int, width: int) -> DataFrame:
    queries = Queries.of(rows)
    counts = saved(count_words(docs, queries, text), "words")
    n_docs, n_words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = len(queries.vocabulary)
    weights = word_weights(counts, size, n_docs)
    coordinate = np.array([zlib.crc32(word) % width for word in queries.vocabulary], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries.ids, queries.words, weights, coordinate))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, weights, coordinate = shared.value
        tops = [TopList(k) for _ in ids]
        asked = np.zeros(len(weights), bool)
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                held = part.column(2)
                lists = held.value_lengths().to_numpy().astype(np.int64)
                word, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                length = 50 + 50 * part.column(1).to_numpy() * n_docs // max(n_words, 1)
                impacts = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, lists)))
                some = Documents(part.column(0).to_numpy(), np.cumsum(lists) - lists, lists, word, impacts)
                sketches = some.sketches(coordinate, width)
                for own, top in zip(words, tops):
                    asked[own] = True
                    search(some, sketches[coordinate[own]].sum(axis=0), asked, top)
                    asked[own] = False
        for key, top in zip(ids, tops):
            if len(top.ids):
                keys = pa.array([key] * len(top.ids), id_arrow)
                yield pa.RecordBatch.from_arrays([keys, pa.array(top.ids), pa.array(top.scores)], names=["item_id", "doc_id", "score"])

    id_arrow = pa.string() if id_type == "string" else pa.int64()
    return counts.where(F.size("words") > 0).mapInArrow(best, f"item_id {id_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, text: str = "text", k: int = TOP, coordinates: int = COORDINATES) -> DataFrame:
    """The ``k`` best documents for each item: ``(item_id, rank, doc_id, score)``.

    Both tables have a column ``text``; ``docs`` has a whole-number ``doc_id``, and
    ``items`` an ``item_id``, a number or a string.  Words are runs of letters and
    digits, A-Z as a-z.  Equal scores rank by ``doc_id``.  Null and empty texts hold
    no words; documents that share none with an item aren't listed for it.  Repeated
    documents rank side by side; items with equal ids are one query.  Documents
    without an id take no part.  Empty tables give an empty result.
    """
    id_type = "string" if dict(items.dtypes)["item_id"] == "string" else "long"
    items = items.select(F.col("item_id").cast(id_type), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = [
        _rank_block(docs, [tuple(row) for row in items.where(block == i).collect()], id_type, text, k, coordinates)
        for i in range(blocks)
    ]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.union, ranked).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
