"""Exact token counts of a byte-level BPE vocabulary, merged in batches with arrays.

A text is cut into pre-tokens.  The distinct ones of a batch are laid end to end
in one array of symbols; in every step each pre-token merges its lowest-ranked
pair, all pre-tokens at once, until none has a pair left.  What remains is
counted.  Counts of pre-tokens seen before are looked up.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselab.llm.tables import text_slices

MAX_TOKENS = 1024
REMEMBERED = 800_000
BATCH = 16_384
NO_RANK = np.iinfo(np.int32).max
TABLE_BITS = 20

# The split pattern of byte-level vocabularies of this family.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairRanks:
    """Looks up merge ranks of many symbol pairs at once.

    A hash table with one slot per hash; the few pairs that find theirs taken
    lie in a second table, whose multiplier is chosen so that none collide.
    """

    def __init__(self, keys: np.ndarray):
        self.tables = []
        ranks, multiplier = np.arange(len(keys), dtype=np.int32), 0x9E3779B97F4A7C15
        while len(ranks):
            slots = self.slots(keys[ranks], multiplier)
            _, first = np.unique(slots, return_index=True)
            if self.tables and len(first) < len(ranks):
                multiplier = (multiplier * 0xD1342543DE82EF95 + 2) % 2**64 | 1
                continue
            held, rank = np.full(1 << TABLE_BITS, -1), np.full(1 << TABLE_BITS, NO_RANK, np.int32)
            held[slots[first]], rank[slots[first]] = keys[ranks[first]], ranks[first]
            self.tables.append((multiplier, held, rank))
            ranks = np.delete(ranks, first)

    @staticmethod
    def slots(keys: np.ndarray, multiplier: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(multiplier)) >> np.uint64(64 - TABLE_BITS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key; ``NO_RANK`` where the vocabulary has no such merge."""
        found = np.full(len(keys), NO_RANK, np.int32)
        for multiplier, held, rank in self.tables:
            slots = self.slots(keys, multiplier)
            found = np.where(held[slots] == keys, rank[slots], found)
        return found


class PairMerger:
    """Counts tokens from the text of a ``tokenizers`` vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = len(ids)
        self.ranks = PairRanks(np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([ids[c] for _, c in sorted(byte_symbols().items())], np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that begin at ``at``; none where the next symbol is of another pre-token."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank = self.ranks(symbols[at] * self.size + symbols[after])
        return np.where((owner[at] == owner[after]) & (at < after), rank, NO_RANK)

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts = np.ones(len(data), np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), sizes)
        rank = self.pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            if done.any():
                counts[owner[starts[done]]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
                lowest, sizes = lowest[~done], sizes[~done]
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" pairs overlap: every other one merges, from the left.
            order = np.arange(len(at))
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            starts = np.cumsum(sizes) - sizes
            if len(sizes):
                sizes = np.add.reduceat(stay, starts, dtype=np.int64)
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            at = at - np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self.pair_ranks(symbols, owner, changed)
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as that one token."""
        added = [0] * len(texts)
        split = []
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            added[i] = len(parts) - 1
            split.append(PRE_TOKEN.findall(text) if len(parts) == 1 else [w for p in parts for w in PRE_TOKEN.findall(p)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            for i in range(0, len(new), BATCH):
                self.known.update(zip(new[i : i + BATCH], self.merge(new[i : i + BATCH]).tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(added, split)]


@lru_cache(maxsize=2)
def merger(vocabulary: str) -> PairMerger:
    return PairMerger(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, bytes and tokens of every text, and whether it exceeds ``max_tokens``.

    Null and empty texts have no bytes and no tokens.  Each row is counted by
    itself, repeated ones included; other columns are ignored.  The vocabulary
    file is read once, where the job starts, and sent to the executors.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(column: pa.Array) -> pa.Array:
        counter = merger(vocabulary.value)
        return pa.array([n for part in text_slices(column) for n in counter.count(part)], pa.int64())

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)
