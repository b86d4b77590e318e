"""Packing tokenized texts into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of loss-bearing
tokens.  Pieces of texts are placed by the dot-product heuristic of vector bin
packing: of the pieces at hand that fit, the one whose demand points most in the
direction of the room left.  Where none fits whole, the best one is cut, so that
sequences fill up; the last sequences of a task are cut at powers of two, which
need no padding either.  Every task packs its own share of the rows, so no text
moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phraselab.llm.tables import text_or_empty, text_slices
from phraselab.llm.token_counts import byte_symbols

END_ID = 2
POOL = 256
REMEMBERED = 800_000
LAST_LATIN = "\u024f"
# Sequence ids: the task's number, then as many bits for its own count.
SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


@dataclass(frozen=True)
class Piece:
    """A stretch of a text's ids and its place in a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Fills one sequence after another from a pool of texts.

    A text demands tokens, one segment, and loss-bearing tokens: all of its
    tokens but the first ``context`` ones (a prompt before its answer).
    """

    def __init__(self, limits: Limits = Limits()):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.items: list[int] = []
        self.starts: list[int] = []
        self.demands = np.zeros((0, 3), np.int64)
        self.sequence = -1
        self.open_sequence()

    def open_sequence(self) -> None:
        self.sequence += 1
        self.offset = 0
        self.room = self.limits.copy()

    def add(self, item: int, tokens: int, context: int = 0) -> None:
        self.items.append(item)
        self.starts.append(0)
        self.demands = np.vstack([self.demands, [[tokens, 1, tokens - context]]])

    def pack(self, keep: int = 0) -> Iterator[Piece]:
        """Place pieces until only ``keep`` texts are left to choose from."""
        while len(self.items) > keep:
            if not keep:
                self.end_at_power_of_two()
            piece = self.place()
            if piece is None or not self.room[:2].all():
                self.open_sequence()
            if piece is not None:
                yield piece

    def end_at_power_of_two(self) -> None:
        """Shorten the open sequence if the texts left can't fill it."""
        left = self.offset + int(self.demands[:, 0].sum())
        power = 1 << (left.bit_length() - 1)
        if left < self.limits[0] and power > self.offset:
            self.room[0] = power - self.offset

    def place(self) -> Piece | None:
        """Place the best text, whole if any fits whole; None if no part of it fits."""
        score = (self.demands / self.limits) @ (self.room / self.limits)
        whole = (self.demands <= self.room).all(axis=1)
        best = int(np.argmax(np.where(whole, score, -1) if whole.any() else score))
        tokens, _, loss = map(int, self.demands[best])
        context = tokens - loss
        length = min(tokens, int(self.room[0]), context + int(self.room[2]))
        if length <= 0:
            return None
        piece = Piece(self.items[best], self.starts[best], length, self.sequence, self.offset)
        placed_loss = max(0, length - context)
        self.room -= [length, 1, placed_loss]
        self.offset += length
        if length < tokens:
            self.starts[best] += length
            self.demands[best] -= [length, 0, placed_loss]
        else:
            del self.items[best], self.starts[best]
            self.demands = np.delete(self.demands, best, axis=0)
        return piece


class WordEncoder:
    """Ids of texts under a byte-level vocabulary that drops white space and case.

    Words are then encoded independently of each other, so the ids of words seen
    before are looked up (as bytes, little-endian 32-bit).  A new word of Latin
    letters needs only the library's merge step; any other word takes the
    library's whole way.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.bytes_to_symbols = byte_symbols()
        self.known: dict[bytes, bytes] = {}

    def ids(self, word: str) -> list[int]:
        core = word.rstrip(".,")
        letters = core.lower()
        if letters.isalpha() and max(core) <= LAST_LATIN and is_normalized("NFC", core):
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.bytes_to_symbols)
            found = [t.id for t in self.model.tokenize(letters)]
            return found + self.ids_of_ending(word[len(core) :]) if len(core) < len(word) else found
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    @lru_cache(maxsize=1000)
    def ids_of_ending(self, ending: str) -> list[int]:
        return self.tokenizer.encode(ending, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set().union(*split).difference(self.known):
            ids = self.ids(word.decode())
            self.known[word] = pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    text: str = "text",
    prompt: str | None = None,
    limits: Limits = Limits(),
    end_id: int = END_ID,
) -> DataFrame:
    """One row per placed piece of a document, with its token ids.

    Columns: ``doc_id``; ``start`` and ``length`` of the piece among the
    document's ``doc_tokens`` ids (the end id included); ``sequence_id`` and
    ``offset`` there; ``ids`` as little-endian unsigned 32-bit integers.  Texts
    of ``prompt``, if given, come first and bear no loss.  Null and empty texts
    are the end id alone.  Repeated rows are packed one by one; other columns
    are ignored.  The vocabulary file is read where the job starts.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary.value)
        packer = Packer(limits)
        first_sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        held: dict[int, tuple[object, bytes]] = {}
        count = 0

        def rows(pieces: Iterator[Piece]) -> pa.RecordBatch:
            columns: list[list] = [[] for _ in range(7)]
            for p in pieces:
                key, ids = held[p.item]
                row = (key, p.start, p.length, len(ids) // 4, first_sequence + p.sequence, p.offset)
                for column, value in zip(columns, (*row, ids[4 * p.start : 4 * (p.start + p.length)])):
                    column.append(value)
                if 4 * (p.start + p.length) == len(ids):
                    del held[p.item]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        types: list = []
        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            at = 0
            for part in text_slices(batch.column(1)):
                prompts = words.encode([p.as_py() for p in batch.column(2)[at : at + len(part)]])
                keys = batch.column(0)[at : at + len(part)].to_pylist()
                at += len(part)
                for i, (key, before, after) in enumerate(zip(keys, prompts, words.encode(part))):
                    held[count] = key, before + after + end
                    packer.add(count, len(held[count][1]) // 4, len(before) // 4)
                    count += 1
                    if i % POOL == 0:
                        yield rows(packer.pack(keep=POOL))
        if count:
            yield rows(packer.pack())

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = f"doc_id {doc_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    texts = docs.select("doc_id", text_or_empty(text), text_or_empty(prompt) if prompt else F.lit(""))
    return texts.toDF("doc_id", "text", "prompt").mapInArrow(pack_partition, schema)
