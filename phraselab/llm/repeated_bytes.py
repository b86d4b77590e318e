"""Removing every byte that lies in a long string which also occurs elsewhere.

Strings of ``length`` bytes are compared at every byte, yet only those near a likely
match are looked at closely:

* Each string picks an anchor, the place in it whose next few bytes hash lowest.  Equal
  strings pick equal places.  Neighbouring strings with one anchor share a long core;
  only cores that occur in two places go on, each with the few bytes around it.
* Strings around equal cores form a bucket.  There the core counts as one symbol, and
  the strings are compared through a suffix array: from its Burrows-Wheeler transform,
  intervals of suffixes with a common prefix are extended backwards, all those of one
  length before those of the next, until the wanted length is reached.  Suffixes that
  still share an interval begin a repeated string.
* A crowded bucket is halved until each part fits a task: strings that lean to the left
  and strings that lean to the right of the core have longer cores of their own.

Equal texts are found first, and one of them stands for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselab.llm.tables import saved

LENGTH = 400
SEED = 17
BUFFER = 1_000_000
CROWDED = 10_000
SYMBOLS_AT_ONCE = 300_000

TEXT = ["hash", "check"]
SEGMENT = "hash long, check long, first int, width int, core binary, before binary, after binary"
RUNS = "hash long, check long, first int, last int"
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Growing powers of a factor, those of its inverse, and a random number for each byte."""
    powers = [np.cumprod(np.full(size, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64))]
    return *powers, np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any stretch of some bytes, wherever it lies."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse, values = _powers(max(2 * BUFFER, 1 << len(data).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)])])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        size = len(self.sums)
        return (self.sums[end] - self.sums[start]) * self.inverse[:size][start]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(onward[:n], up_to[width - 1 : width - 1 + n])


def cell_width(length: int) -> int:
    """Strings whose anchors lie this far apart at most are treated together."""
    return -(-(length - SEED + 1) // 3)


def cores(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of the strings that begin at ``starts`` with a common core: its hash and place, first and last start."""
    hashes, width = Hashes(data), cell_width(length)
    n = len(data) - SEED + 1
    seeds = hashes(slice(0, n), slice(SEED, SEED + n)) * np.uint64(FACTOR)
    ordered = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    least = _sliding_least(ordered, length - SEED + 1)
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = anchor - (anchor - starts) // width * width
    begins = np.flatnonzero(np.diff(at, prepend=-1) | (np.diff(anchor, prepend=-1)) | (np.diff(starts, prepend=-2) != 1))
    ends = np.append(begins[1:], len(starts)) - 1
    at = at[begins]
    return hashes(at, at + length - width + 1).view(np.int64), at, starts[begins], starts[ends]


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Stretches of the texts, ``(text, offset, bytes)``, in lists of bounded size; every string lies in one."""
    part, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BUFFER):
            piece = text[offset : offset + BUFFER + length - 1]
            if size + len(piece) > BUFFER and part:
                yield part
                part, size = [], 0
            part.append((i, offset, piece))
            size += len(piece)
    if part:
        yield part


def _all_cores(texts: DataFrame, length: int) -> DataFrame:
    """Cores of all texts: ``(hash, check, core, place, at, first, last)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in range(2)]
            for part in _pieces([value.as_py() for value in batch.column(2)], length):
                owner, offsets = (np.array([p[k] for p in part]) for k in range(2))
                sizes = np.array([len(p[2]) for p in part])
                shift = np.cumsum(sizes) - sizes
                starts = np.concatenate([np.arange(s, s + size - length + 1) for s, size in zip(shift, sizes)])
                core, at, first, last = cores(np.frombuffer(b"".join(p[2] for p in part), np.uint8), starts, length)
                piece = np.searchsorted(shift, first, "right") - 1
                moved = offsets[piece] - shift[piece]
                own = [key[owner[piece]] for key in keys]
                places = [x + moved for x in (at, first, last)]
                place = own[0] ^ (places[0] * 0x5851F42D4C957F2D)
                columns = [*own, core, place, *(x.astype(np.int32) for x in places)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["hash", "check", "core", "place", "at", "first", "last"])

    return texts.mapInArrow(find, "hash long, check long, core long, place long, at int, first int, last int")


def _segments(texts: DataFrame, length: int) -> DataFrame:
    """The bytes around every core of a text's ``cells``."""
    width = cell_width(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("hash", pa.int64()), ("check", pa.int64()), ("first", pa.int32()), ("width", pa.int32())])
        schema = pa.schema([*schema, *((name, pa.binary()) for name in ("core", "before", "after"))])
        for batch in batches:
            for i in range(len(batch)):
                text, check, data, cells = (column[i].as_py() for column in batch.columns)
                rows = []
                for cell in cells:
                    at, end = cell["at"], cell["at"] + length - width + 1
                    core = xxhash.xxh3_128_digest(data[at:end])
                    rows.append((text, check, cell["first"], width, core, data[cell["first"] : at], data[end : cell["last"] + length]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return texts.select(*TEXT, "data", "cells").mapInArrow(cut, SEGMENT)


def suffix_array(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes in order, for symbols of which no ``longest`` in a row occur twice."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach, order = 1, np.argsort(rank, kind="stable")
    while reach < longest:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: len(rank) - reach] = rank[reach:] + 1
        pairs = rank * (len(rank) + 1) + ahead
        order = np.argsort(pairs, kind="stable")
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0) - 1
        if rank[order[-1]] == len(rank) - 1:
            break
        reach *= 2
    return order


def repeated_suffixes(symbols: np.ndarray, length: int, longest: int) -> np.ndarray:
    """Places whose next ``length`` symbols occur elsewhere too.

    ``rows`` are the suffixes whose interval still holds others, for common prefixes of
    0, 1, 2, ... symbols; each step puts the symbol before every suffix in front of it.
    """
    array = suffix_array(symbols, longest)
    transform = symbols[array - 1]
    back = np.empty(len(array), np.int32)
    back[np.argsort(transform, kind="stable")] = np.arange(len(array))
    other_symbol = np.diff(symbols[array], prepend=-1) != 0
    rows, interval = np.arange(len(array), dtype=np.int32), np.zeros(len(array), np.int32)
    of_row = np.empty(len(array), np.int32)
    for _ in range(length):
        here = np.zeros(len(array) + 1, bool)
        moved = back[rows]
        here[moved], of_row[moved] = True, interval
        rows = np.flatnonzero(here)
        owner = of_row[rows]
        begins = other_symbol[rows] | ~here[rows - 1]
        begins[1:] |= owner[1:] != owner[:-1]
        alone = begins & np.append(begins[1:], True)
        rows, interval = rows[~alone], np.cumsum(begins, dtype=np.int32)[~alone]
        if not len(rows):
            break
    return array[rows]


def repeated_runs(bucket: list[tuple[bytes, bytes, bytes]], width: int) -> Iterator[tuple[int, int, int]]:
    """Runs of strings that occur twice among ``(core, before, after)``: ``(row, first, last)``."""
    core_symbol = {core: 256 + i for i, core in enumerate({core for core, _, _ in bucket})}
    sizes = np.array([len(before) + len(after) + 2 for _, before, after in bucket])
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"".join(before + b"\0" + after + b"\0" for _, before, after in bucket), np.uint8).astype(np.int64)
    symbols[starts + [len(before) for _, before, _ in bucket]] = [core_symbol[core] for core, _, _ in bucket]
    symbols[starts + sizes - 1] = 256 + len(core_symbol) + np.arange(len(bucket))
    found = np.sort(repeated_suffixes(symbols, width, int(sizes.max())))
    row = np.searchsorted(starts, found, "right") - 1
    begins = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    ends = np.append(begins[1:], len(found)) - 1
    return zip(row[begins].tolist(), (found - starts[row])[begins].tolist(), (found - starts[row])[ends].tolist()) if len(found) else iter(())


def _compare(segments: DataFrame) -> DataFrame:
    """Runs of repeated strings in every bucket: ``(hash, check, first, last)``."""

    def results(rows: list[tuple]) -> pa.RecordBatch:
        width, alike = rows[0][3], {}
        for text, check, start, _, *segment in rows:
            alike.setdefault(tuple(segment), []).append((text, check, start))
        # Equal segments repeat throughout; one of them meets the others of its core.
        found = [
            (text, check, start, start + len(before) + len(after) + 1 - width)
            for (_, before, after), places in alike.items()
            if len(places) > 1
            for text, check, start in places
        ]
        kinds = Counter(core for core, _, _ in alike)
        bucket = [segment for segment in alike if kinds[segment[0]] > 1]
        for i, first, last in repeated_runs(bucket, width) if bucket else ():
            if len(alike[bucket[i]]) == 1:
                [(text, check, start)] = alike[bucket[i]]
                found.append((text, check, start + first, start + last))
        columns = list(zip(*found)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["hash", "check", "first", "last"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                new = rows and row[3:5] != rows[-1][3:5]
                if new and (size >= SYMBOLS_AT_ONCE or row[3] != rows[-1][3]):
                    yield results(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5]) + len(row[6]) + 2
        if rows:
            yield results(rows)

    bucket = ["width", "core"]
    return segments.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(find, RUNS)


def _halves(segments: DataFrame) -> DataFrame:
    """Strings around each core parted by which side of it they hold more of, with the bytes that these share."""
    half = F.floor(F.col("width") / 2).cast("int")
    left, right = F.length("before"), F.length("after")

    def part(column: str, start, size):
        return F.substring(F.col(column), start + 1, size)

    def core(side: str, *parts):
        return F.unhex(F.md5(F.concat(F.lit(side).cast("binary"), *parts)))

    leaning_left = segments.where(left >= half).select(
        *TEXT,
        "first",
        (F.col("width") - half).alias("width"),
        core("<", part("before", left - half, half), "core").alias("core"),
        part("before", F.lit(0), left - half).alias("before"),
        part("after", F.lit(0), F.least(right, F.col("width") - 1 - half)).alias("after"),
    )
    shared, kept = F.col("width") - half, F.least(left, half - 1)
    leaning_right = segments.where((right >= shared) & (half > 0)).select(
        *TEXT,
        (F.col("first") + left - kept).alias("first"),
        half.alias("width"),
        core(">", "core", part("after", F.lit(0), shared)).alias("core"),
        part("before", left - kept, kept).alias("before"),
        part("after", shared, right - shared).alias("after"),
    )
    return leaning_left.union(leaning_right)


def _repeated(segments: DataFrame, crowded: int) -> DataFrame:
    """Runs of repeated strings among all segments, whatever the size of their buckets."""
    found = []
    while True:
        large = segments.groupBy("width", "core").count().where(F.col("count") > crowded).drop("count")
        large = saved(large, "crowded")
        if large.isEmpty():
            return reduce(DataFrame.union, [*found, _compare(segments)])
        found.append(_compare(segments.join(large, ["width", "core"], "left_anti").select(*segments.columns)))
        rest = segments.join(large, ["width", "core"], "left_semi").select(*segments.columns)
        # One string is left around each core of width 1, and the core is all of it.
        found.append(rest.where("width = 1").select(*TEXT, "first", F.col("first").alias("last")))
        segments = saved(_halves(rest.where("width > 1")), "halves")


def merged(spans: pa.Array) -> pa.Array:
    """Overlapping and touching spans as one."""
    found = []
    for row in spans:
        joined: list[dict] = []
        for span in sorted(row.as_py() or [], key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(span)
        found.append(joined)
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def remove_repeated_bytes(docs: DataFrame, text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: what each text loses, and the bytes that stay.

    A byte goes when it lies in a string of ``length`` UTF-8 bytes that begins at any
    other place too, in this text or another one; no copy is spared.  ``spans`` are the
    longest runs of such bytes, ``kept`` the others, which may begin or end inside a
    character.  Null texts count as empty; texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other.  Other columns are ignored, and an empty
    table gives an empty result.  ``length`` is at least 32.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select("doc_id", data.alias("data")).select(
        "doc_id", F.xxhash64("data").alias("hash"), F.xxhash64(F.lit(1), "data").alias("check"), "data"
    )
    long = keyed.where(F.length("data") >= length)
    cells = saved(_all_cores(long.select(*TEXT, "data"), length), "cores")
    shared = cells.groupBy("core").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    shared = saved(shared.where("low < high").select("core"), "shared")
    cells = cells.join(shared, "core").groupBy(*TEXT).agg(F.collect_set(F.struct("at", "first", "last")).alias("cells"))

    copies = saved(long.groupBy(*TEXT).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "copies")
    own = [F.col(f"keyed.{c}").eqNullSafe(F.col(f"first.{c}")) for c in (*TEXT, "doc_id")]
    cells = saved(cells.join(copies, TEXT), "cells")
    texts = long.alias("keyed").join(cells.alias("first"), own).select("keyed.*", "cells")
    runs = _repeated(saved(_segments(texts, length), "segments"), crowded)
    spans = runs.groupBy(*TEXT).agg(F.collect_list(F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))).alias("spans"))
    spans = saved(copies.join(spans, TEXT, "left").withColumn("spans", F.arrow_udf(merged, "array<struct<start:int,end:int>>")("spans")), "spans")

    size = F.length("data")
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("end")))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    # Of equal texts only the first finds its row here; the others are copies.
    gone = F.when(size < length, nothing).when(F.coalesce(F.col("n"), F.lit(2)) > 1, whole).otherwise(F.col("spans"))
    rows = keyed.alias("keyed").join(spans.alias("first"), own, "left").select("keyed.doc_id", "data", gone.alias("spans"))
    ends = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(size))
    stays = F.zip_with(ends, starts, lambda end, start: F.substring(F.col("data"), end + 1, start - end))
    kept = F.aggregate(stays, F.lit(b""), lambda a, b: F.concat(a, b))
    return rows.select("doc_id", size.cast("long").alias("n_bytes"), "spans", kept.alias("kept"))
