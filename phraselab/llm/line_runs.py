"""Deleting passages that repeat an earlier one, wherever in a line they begin or end.

A passage repeats when a window of ``min_words`` words in a row occurs earlier; the
windows that do so overlap to passages of any greater length.

To compare the windows at every word would move far more than the texts themselves,
so a run of words inside each stands for it: the one that begins at the word with the
smallest hash.  Neighbouring windows mostly share theirs, and equal windows have equal
ones.  Runs that occur once drop out with all their windows.  The windows of the
others are sorted; equal ones then lie side by side, the first stays and the later
ones go.

Spark deals and joins the runs; words and windows are hashed as whole arrays, since
that takes a fraction of the time of SQL functions on arrays of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.llm.tables import discard, saved, spare_name

MIN_WORDS = 50
COMMON_RUN = 10_000
PLACE_BITS = np.uint64((1 << 30) - 1)  # a text has fewer than 2^30 words
SLICE_BYTES = 1_000_000  # of the texts that are hashed at a time
WHITE = " \t\n\x0b\f\r"
IS_WORD = np.array([chr(b) not in WHITE for b in range(256)])
LAST_SPACE = re.compile(rb"(?:\r\n|\s)\Z")
DOC = ["doc", "text_hash"]
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _hash_stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values of each stretch, from the running sum of their polynomial."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(BASE, n), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), n + 1)[starts]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        found = (found ^ (found >> np.uint64(31))) * np.uint64(factor)
    return found ^ (found >> np.uint64(31))


def _word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = IS_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words begin."""
    parts = texts.cast(pa.binary()).to_pylist()
    data = b"\n".join(parts)
    starts, ends = _word_places(data)
    text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return _hash_stretches(np.frombuffer(data, np.uint8) + np.uint64(1), starts, ends), np.searchsorted(starts, text_starts)


def _hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, as far as there are so many."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _hash_stretches(words, starts, starts + length)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of stretches that begin at ``starts``, one stretch after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose texts together are little longer than ``SLICE_BYTES``."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["body"]).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def representatives(texts: pa.Array, length: int, min_words: int) -> tuple[np.ndarray, ...]:
    """The runs that stand for the windows of each text: text, first window, last one + 1, hash.

    A run has ``length`` words; of several that begin with the smallest hash, it is the leftmost.
    """
    words, text_starts = _words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(text_starts))
    windows = np.flatnonzero(text_of[: max(0, len(words) - min_words + 1)] == text_of[min_words - 1 :])
    smallest = (words & ~PLACE_BITS) | np.arange(len(words), dtype=np.uint64)
    done, reach = 1, min_words - length + 1  # runs in a window
    while done < reach:
        step = min(done, reach - done)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        done += step
    if not len(windows):
        return windows, windows, windows, windows
    best = (smallest[windows] & PLACE_BITS).astype(np.int64)
    changes = np.flatnonzero(np.diff(best)) + 1
    begin, end = np.concatenate([[0], changes]), np.concatenate([changes, [len(best)]])
    first, text = windows[begin], text_of[windows[begin]]
    lead = text_starts[text]
    return text, first - lead, windows[end - 1] + 1 - lead, _hash_windows(words, length)[best[begin]].view(np.int64)


def _bodies(docs: DataFrame, text: str) -> DataFrame:
    """Document, hash of its text, and the text."""
    return docs.where(F.col("doc_id").isNotNull() & (F.col(text) != "")).select(
        F.col("doc_id").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body")
    )


def _doc_fields(rows: DataFrame) -> str:
    return f"doc {rows.schema['doc'].dataType.simpleString()}, text_hash long"


def _repeated_runs(bodies: DataFrame, min_words: int) -> DataFrame:
    """Windows whose run occurs twice or more: ``(doc, text_hash, hits)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            text, first, upto, run = representatives(batch["body"], max(1, min_words // 3), min_words)
            places = [pa.array(first, pa.int32()), pa.array(upto, pa.int32()), pa.array(run, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(text)) for c in DOC), *places], [*DOC, "first", "upto", "run"]
            )

    runs = saved(bodies.mapInArrow(find, f"{_doc_fields(bodies)}, first int, upto int, run long"), "runs")
    # Written first, so that Spark can split a very common run when joining.
    repeated = saved(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    hit = F.struct("first", "upto", "run", "n")
    hits = saved(runs.join(repeated, "run").groupBy(*DOC).agg(F.collect_set(hit).alias("hits")), "hits")
    discard(runs)
    discard(repeated)
    return hits


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    """A row for each run in ``hits``, with the hashes of its windows in order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, text_starts = _words(batch["body"])
            hits = batch["hits"].flatten()
            text = np.repeat(np.arange(len(batch)), batch["hits"].value_lengths().to_numpy())
            first, upto = (hits.field(c).to_numpy() for c in ("first", "upto"))
            lengths = (upto - first).astype(np.int64)
            windows = _hash_windows(words, min_words)[_spread(text_starts[text] + first, lengths)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(pa.array(text)) for c in DOC),
                    *(hits.field(c) for c in ("run", "n", "first")),
                    _lists(windows.view(np.int64), lengths),
                ],
                [*DOC, "run", "n", "first", "windows"],
            )

    return texts.mapInArrow(find, f"{_doc_fields(texts)}, run long, n long, first int, windows array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that hold every part of a run whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        run, part = batch["run"].to_numpy(), batch["part"].to_numpy()
        if held and (held[-1]["run"][-1].as_py(), held[-1]["part"][-1].as_py()) != (run[0], part[0]):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        others = np.flatnonzero((run != run[-1]) | (part != part[-1]))
        cut = others[-1] + 1 if len(others) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _later_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that equal an earlier one of their part, from rows sorted by part and place.

    Of runs dealt over several parts, the first windows follow, with ``run`` and their hashes.
    """
    for rows in _whole_groups(batches):
        run, part, who, first = (rows[c].to_numpy() for c in ("run", "part", "who", "first"))
        windows = rows["windows"].combine_chunks()
        lengths = windows.value_lengths().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(rows)), lengths)
        at, window = _spread(first.astype(np.int64), lengths), windows.flatten().to_numpy()
        group = np.cumsum(np.concatenate([[0], (np.diff(run) != 0) | (np.diff(part) != 0)]))[row]
        order = np.lexsort((window, group))  # equal windows keep the order of their places
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(window[order]) != 0) | (np.diff(group[order]) != 0)
        leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        # Repeated rows of a document share a place.
        later = np.zeros(len(order), bool)
        later[order] = (who[row[order]] != who[row[leader]]) | (at[order] != at[leader])
        counts = np.bincount(row[later], minlength=len(rows))
        hit = np.flatnonzero(counts)
        docs = [rows[c].combine_chunks() for c in DOC]
        none = [pa.nulls(len(hit), pa.int64()), pa.nulls(len(hit), pa.list_(pa.int64()))]
        found = [*(d.take(pa.array(hit)) for d in docs), _lists(at[later].astype(np.int32), counts[hit]), *none]
        yield pa.RecordBatch.from_arrays(found, [*DOC, "at", "run", "windows"])

        first_one = np.zeros(len(order), bool)
        first_one[order[new]] = True
        first_one &= rows["parts"].to_numpy()[row] > 1
        counts = np.bincount(row[first_one], minlength=len(rows))
        hit = np.flatnonzero(counts)
        lists = [_lists(at[first_one].astype(np.int32), counts[hit]), pa.array(run[hit]), _lists(window[first_one], counts[hit])]
        yield pa.RecordBatch.from_arrays([*(d.take(pa.array(hit)) for d in docs), *lists], [*DOC, "at", "run", "windows"])


def _later_windows(windows: DataFrame) -> DataFrame:
    """Windows that equal an earlier one: ``(doc, text_hash, at)``, several in a row."""
    # A very common run is dealt over several parts, each with a first window of its own.
    windows = windows.withColumn("parts", F.ceil(F.col("n") / COMMON_RUN))
    windows = windows.withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
    dealt = windows.withColumn("who", F.xxhash64(*DOC)).repartition("run", "part")
    placed = dealt.sortWithinPartitions("run", "part", *DOC, "first")
    fields = f"{_doc_fields(windows)}, at array<int>, run long, windows array<long>"
    found = saved(placed.mapInArrow(_later_in_parts, fields), "later")
    firsts = found.where("run IS NOT NULL").select(*DOC, "run", F.explode(F.arrays_zip("at", "windows")).alias("of"))
    turn = F.row_number().over(Window.partitionBy("run", "of.windows").orderBy(*DOC, "of.at"))
    between = firsts.withColumn("turn", turn).where("turn > 1").select(*DOC, F.array("of.at").alias("at"))
    return found.where("run IS NULL").select(*DOC, "at").union(between)


def later_copies(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Windows to delete of each document: ``(doc, text_hash, gone)``, their first words in order."""
    bodies = _bodies(docs, text)
    hits = _repeated_runs(bodies, min_words)
    windows = saved(_windows(bodies.join(hits.hint("merge"), DOC), min_words), "windows")
    discard(hits)
    starts = F.sort_array(F.array_distinct(F.flatten(F.collect_list("at"))))
    gone = saved(_later_windows(windows).groupBy(*DOC).agg(starts.alias("gone")), "gone")
    discard(windows)
    return gone


def without_windows(text: bytes, gone: np.ndarray, min_words: int) -> bytes:
    """The text without the windows that begin at the words ``gone``.

    White space inside a passage goes with it, and so does one sign or line end
    next to it, unless that would join two lines.
    """
    starts, ends = _word_places(text)
    apart = np.diff(gone) >= min_words
    firsts, lasts = gone[np.concatenate([[True], apart])], gone[np.concatenate([apart, [True]])] + min_words
    kept, at = [], 0
    for first, last in zip(firsts, lasts):
        kept.append(text[at : starts[first]])
        at = starts[last] if last < len(starts) else len(text)
        space = text[ends[last - 1] : at]
        inside = first > 0 and b"\n" not in text[ends[first - 1] : starts[first]]
        if not (inside and b"\n" in space):
            space = space[2 if space.startswith(b"\r\n") else 1 :]
        kept.append(space)
    left = b"".join([*kept, text[at:]])
    return LAST_SPACE.sub(b"", left) if lasts[-1] == len(starts) and ends[-1] == len(text) else left


def _without(text: Column, gone: Column, min_words: int) -> Column:
    """``without_windows`` of each text that has some."""

    @F.arrow_udf(T.StringType())
    def shorten(text: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array(
            [
                without_windows(t.as_py(), g.values.to_numpy(), min_words).decode() if g.is_valid else None
                for t, g in zip(text.cast(pa.binary()), gone)
            ],
            pa.string(),
        )

    return F.when(gone.isNull(), text).otherwise(shorten(F.when(gone.isNotNull(), text), gone))


def delete_repeated_passages(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows with later copies of repeated passages deleted from their texts.

    A passage is a run of at least ``min_words`` words (parted by white space, of
    whatever kind) and may begin and end inside lines.  The copy in the document of
    smallest id stays.  Columns and rows are those of ``docs``; null and empty texts
    stay as they are, and a text that repeats others throughout becomes empty.
    Repeated rows count as one document and are treated alike.  Rows without an id
    keep their texts and are no one's earlier copy.
    """
    # The deletions grow with the documents, so the two meet by a shuffle at any size.
    gone = later_copies(docs, text, min_words).hint("merge").alias("gone")
    text_hash = spare_name(docs, "text_hash")
    own = docs.withColumn(text_hash, F.xxhash64(text)).alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("gone.doc")) & (F.col(f"own.{text_hash}") == F.col("gone.text_hash"))
    whole = F.col(f"own.{text}")
    shorter = _without(whole, F.col("gone.gone"), min_words)
    columns = [shorter.alias(c) if c.lower() == text.lower() else F.col(f"own.`{c}`") for c in docs.columns]
    return own.join(gone, same, "left").select(*columns)


def drop_repeated_passages(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``delete_repeated_passages`` without the rows of which no word is left.

    Rows that held no word before stay.  A column ``n_chars`` follows its text.
    """
    before = spare_name(docs, "before")
    written = F.coalesce(F.btrim(F.col(text), F.lit(WHITE)) != "", F.lit(False))
    shorter = delete_repeated_passages(docs.withColumn(before, written), text, min_words).where(written | ~F.col(before))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)
