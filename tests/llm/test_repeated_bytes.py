"""Removal of repeated byte strings against comparing every string, on small invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from phraselab.llm import repeated_bytes


def expected(texts, length):
    """Removed spans and kept bytes of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        spans = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        yield len(d), spans, bytes(b for b, g in zip(d, gone[1:]) if not g)


def invented(rng, n, signs="abcdefghij é字"):
    return "".join(rng.choice(signs) for _ in range(n))


@pytest.mark.parametrize("length, crowded", [(40, 10_000), (40, 3), (64, 20)])
def test_removed_bytes(spark, length, crowded):
    rng = random.Random(length)
    passages = [invented(rng, n) for n in (length // 2, length, 2 * length, 5 * length)]
    texts = [None, "", "short", "a" * 300, "ab" * 100, invented(rng, length), invented(rng, 3000)]
    for _ in range(150):
        parts = [invented(rng, rng.randrange(80)) for _ in range(rng.randrange(1, 4))]
        texts.append("".join(p + rng.choice(["", *passages]) for p in parts))
    texts += [texts[6], texts[6], passages[3] * 2, passages[2][:-1], "x" + passages[2][1:]]
    exact = "".join(rng.choice("klm") for _ in range(length))
    texts += ["1" + exact + "2", "3" + exact + "4", "5" + exact[1:] + "6"]
    texts += ["ä" * length, "€" * length]
    rows = [(i, t, b"clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data binary, hash int")
    found = repeated_bytes.remove_repeated_bytes(docs, length=length, crowded=crowded).collect()
    found = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found}
    assert len(found) == len(rows)
    for i, own in enumerate(expected(texts, length)):
        assert found[i] == own, i


def test_long_texts_are_cut_without_losing_strings(monkeypatch):
    rng = np.random.default_rng(3)
    text = rng.integers(97, 123, 5000).astype(np.uint8).tobytes()

    def covered(buffer):
        monkeypatch.setattr(repeated_bytes, "BUFFER", buffer)
        for part in repeated_bytes._pieces([text], 50):
            for _, offset, piece in part:
                starts = np.arange(len(piece) - 49)
                core, at, first, last = repeated_bytes.cores(np.frombuffer(piece, np.uint8), starts, 50)
                for c, a, f, l in zip(core, at, first, last):
                    for start in range(f, l + 1):
                        yield start + offset, (c, a + offset)

    whole, pieces = dict(covered(10_000)), list(covered(333))
    assert len(pieces) == len(whole) == 4951 and dict(pieces) == whole


def test_repeated_rows_and_no_rows(spark):
    text = "made up words for the test, long enough to count as a repeated passage"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "x" + text[1:])], "doc_id long, text string")
    found = repeated_bytes.remove_repeated_bytes(docs, length=40).collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, 0, 1]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0
