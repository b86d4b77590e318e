"""Ranked search against scoring every document, on small invented rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from phraselab.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def every_score(docs, items, k):
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs if doc_id is not None]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(words(text))
    found = []
    for item_id, own in asked.items():
        scores = []
        for doc_id, counts in counted:
            m = 100 - 50 + (50 * counts.total() * n_docs) // max(n_words, 1)
            score = 0
            for w in own & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                score += weight * (1000000000 * counts[w] // (1000 * counts[w] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("coordinates, block_chars", [(1024, 4_000_000), (3, 300)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, coordinates, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    rng = random.Random(4)
    signs = ["wort", "Wort", "ÄRGER", "ärger", "x1", "a-b", "don't", "的", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choice(signs[: rng.randrange(1, 68)]) for _ in range(rng.randrange(40)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "..."), docs[3], docs[3], (None, "w1 w2"), (503, "w5 " * 100_000)]
    docs += [(600 + i, "same words here") for i in range(20)]
    items = [(i, " ".join(rng.choice(signs) for _ in range(rng.randrange(1, 12)))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "unknown"), (43, "same"), (43, "words"), (None, "here w1"), items[0]]
    tables = [
        spark.createDataFrame([(*row, "x") for row in rows], f"{key} long, text string, score string")
        for rows, key in ((docs, "doc_id"), (items, "item_id"))
    ]
    found = lexical_search.rank_documents(*tables, k=7, coordinates=coordinates).collect()
    assert sorted(map(tuple, found), key=str) == every_score(docs, items, 7)


def test_bounds_spare_most_documents():
    rng = np.random.default_rng(1)
    sizes = np.full(2000, 10)
    entries = np.concatenate([rng.choice(500, 10, replace=False) for _ in sizes])
    docs = lexical_search.Documents(np.arange(2000), np.cumsum(sizes) - sizes, sizes, entries, rng.integers(1, 1000, 20_000))
    coordinate = rng.integers(0, 256, 500)
    asked = np.zeros(500, bool)
    asked[:8] = True
    top = lexical_search.TopList(5)
    scored = lexical_search.search(docs, docs.sketches(coordinate, 256)[coordinate[:8]].sum(axis=0), asked, top)
    every = docs.scores(np.arange(2000), asked)
    assert list(top.scores) == sorted(every, reverse=True)[:5] and scored < 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [("q", 1, 1)]
