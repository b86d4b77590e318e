"""The manifest against a plain recursive computation, on small invented rows."""

from hashlib import sha256

import pytest

from phraselab.llm import manifest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, claim long, tree string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes, children):
    """The root of some digests, and for each of them the siblings on the way there."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            start = at - at % children
            siblings[i].append((nodes[start:at], nodes[at + 1 : start + children]))
            place[i] = at // children
        nodes = [digest("".join(nodes[i : i + children])) for i in range(0, len(nodes), children)]
    return nodes[0], siblings


def expected(rows, children):
    def order(value):
        return (value is not None, value)

    groups = {}
    for row in rows:
        doc_id, text, lang, source, n_chars, claim = row[:6]
        own = (doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, claim, text))
        groups.setdefault(lang, []).append(own)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for own in groups.values():
        own.sort(key=lambda x: (order(x[0]), x[1]))
    climbed = [climb([x[1] for x in groups[lang]], children) for lang in langs]
    root, above = climb([top for top, _ in climbed], children)
    found = []
    for lang, (subroot, siblings), upper in zip(langs, climbed, above):
        for (doc_id, stored, claim), own in zip(groups[lang], siblings):
            path = own + upper
            folded = claim
            for left, right in path:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join(x for left, right in path for x in left + right))
            found.append((doc_id, stored, subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("children, nodes_at_once, n", [(2, 4, 70), (3, 9, 100), (2, 4096, 33), (2, 2, 1), (4, 4, 17)])
def test_digests_and_proofs(spark, children, nodes_at_once, n):
    langs = ["en", "en", "en", "de", None, "", "zz", "é"]
    rows = [(i * 7 % 101, f"text {i}", langs[i * i % 8], "s" if i % 3 else None, i, i + (i % 5 == 0), "x", "y") for i in range(n)]
    if n > 50:  # one group of a single row, nulls, a repeated row and a very long text
        rows += [(500, None, "only", None, None, None, None, None), (None, "", "en", "", 0, 1, "", ""), rows[0]]
        rows += [(501, "ü" * 300_000, "en", "s", 300_000, 300_000, "", "")]
    table = spark.createDataFrame(rows, ROWS)
    found = manifest.prove_rows(table, {"n_chars": "claim"}, children=children, nodes_at_once=nodes_at_once).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, children), key=str)


def test_no_rows(spark):
    assert manifest.prove_rows(spark.createDataFrame([], ROWS)).count() == 0
