"""Secrets left in texts: known formats, and strings too random to be words.

Known formats are found by patterns.  Other candidates are long runs of letters,
digits and a few signs; a window slides over each run while the counts of its
characters, and with them its Shannon entropy, are updated by the one character
that enters and the one that leaves.  Every character class has its own limit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.llm.tables import map_texts

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORDS = ["pass", "secret", "token", "api"]  # one of them begins every assignment
MIN_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS = 16
HEX = re.compile(r"[0-9a-f]+")
MIN_HEX = 32
KINDS = ["assign", "access", "hex", "entropy"]

RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WINDOW = 20
# The least entropy, in bits a character, of a random window of each class.
CLASS_LIMITS = [
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.5),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
]
WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
# Long strings that are public by nature: identifiers, sample values, words joined by signs.
ALLOWED = [
    re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", re.IGNORECASE),
    re.compile(r"[0-9+/_=-]+"),
    re.compile(rf"[-_/+=]*{WORD}(?:[-_/+=]+{WORD})*[-_/+=]*"),
]
# Letters and signs alone are random unless they read as words: stretches between changes of
# case and signs have this many letters on average, and this share of the letters are vowels.
LETTERS = re.compile(r"[A-Za-z+/_=-]+")
STRETCH = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MIN_STRETCH = 3
MIN_VOWELS = 0.2
# Parts between signs that hold one of these are sample values; what stands next to them may be none.
PART = re.compile(r"[A-Za-z0-9]+")
SAMPLE = re.compile(r"example|sample|dummy|placeholder|changeme|x{6}|0123456789|abcdefghij", re.IGNORECASE)

Span = tuple[int, str, int]


def known_secrets(text: str) -> list[Span]:
    """Spans ``(start, kind, end)`` of the known formats, each kind without overlaps."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= MIN_ASSIGNED:
                found.append((m.start(), "assign", m.end()))
    for run in RUN.finditer(text):
        for kind, pattern, least in (("access", ACCESS, MIN_ACCESS), ("hex", HEX, MIN_HEX)):
            for m in pattern.finditer(text, run.start(), run.end()):
                if m.end() - m.start() >= least:
                    found.append((m.start(), kind, m.end()))
    return found


def window_entropies(text: str, window: int = WINDOW) -> Iterator[float]:
    """Shannon entropy of every window of the text, by updates of its character counts."""
    counts: Counter[str] = Counter()
    weighted = 0.0  # sum of count * log2(count)

    def term(n: int) -> float:
        return n * math.log2(n) if n > 1 else 0.0

    for i, entering in enumerate(text):
        n = counts[entering]
        weighted += term(n + 1) - term(n)
        counts[entering] = n + 1
        if i >= window:
            leaving = text[i - window]
            n = counts[leaving]
            weighted += term(n - 1) - term(n)
            counts[leaving] = n - 1
        if i >= window - 1:
            yield math.log2(window) - weighted / window


def reads_as_words(value: str) -> bool:
    """Whether letters and signs look like joined words rather than drawn at random."""
    stretches = STRETCH.findall(value)
    letters = sum(map(len, stretches))
    vowels = sum(map(value.lower().count, "aeiouy"))
    return letters >= MIN_STRETCH * len(stretches) and vowels >= MIN_VOWELS * letters


def _allowed(value: str) -> bool:
    if LETTERS.fullmatch(value):
        return reads_as_words(value)
    return any(a.fullmatch(value) or a.fullmatch(value.strip("+/_=-")) for a in ALLOWED)


def _unexplained(run: re.Match[str], covered: bytearray) -> Iterator[tuple[int, int]]:
    """Stretches of a run outside known secrets and sample values."""
    taken = covered[run.start() : run.end()] or bytearray(len(run[0]))
    if SAMPLE.search(run[0]):
        for part in PART.finditer(run[0]):
            if SAMPLE.search(part[0]):
                taken[part.start() : part.end()] = b"\1" * len(part[0])
    for free in re.finditer(rb"\0+", taken):
        yield run.start() + free.start(), run.start() + free.end()


def random_strings(text: str, known: list[Span]) -> list[Span]:
    """Spans of high entropy that no known secret covers and no allow-list entry explains."""
    found = []
    covered = bytearray(len(text) if known else 0)
    for start, _, end in known:
        covered[start:end] = b"\1" * (end - start)
    for run in RUN.finditer(text):
        if len(run[0]) < WINDOW:
            continue
        for start, end in _unexplained(run, covered):
            value = text[start:end]
            if len(value) < WINDOW or _allowed(value):
                continue
            limit = next(limit for pattern, limit in CLASS_LIMITS if pattern.fullmatch(value))
            hot = [i for i, bits in enumerate(window_entropies(value)) if bits >= limit]
            if hot:
                found.append((start + hot[0], "entropy", start + hot[-1] + WINDOW))
    return found


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def scan_text(text: str) -> tuple[int, int, int, int, str, str]:
    """Counts of each kind, then the known spans and all spans as strings."""
    known = known_secrets(text)
    spans = known + random_strings(text, known)
    kinds = Counter(kind for _, kind, _ in spans)
    return *(kinds[k] for k in KINDS), joined(known), joined(spans)


COUNTS = [f"n_{k}" for k in KINDS]
FIELDS = [(c, pa.int64()) for c in COUNTS] + [("known_spans", pa.string()), ("spans", pa.string())]


@F.arrow_udf(
    T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField(c, T.StringType()) for c in ("known_spans", "spans")]
    )
)
def _scan(text: pa.Array) -> pa.Array:
    return map_texts(text, scan_text, FIELDS)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: secrets of each kind and their places in the text.

    ``known_spans`` and ``spans`` list ``kind:start:end`` in code points.  Null
    and empty texts have none.  Repeated rows are each scanned; other columns
    are ignored.
    """
    return docs.select("doc_id", _scan(F.col(text)).alias("found")).select("doc_id", "found.*")
