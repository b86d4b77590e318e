"""Document quality rules, and verdicts on whole hosts drawn from them.

Every document is measured by a few counts over its whole text.  Rule failures
are then added up per host; a host's failure rate is shrunk towards the rate of
the whole corpus by a beta prior that is itself estimated from the hosts, so a
host with three documents is not judged like one with a million.  A host is
rejected when most of its documents fail and its odds of failure are far above those
of the corpus; the verdict is joined back.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.llm.tables import map_texts, saved, spare_name

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MOST = 0.5  # of a host's documents must fail before the host is rejected
FAR_ABOVE = 4.0  # times the corpus's odds of failure
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class HostPrior(NamedTuple):
    """Beta prior of a host's failure rate."""

    failures: float
    passes: float

    @property
    def limit(self) -> float:
        """The failure rate above which a host is rejected."""
        odds = FAR_ABOVE * self.failures / self.passes
        return max(MOST, odds / (1 + odds))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more.

    Words are numbered, then numbers of neighbouring stretches are paired and
    renumbered until they stand for whole windows; equal numbers are equal words.
    """
    n = len(words)
    if n <= window:
        return 0
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    single = np.fromiter(map(number.__getitem__, words), np.int64, n)
    if len(number) == n:
        return 0
    stretch, length = single, 1
    while length < window:
        step = min(length, window - length)
        left = n - length - step + 1
        joined = stretch[:left] * n + stretch[step : step + left]
        _, stretch, counts = np.unique(joined, return_inverse=True, return_counts=True)
        length += step
    starts = np.flatnonzero(counts[stretch] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = data.split(b"\n")
    seen: set[bytes] = set()
    repeats = 0
    for line in lines:
        if line in seen:
            repeats += bool(line.strip())
        else:
            seen.add(line)
    return repeats


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts of one text, in the order of ``COUNTS``; words end at ASCII white space."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, repeated_lines(data), repeated_words(words)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(text: pa.Array) -> pa.Array:
    return map_texts(text, text_counts, [(c, pa.int64()) for c in COUNTS])


def fails_base_rules(counts: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def fit_prior(hosts: DataFrame) -> HostPrior:
    """Beta prior of the failure rate, by moments over ``(n, failed)`` of all hosts.

    The hosts are summed to one row; the spread of their rates beyond what
    chance explains sets how strongly small hosts are pulled to the mean.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    s = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(n).alias("n"),
        F.sum(failed).alias("failed"),
        F.sum(n * n).alias("nn"),
        F.sum(failed * failed / n).alias("ff"),
    ).first()
    if not s["n"]:
        return HostPrior(1.0, 1.0)
    mean = (s["failed"] + 0.5) / (s["n"] + 1)
    chance = mean * (1 - mean)
    between = s["ff"] - 2 * mean * s["failed"] + mean * mean * s["n"] - (s["hosts"] - 1) * chance
    room = (s["n"] - s["nn"] / s["n"] - (s["hosts"] - 1)) * chance
    spread = min(0.5, max(0.001, between / room)) if room > 0 else 0.1
    strength = 1 / spread - 1
    return HostPrior(mean * strength, (1 - mean) * strength)


def rejected_hosts(measured: DataFrame) -> DataFrame:
    """Hosts whose shrunk failure rate exceeds the prior's limit, from ``(host, base_failed)`` rows.

    Rows without a host are judged by their own rules only.
    """
    hosts = (
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    )
    prior = fit_prior(hosts)
    rate = (F.col("failed") + prior.failures) / (F.col("n") + prior.failures + prior.passes)
    rates = hosts.select("host", rate.alias("host_failure_rate"))
    return saved(rates.where(F.col("host_failure_rate") > prior.limit), "rejected_hosts")


def measure(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``host``, the counts and ``base_failed`` of every row, next to its ``doc_id``."""
    counts = F.col("counts")
    return (
        docs.select("doc_id", F.col(host).alias("host"), _counts(F.col(text)).alias("counts"))
        .select("doc_id", "host", "counts.*", fails_base_rules(counts).alias("base_failed"))
    )


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, and whether it is kept.

    A document is kept when it passes the base rules and its host is not
    rejected.  Null and empty texts have no words and fail.  Repeated rows are
    judged, and counted for their host, one by one.  Other columns are ignored.
    """
    measured = saved(measure(docs, text, host), "measured")
    bad = rejected_hosts(measured)
    return measured.join(bad, "host", "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.col("host_failure_rate").isNull()).alias("kept"),
        "host",
        "host_failure_rate",
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows, with all their columns, that ``judge_documents`` keeps.

    Texts are measured again instead of being shuffled to their verdicts.
    """
    bad = rejected_hosts(saved(measure(docs, text, host).select("host", "base_failed"), "measured"))
    counts, bad_host = spare_name(docs, "counts"), spare_name(docs, "bad_host")
    bad = bad.select(F.col("host").alias(bad_host))
    good = docs.withColumn(counts, _counts(F.col(text))).where(~fails_base_rules(F.col(counts))).drop(counts)
    return good.join(bad, good[host] == bad[bad_host], "left_anti")
