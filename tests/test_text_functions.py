"""Hand-traced text cases, properties, and the stemmer against a plain oracle."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phraselab.functions import stemming, text
from phraselab.operators.features import tokenize
from phraselab.plans.classifier import clean
from tests import porter_oracle

CASES = json.loads(
    r"""
{
  "lowercase": [["ÉCOLE Ab1", "école ab1"], [null, null]],
  "strip_tags": [
    ["<b>good</b> film", "good film"], ["a<br>b", "ab"], ["a<b<c>d>e", "a<bd>e"],
    ["a<b\nc>d", "a<b\nc>d"], ["a<b\rc>d", "ad"], ["1 < 2 and 3 > 2", "1  2"], ["x<>y", "xy"],
    ["open <b", "open <b"], ["<script>f()</script>&amp;", "f()&amp;"], [null, null]
  ],
  "fold_ascii": [
    ["ação, café!", "acao cafe"], ["12 cats", " cats"], ["don't", "don t"], ["École", " cole"],
    ["straße", "stra e"], ["ǘǜ", "vv"], ["éte", "e te"], ["a\t\nB", "a B"], ["123 ...", ""],
    ["", ""], [null, null]
  ],
  "remove_stop_words": [
    ["the film is a hit", "film hit"], ["The film", "The film"], [" the film", " film"],
    ["good  good ", "good  good"], [" the", ""], ["", ""], ["the a", ""], ["  ", ""], [null, null]
  ],
  "stem_corpus": [["Cats, ponies!", "cat poni "], ["don't", "don t "], ["123", ""], [null, null]],
  "tokenize": [["", [""]], [" ", []], ["Good film ", ["good", "film"]], [" a  b", ["", "a", "", "b"]]]
}
"""
)

STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "was": "wa",
    "feed": "feed", "agreed": "agre", "disabled": "disabl", "matting": "mat", "mating": "mate",
    "milling": "mill", "meetings": "meet", "happy": "happi", "sky": "sky", "relational": "relat",
    "generalizations": "gener", "hopeful": "hope", "adoption": "adopt", "controlling": "control",
    "element": "element", "rational": "ration", "possibly": "possibl", "analogy": "analog", "is": "is",
}


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.o for r in df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()]


@pytest.mark.parametrize(
    "name,fn",
    [
        ("lowercase", text.lowercase),
        ("strip_tags", text.strip_tags),
        ("fold_ascii", text.fold_ascii),
        ("remove_stop_words", lambda _: text.remove_stop_words("t", ["the", "a", "is"])),
        ("stem_corpus", stemming.stem_text),
    ],
)
def test_traced_cases(spark, name, fn):
    inputs = [case[0] for case in CASES[name]]
    expected = [case[1] for case in CASES[name]]
    assert _apply(spark, fn, inputs) == expected


def test_tokenize_cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES["tokenize"])]
    df = tokenize(spark.createDataFrame(rows, "i int, t string"), "t", "words")
    got = [r.words for r in df.orderBy("i").collect()]
    assert got == [c[1] for c in CASES["tokenize"]]


def test_stem_table(spark):
    words = list(STEMS)
    assert _apply(spark, stemming.stem_text, words) == [STEMS[w] + " " for w in words]


def test_word_cut_to_500_chars(spark):
    assert _apply(spark, stemming.stem_text, ["x" * 501]) == ["x" * 500 + " "]


def test_clean_chain_example(spark):
    df = spark.createDataFrame([("<b>The Movies</b> were AMAZING, café!",), (None,)], "phrase string")
    rows = clean(df).collect()
    assert rows[0].coluna_stemmer == "the movi were amaz cafe "
    assert rows[0].coluna_sem_stop == rows[0].coluna_sem_cod_asc_desnec
    assert all(rows[1][c] is None for c in rows[1].asDict() if c != "phrase")


def test_stemmer_matches_plain_oracle_on_corpus(spark, sf001):
    """Every phrase of the small corpus, odd rows included, stems as the oracle does."""
    df = spark.read.parquet(f"{sf001}/phrases.parquet").select("phrase")
    rows = df.select("phrase", stemming.stem_text("phrase").alias("s")).collect()
    bad = [r.phrase for r in rows if porter_oracle.stem_text(r.phrase) != r.s]
    assert bad == []


def test_stemmer_on_odd_table(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "phrases.parquet")
    rows = spark.read.parquet(odd).select("phrase", stemming.stem_text("phrase").alias("s")).collect()
    assert [r.phrase for r in rows if porter_oracle.stem_text(r.phrase) != r.s] == []


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aeiouybcdlmnrstgzwxYéàü IİΣ<>-'", max_size=25), min_size=1, max_size=8))
def test_stemmer_random_words(spark, words):
    got = _apply(spark, stemming.stem_text, words)
    assert got == [porter_oracle.stem_text(w) for w in words]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8))
def test_fold_is_idempotent_and_ascii(spark, values):
    once = _apply(spark, text.fold_ascii, values)
    twice = _apply(spark, text.fold_ascii, once)
    assert once == twice
    assert all(all(ch == " " or ("a" <= ch.lower() <= "z" and ch.isascii()) for ch in v) for v in once)


def _strip_tags_scan(s):
    """Left-to-right scanner for one-line tags (test oracle)."""
    out, i = [], 0
    while i < len(s):
        if s[i] == "<":
            j = i + 1
            while j < len(s) and s[j] not in "<>\n":
                j += 1
            if j < len(s) and s[j] == ">":
                i = j + 1
                continue
        out.append(s[i])
        i += 1
    return "".join(out)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab<>\n\r ", max_size=20), min_size=1, max_size=8))
def test_strip_tags_matches_scanner(spark, values):
    assert _apply(spark, text.strip_tags, values) == [_strip_tags_scan(v) for v in values]


def test_long_stop_list(spark):
    words = [f"w{i}" for i in range(60_000)] + ["it's", "back\\slash", 'quo"te']
    df = spark.createDataFrame([("keep w7 it's back\\slash w59999 quo\"te W7",)], "t string")
    assert df.select(text.remove_stop_words("t", words)).first()[0] == "keep W7"


def test_stems_by_word_equal_stems_of_whole_texts(spark):
    values = [None, "", "  ", "12 !", "Running runs by", "yes syzygy yyy, ay", "a" * 600 + "ing", "École naïve İs", "running running"]
    assert _apply(spark, stemming.stem_text_by_word, values) == _apply(spark, stemming.stem_text, values)


def test_folding_in_batches_equals_folding_each_text(spark):
    values = [text_ for text_, _ in CASES["fold_ascii"]]
    values += [" ", "  x", "a  b", "a  - b", "a -  b ", "  --  ", "naïve \U0001f600 ſ K façade", "a b", "\n", "x\x00y"]
    assert _apply(spark, text.fold_ascii_in_batches, values) == _apply(spark, text.fold_ascii, values)


def test_stems_by_word_take_text_as_written(spark):
    values = ["It's a_b, PONIES;cats", "École İstanbul ΟΔΟΣ 12ties", "a\U00010400b  was\tgoing", "x" * 600 + "-ponies"]
    assert _apply(spark, stemming.stem_text_by_word, values) == _apply(spark, stemming.stem_text, values)
