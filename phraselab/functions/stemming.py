"""Porter stemming as native Spark expressions.

The algorithm is Porter's suffix stripper ("An algorithm for suffix
stripping", Program 14(3), 1980), steps 1a to 5b, with two departures in
step 2: ``bli -> ble`` replaces ``abli -> able`` and ``logi -> log`` is added.
In every step only the first suffix that matches is tried, even when its
condition then fails.

Design: the words of a text are joined by single spaces and the whole text is
reversed, so that every suffix stands right behind a space.  Each step is then
one or a few regular expression replacements over the text, which compiled
code runs one after another: a rule is tried once a word, and the condition on
the rest of the word is a look ahead.  The work is a pure per-row map: no
shuffle, no Python worker, and it scales with the length of the text.

Porter's conditions need to know which ``y`` is a consonant (one at the start
of a word or after a vowel).  Such ``y`` are rewritten to ``Y`` before the
steps, so that the measure *m*, "contains a vowel" and "ends cvc" become
plain regular expressions with vowels ``[aeiouy]``.  Replacements never
introduce a ``y`` and only touch the end of a word, so the marks stay valid;
``Y`` is turned back into ``y`` at the end.  Words of one or two letters are
left alone; they carry a ``0`` sentinel (never part of a word) through the
steps so that no suffix rule can fire on them.

:func:`stem_text` runs the steps over every text.  Large tables repeat most of
their words, so :func:`stem_text_by_word` runs the same rules once a word and
task instead, and looks the other occurrences up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A letter is any Unicode letter in the Basic Multilingual Plane; letters
# outside it separate words, as UTF-16 based scanners see them.
WORD_PATTERN = r"[\p{L}&&[\x{0}-\x{FFFF}]]+"
MAX_WORD_CHARS = 500
# Words whose stems a Python worker remembers; others are stemmed again.
REMEMBERED_WORDS = 1 << 18

_SHORT = "0"

# Step 2 rules (suffix, replacement), applied when the stem has m > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]
# Step 3 rules (suffix, replacement), applied when the stem has m > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Step 4 suffixes, dropped when the stem has m > 1 ("ion" also needs the stem
# to end in s or t).
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


# Conditions on what stands before a suffix, read from its end to its start.
_HAS_VOWEL = "[^aeiouy ]*+[aeiouy]"
_M_GT0 = "[aeiouy]*+[^aeiouy ]++[aeiouy]"
_M_GT1 = "[aeiouy]*+[^aeiouy ]++[aeiouy]++[^aeiouy ]++[aeiouy]"
# m = 1 and the end is consonant, vowel, consonant (not w, x or y).
_SHORT_CVC = "[^aeiouywxY ][aeiouy][^aeiouy ]++ "


def _rules(rules: list[tuple[str, str]], condition: str) -> list[tuple[str, str]]:
    """Replacements for suffix rules: the first matching suffix wins, and it is
    replaced only if ``condition`` holds for what stands before it.

    Rules that put the same letters behind the part they keep share one pattern.
    """
    by_added: dict[str, list[str]] = {}
    for i, (suffix, repl) in enumerate(rules):
        kept = len(os.path.commonprefix([suffix, repl]))
        cut = len(suffix) - kept
        earlier = "".join(f"(?!{s[::-1][cut:]})" for s, _ in rules[:i] if s.endswith(suffix))
        before = "(?=[st])" + condition if suffix == "ion" else condition
        pattern = f"{suffix[kept:][::-1]}{earlier}(?={suffix[:kept][::-1]}{before})"
        by_added.setdefault(repl[kept:], []).append(pattern)
    # Letters are added first: no rule that only cuts applies to what they give.
    return [(f" (?:{'|'.join(patterns)})", " " + added[::-1]) for added, patterns in sorted(by_added.items(), reverse=True)]


# (pattern, replacement) of every step over the reversed text, in order.
_STEPS = [
    (" (?=[^ ]{1,2} )", " " + _SHORT),
    # 1a
    (" (?:se(?=ss|i)|s(?!s))", " "),
    # 1b: "eed" -> "ee"; "ed" and "ing" leave a "1" where the end is to be tidied.
    (f" d(?=ee{_M_GT0})", " "),
    (f" (?:de(?!e)|gni)(?={_HAS_VOWEL})", " 1"),
    (" 1(?=ta|lb|zi)", " e"),
    (r" 1(?:([^aeiouylsz ])(?=\1)|Y(?=y))", " "),
    (f" 1(?={_SHORT_CVC})", " e"),
    (" 1", " "),
    # 1c
    (f" [yY](?={_HAS_VOWEL})", " i"),
    *_rules(STEP2_RULES, _M_GT0),
    *_rules(STEP3_RULES, _M_GT0),
    *_rules([(suffix, "") for suffix in STEP4_SUFFIXES], _M_GT1),
    # 5a, 5b
    (f" e(?={_M_GT0})(?!{_SHORT_CVC})", " "),
    (f" l(?=l)(?={_M_GT1})", " "),
]


def _replace(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def _lower(c: Column) -> Column:
    """Lowercase per character (U+0130 and capital sigma mapped as single characters)."""
    return F.lower(_replace(_replace(c, "İ", "i"), "Σ", "σ"))


def _stem_joined(words: Column) -> Column:
    """Stems of words joined by single spaces, each stem followed by one space.

    The steps stand in a lambda over one text: as part of the surrounding
    generated method they would make it too long for the JVM to compile.
    """
    return F.element_at(F.transform(F.array(words), _run_steps), 1)


def _run_steps(words: Column) -> Column:
    out = F.concat(F.lit(" "), _lower(words), F.lit(" "))
    out = F.regexp_replace(out, f"( [^ ]{{{MAX_WORD_CHARS}}})[^ ]+", "$1")
    out = _replace(F.regexp_replace(out, "y(?<=[aeiou ]y)", "Y"), "yy", "yY")
    out = F.reverse(out)
    for pattern, replacement in _STEPS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.ltrim(_replace(_replace(F.reverse(out), "Y", "y"), _SHORT, ""))


def extract_words(c: Column | str) -> Column:
    """Maximal runs of BMP letters of a text, as written (not lowercased)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def normalise_words(words: Column) -> Column:
    """Lowercase every word character by character and cut it to 500 chars."""
    return F.transform(words, lambda w: _lower(w).substr(1, MAX_WORD_CHARS))


def stem_word(word: Column) -> Column:
    """Porter stem of a single raw word column (for word tables)."""
    return F.rtrim(_stem_joined(word))


def stem_text(c: Column | str) -> Column:
    """Replace every word of a text with its Porter stem (null stays null)."""
    return _stem_joined(F.array_join(extract_words(c), " "))


@lru_cache(maxsize=1)
def _compiled_steps() -> list[tuple[re.Pattern, str]]:
    return [(re.compile(pattern), replacement) for pattern, replacement in _STEPS]


@lru_cache(maxsize=REMEMBERED_WORDS)
def _stem_of(word: str) -> str:
    """The stem of one lowercase word of at most 500 characters, followed by a space."""
    out = re.sub("y(?<=[aeiou ]y)", "Y", f" {word} ").replace("yy", "yY")[::-1]
    for pattern, replacement in _compiled_steps():
        out = pattern.sub(replacement, out)
    return out[::-1].replace("Y", "y").replace(_SHORT, "").lstrip(" ")


def _stems_in(piece: str) -> str:
    """The stems of the words in a piece of text, each followed by a space."""
    if not piece.isalpha() or not piece.isascii():
        piece = "".join(c if c.isalpha() and c <= "\uffff" else " " for c in piece)
        piece = piece.replace("İ", "i").replace("Σ", "σ")
    return "".join([_stem_of(word[:MAX_WORD_CHARS]) for word in piece.lower().split()])


@F.arrow_udf(T.StringType())
def _stem_words(texts: pa.Array) -> pa.Array:
    """Stems of whole texts; each distinct piece between spaces is stemmed once."""
    pieces = pc.split_pattern(pc.fill_null(texts, ""), " ")
    encoded = pieces.flatten().dictionary_encode()
    stems = pa.array([_stems_in(piece) for piece in encoded.dictionary.to_pylist()], pa.string())
    joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, stems.take(encoded.indices)), "")
    return pc.if_else(pc.is_null(texts), pa.scalar(None, pa.string()), joined)


def stem_text_by_word(c: Column | str) -> Column:
    """What :func:`stem_text` gives, with every distinct word of a batch stemmed once.

    Only texts beyond ASCII need Spark's own notion of a letter to find their words.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.octet_length(c) == F.char_length(c)
    return _stem_words(F.when(plain, c).otherwise(_lower(F.array_join(extract_words(c), " "))))
