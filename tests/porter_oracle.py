"""A plain, imperative Porter stemmer used only as a test oracle.

It follows the paper's description step by step, with the two step-2
departures the library documents (``bli -> ble``, ``logi -> log``) and the
"first matching suffix only" rule, so that the native-expression stemmer can
be checked word by word against an independent formulation.
"""

from __future__ import annotations

VOWELS = set("aeiou")


def _is_cons(word: str, i: int) -> bool:
    ch = word[i]
    if ch in VOWELS:
        return False
    if ch == "y":
        return True if i == 0 else not _is_cons(word, i - 1)
    return True


def _measure(stem: str) -> int:
    kinds = ["c" if _is_cons(stem, i) else "v" for i in range(len(stem))]
    m = 0
    for a, b in zip(kinds, kinds[1:]):
        if a == "v" and b == "c":
            m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_cons(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    if n < 3:
        return False
    return (
        _is_cons(word, n - 3)
        and not _is_cons(word, n - 2)
        and _is_cons(word, n - 1)
        and word[-1] not in "wxy"
    )


STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]
STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _first_rule(word: str, rules, min_m: int) -> str:
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if _measure(stem) > min_m else word
    return word


def stem(word: str) -> str:
    w = word
    if len(w) <= 2:
        return w
    # 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-3] + "i"
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            cut = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            cut = w[:-3]
        if cut is not None:
            w = cut
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_cons(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w += "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _first_rule(w, STEP2, 0)
    w = _first_rule(w, STEP3, 0)
    # 4
    for suffix in STEP4:
        if w.endswith(suffix):
            stem_ = w[: len(w) - len(suffix)]
            ok = _measure(stem_) > 1
            if suffix == "ion":
                ok = ok and stem_.endswith(("s", "t"))
            if ok:
                w = stem_
            break
    # 5a
    if w.endswith("e"):
        s = w[:-1]
        m = _measure(s)
        if m > 1 or (m == 1 and not _cvc(s)):
            w = s
    # 5b
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def words_of(text: str) -> list[str]:
    """Maximal runs of BMP letters, lowercased per character, cut to 500."""
    out, cur = [], []
    for ch in text:
        if ch.isalpha() and ord(ch) <= 0xFFFF and _java_letter(ch):
            cur.append(ch)
        else:
            if cur:
                out.append(cur)
            cur = []
    if cur:
        out.append(cur)
    return ["".join(_lower_char(c) for c in w)[:500] for w in out]


def _java_letter(ch: str) -> bool:
    import unicodedata

    return unicodedata.category(ch) in ("Lu", "Ll", "Lt", "Lm", "Lo")


def _lower_char(ch: str) -> str:
    if ch == "İ":
        return "i"
    low = ch.lower()
    return low if len(low) == 1 else ch


def stem_text(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(stem(w) + " " for w in words_of(text))
