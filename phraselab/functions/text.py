"""Column-level text normalisation.

Every function here maps a string ``Column`` to a string ``Column`` with
built-in Spark SQL expressions only, so the work stays inside whole-stage
code generation, filters and column pruning still reach the scan, and no
row ever visits a Python worker.  The one exception is
:func:`fold_ascii_in_batches`, which suits large tables.  Null input gives
null output.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accented lowercase letters and the ASCII letter each folds to, position by
# position (60 pairs).
FOLD_FROM = "àáâãäçćĉḉèéêëẽĝǵĥḧìíîïĩĵḱĺḿñńǹòóôõöṕŕśŝẗùúûüũǘǜṽŵẁẃẅẍýÿŷỳỹźẑ"
FOLD_TO = "aaaaacccceeeeegghhiiiiijklmnnnoooooprsstuuuuuvvvwwwwxyyyyyzz"

_FOLD_TABLE = str.maketrans(FOLD_FROM, FOLD_TO)
# Runs of non-letters, but for the single spaces that folding leaves alone.
_UNFOLDED = " *[^A-Za-z ][^A-Za-z]*|  +"

# White space that surrounds a class value: space, tab, line feed, carriage
# return, vertical tab and form feed.
CLASS_PADDING = " \t\n\r\x0b\x0c"

# A tag: '<', then anything but '<', '>' or a line feed, then '>'.
TAG_PATTERN = r"<[^<>\n]*>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lowercase mapping of every character (no locale rules)."""
    return F.lower(_col(c))


def strip_tags(c: Column | str) -> Column:
    """Delete one-line ``<...>`` tags in one left-to-right pass.

    A tag runs from ``<`` to the next ``>`` with no ``<``, ``>`` or line feed
    in between; a carriage return does not end it and an unclosed ``<``
    stays.  Nothing replaces a deleted tag, so ``a<br>b`` gives ``ab``.
    """
    c = _col(c)
    return F.when(F.contains(c, F.lit("<")), F.regexp_replace(c, TAG_PATTERN, "")).otherwise(c)


def fold_ascii(c: Column | str) -> Column:
    """Fold accented lowercase letters to ASCII, then squeeze non-letters.

    Every maximal run of characters other than ``A-Z``/``a-z`` becomes one
    space and trailing spaces are dropped, so a leading run leaves one space.
    Folding twice equals folding once.
    """
    c = _col(c)
    # Text of one byte a character has no accents to fold.
    plain = F.octet_length(c) == F.char_length(c)
    folded = F.when(plain, c).otherwise(F.translate(c, FOLD_FROM, FOLD_TO))
    return F.rtrim(F.regexp_replace(folded, "[^A-Za-z]+", " "))


@F.arrow_udf(T.StringType())
def _fold_batch(texts: pa.Array) -> pa.Array:
    accented = pc.fill_null(pc.not_equal(pc.binary_length(texts), pc.utf8_length(texts)), False)
    if accented.true_count:
        folded = [t.translate(_FOLD_TABLE) for t in texts.filter(accented).to_pylist()]
        texts = pc.replace_with_mask(texts, accented, pa.array(folded, texts.type))
    return pc.ascii_rtrim(pc.replace_substring_regex(texts, _UNFOLDED, " "), " ")


def fold_ascii_in_batches(c: Column | str) -> Column:
    """What :func:`fold_ascii` gives, from Python workers that fold whole batches of texts."""
    return _fold_batch(_col(c))


def trim_class(c: Column | str) -> Column:
    """A class value with its surrounding white space removed; '' becomes null."""
    trimmed = F.btrim(_col(c), F.lit(CLASS_PADDING))
    return F.when(trimmed != "", trimmed)


def remove_stop_words(name: str, words: Iterable[str]) -> Column:
    """Drop words of ``words`` from the space-separated text in column ``name``.

    Trailing spaces are removed first, then the text is split at every single
    space (so a leading space or a double space gives empty words, which are
    kept), words equal to a stop word are dropped (case-sensitive) and the
    rest are joined with single spaces.  Nothing left gives ''.  The words
    become one SQL ``IN`` list, which Spark looks up as a hash set.
    """
    quoted = "`" + name.replace("`", "``") + "`"
    pieces = f"split(rtrim({quoted}), ' ', -1)"
    stop = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in sorted(set(words)))
    if stop:
        pieces = f"filter({pieces}, w -> w NOT IN ({stop}))"
    return F.expr(f"array_join({pieces}, ' ')")
