"""Saveable ML ``Transformer`` stages for text cleaning and class values.

Each stage keeps all of its state in ``Param``s, so a ``Pipeline`` or
``PipelineModel`` holding it can be saved and loaded with the stock
readers and writers, and copied with ``copy()``.  A stage appends its output
column, or replaces a column of the same name.  The work itself is a single
native column expression, so a chain of stages collapses into one
projection with no shuffle.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselab.functions import stemming, text


class TextStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base for column-to-column text stages.

    Subclasses implement :meth:`column_expr`.  To keep a subclass saveable,
    hold its settings in ``Param``s and keep the class importable.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str | None = None, outputCol: str | None = None):
        return self._set(**self._input_kwargs)

    def setInputCol(self, value: str):
        return self._set(inputCol=value)

    def setOutputCol(self, value: str):
        return self._set(outputCol=value)

    def column_expr(self, c: Column) -> Column:  # pragma: no cover - abstract
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getInputCol()
        if name not in dataset.columns:
            raise ValueError(f"input column {name!r} is missing; columns are {dataset.columns}")
        return dataset.withColumn(self.getOutputCol(), self.column_expr(F.col(name)))


class Lowercase(TextStage):
    """Unicode lowercase of the input column."""

    def column_expr(self, c: Column) -> Column:
        return text.lowercase(c)


class StripTags(TextStage):
    """Delete one-line ``<...>`` tags."""

    def column_expr(self, c: Column) -> Column:
        return text.strip_tags(c)


class FoldAscii(TextStage):
    """Fold accents to ASCII and squeeze every run of non-letters to a space."""

    def column_expr(self, c: Column) -> Column:
        return text.fold_ascii(c)


class FoldAsciiInBatches(FoldAscii):
    """The same folding over whole batches of texts; needs Python workers."""

    def column_expr(self, c: Column) -> Column:
        return text.fold_ascii_in_batches(c)


class RemoveStopWords(TextStage):
    """Drop the stop words (case-sensitive) from space-separated text."""

    stopWords = Param(
        Params._dummy(), "stopWords", "words to remove, matched exactly", typeConverter=TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, stopWords: list[str] | None = None):
        super(TextStage, self).__init__()
        self._setDefault(stopWords=[])
        self._set(**self._input_kwargs)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)

    def column_expr(self, c: Column) -> Column:
        return text.remove_stop_words(self.getInputCol(), self.getStopWords())


class PorterStem(TextStage):
    """Replace every word with its Porter stem, each stem followed by a space."""

    def column_expr(self, c: Column) -> Column:
        return stemming.stem_text(c)


class PorterStemByWord(PorterStem):
    """The same stems, each distinct word stemmed once; needs Python workers."""

    def column_expr(self, c: Column) -> Column:
        return stemming.stem_text_by_word(c)


class ExpressionStage(TextStage):
    """A user's own column transform, given as a Spark SQL expression.

    ``expression`` refers to the input column as ``{input}``, for example
    ``"regexp_replace({input}, '\\\\s+', ' ')"``.  The expression is a plain
    string ``Param``, so the stage saves and loads like any other; for
    logic that needs code, subclass :class:`TextStage` instead.
    """

    expression = Param(
        Params._dummy(), "expression", "SQL expression over {input}", typeConverter=TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, expression: str | None = None):
        super(TextStage, self).__init__()
        self._set(**self._input_kwargs)

    def column_expr(self, c: Column) -> Column:
        quoted = "`" + self.getInputCol().replace("`", "``") + "`"
        return F.expr(self.getOrDefault(self.expression).replace("{input}", quoted))


class ClassValues(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Map a class index column back to the class value it stands for."""

    labels = Param(
        Params._dummy(), "labels", "class value of index 0, 1, ...", typeConverter=TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, labels: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getLabels(self) -> list[str]:
        return self.getOrDefault(self.labels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = F.array(*[F.lit(v) for v in self.getLabels()])
        index = F.col(self.getInputCol()).cast("int")
        return dataset.withColumn(self.getOutputCol(), F.get(values, index))


# Column names of the cleaning chain, in order.
CLEAN_COLUMNS = [
    "coluna_min",
    "coluna_sem_tags",
    "coluna_sem_cod_asc_desnec",
    "coluna_sem_stop",
    "coluna_stemmer",
]


def cleaning_stages(
    input_col: str = "phrase", stop_words: list[str] | None = None, by_word: bool = False
) -> list[TextStage]:
    """The cleaning chain: lowercase, strip tags, fold, fold again, stem.

    ``by_word`` folds whole batches of texts and stems each distinct word
    once, which suits large tables.

    The fourth stage writes ``coluna_sem_stop``.  By default it is a second
    accent fold, which leaves its input unchanged, so no stop words are
    removed; passing ``stop_words`` makes it a stop-word removal instead.
    """
    names = CLEAN_COLUMNS
    fold = FoldAsciiInBatches if by_word else FoldAscii
    fourth = (
        fold(inputCol=names[2], outputCol=names[3])
        if stop_words is None
        else RemoveStopWords(inputCol=names[2], outputCol=names[3], stopWords=list(stop_words))
    )
    return [
        Lowercase(inputCol=input_col, outputCol=names[0]),
        StripTags(inputCol=names[0], outputCol=names[1]),
        fold(inputCol=names[1], outputCol=names[2]),
        fourth,
        (PorterStemByWord if by_word else PorterStem)(inputCol=names[3], outputCol=names[4]),
    ]


class CleanText(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The whole cleaning chain as one saveable stage.

    Adds the five columns of :func:`cleaning_stages` and, when
    ``tokenTextCol`` is set, that column holding ``coluna_stemmer`` with null
    taken as '' (ready for a tokenizer).  It computes exactly what the five
    separate stages compute; inside a saved model one stage saves and loads
    faster than five.
    """

    stopWords = Param(
        Params._dummy(), "stopWords", "words to remove before stemming; unset keeps the second fold",
        typeConverter=TypeConverters.toListString,
    )
    tokenTextCol = Param(
        Params._dummy(), "tokenTextCol", "column for the stemmed text with null as ''", typeConverter=TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, stopWords: list[str] | None = None, tokenTextCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.stopWords) if self.isSet(self.stopWords) else None
        out = dataset
        for stage in cleaning_stages(self.getInputCol(), words, by_word=True):
            out = stage.transform(out)
        if self.isSet(self.tokenTextCol):
            out = out.withColumn(self.getOrDefault(self.tokenTextCol), F.coalesce(F.col(CLEAN_COLUMNS[-1]), F.lit("")))
        return out
