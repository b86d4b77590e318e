"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselab.session import fresh_path
from phraselab.sources.io import _fs_path

SLICE_CHARS = 4_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The result has a short lineage over durable files, so a lost executor costs
    a reread and never a recomputation with different values.
    """
    path = fresh_path(df.sparkSession, "corpus", label)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out._saved_path = path
    return out


def discard(df: DataFrame) -> None:
    """Delete the files behind a table that ``saved`` returned, once nothing reads it."""
    fs, path = _fs_path(df.sparkSession, df._saved_path)
    fs.delete(path, True)


def spare_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not use yet (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(column: str):
    return F.coalesce(F.col(column), F.lit(""))


def text_slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column (null as empty), a few million characters at a time."""
    part: list[str] = []
    chars = 0
    for value in column:
        part.append(value.as_py() or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def struct_rows(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.StructArray:
    """An Arrow struct column from row tuples."""
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields]
    )


def map_texts(column: pa.Array, row: Callable[[str], tuple], fields: list[tuple[str, pa.DataType]]) -> pa.StructArray:
    """Apply a per-text function to a column and return its results as a struct column."""
    return struct_rows([row(text) for part in text_slices(column) for text in part], fields)
