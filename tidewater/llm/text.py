"""Byte-level words and the bridge from Spark columns to per-text Python code.

Texts travel to Python as UTF-8 bytes in Arrow batches: ``bytes.split`` and
``bytes.translate`` find words without decoding, and other columns of a row
never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import ensure_importable

#: ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; the rest parts words.
_PLAIN = bytes(b if b >= 0x80 else ord(c.lower()) if (c := chr(b)).isalnum() else 0x20 for b in range(256))


def plain_words(raw: bytes | None) -> list[bytes]:
    """Runs of digits, letters (A-Z lower-cased) and non-ASCII characters; none for null."""
    return raw.translate(_PLAIN).split() if raw else []


def spaced_words(raw: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space (space, tab to carriage return)."""
    return raw.split() if raw else []


def analyser(spark: SparkSession, analyse: Callable[..., tuple], schema: str, as_bytes: bool = True) -> Callable[..., Column]:
    """A column function that runs ``analyse`` on each row's text (as bytes) and returns its tuple as a struct.

    Further columns, if given, are further arguments, with their own types;
    without ``as_bytes``, the first one has its own type too.

    It counts as non-deterministic, so that Spark neither repeats it for each
    field read from the struct nor moves it below a filter.
    """
    ensure_importable(spark)
    types = _arrow_type(schema)

    def answer(*columns: pa.Array) -> pa.Array:
        rows = [analyse(*(v.as_py() for v in values)) for values in zip(*columns)]
        answers = list(zip(*rows)) or [()] * types.num_fields
        return pa.StructArray.from_arrays([pa.array(v, field.type) for v, field in zip(answers, types)], fields=list(types))

    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(answer, texts)

    def of_rows(rows: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return (answer(*columns) for columns in rows)

    def call(text: str | Column, *more: str | Column) -> Column:
        raw = F.col(text) if isinstance(text, str) else text
        raw = raw.cast("binary") if as_bytes else raw
        return F.arrow_udf(of_rows if more else of_texts, schema).asNondeterministic()(raw, *more)

    return call


def _arrow_type(schema: str) -> pa.StructType:
    from pyspark.sql.pandas.types import to_arrow_schema

    return pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
