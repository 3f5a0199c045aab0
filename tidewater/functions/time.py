"""Timestamps: ISO instants, the raw order date format, run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that names one instant: date, time and zone.
INSTANT = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:?\d{2})$"
# Raw order dates as written by the upload files.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_of_literal(as_of: str | dt.datetime | Column) -> Column:
    """The run timestamp as a literal, fixed once per run (never the wall clock).

    A Column is passed through, so rules can be evaluated at a per-row run time.
    """
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp")


def parse_instant(col: Column | str) -> Column:
    """RFC 3339 / ISO-8601 text with a zone (Z or offset) to a timestamp.

    Fractions beyond microseconds are dropped; any other text, a bare time or
    year included, is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INSTANT), c.try_cast("timestamp"))


def parse_order_time(col: Column | str, on_error: str = "fail") -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text to a timestamp.

    ``on_error="fail"`` aborts the query on text that does not parse (the
    load must not silently lose orders); ``"null"`` yields NULL instead.
    """
    from tidewater.functions.text import trim_ws

    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(trim_ws(c), F.lit(ORDER_TIME_FORMAT))
    if on_error == "null":
        return parsed
    unparseable = F.raise_error(F.concat(F.lit("unparseable order date: "), c)).cast("timestamp")
    return F.coalesce(parsed, F.when(c.isNotNull(), unparseable))  # parses each text once


def landing_day(col: Column | str) -> Column:
    """UTC day of a timestamp as ``yyyyMMdd`` text (landing folder name)."""
    return F.date_format(col, "yyyyMMdd")


def landing_stamp(col: Column | str) -> Column:
    """UTC time to the second as ``yyyyMMdd_HHmmss`` text (landing file name)."""
    return F.date_format(col, "yyyyMMdd_HHmmss")
