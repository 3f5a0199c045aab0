"""Bounded samples of labelled rows to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folds(doc_id: str | Column, n: int) -> Column:
    """A row's fold by the CRC-32 of its id as text; null without an id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % n


def sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows of a table of up to ``most``; else about nine tenths of ``most``, the same in every run.

    Rows are chosen by a hash of ``key``. The room left keeps the hash from
    choosing more than ``most``, where a limit would have to pick at random.
    """
    n = rows.count()
    if n <= most:
        return rows
    place = F.xxhash64(F.lit("sample"), key).cast("double") / float(1 << 64) + 0.5
    return rows.where(place < 0.9 * most / n).limit(most)


def sample_each(rows: DataFrame, key: str, label: str, most: int, least: int) -> DataFrame:
    """All rows of a table of up to ``most``; else about nine tenths of ``most``, with rows of every label, the same in every run.

    Each label has all of its rows or about ``least`` of them before the rest is
    dealt by size. With more than ``most / least`` labels, the sample grows with
    their number.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    n = sum(counts.values())
    if n <= most:
        return rows
    rest = max(0.0, 0.9 * most - least * len(counts))
    shares = F.create_map(*(F.lit(v) for name, own in counts.items() for v in (name, least / own + rest / n)))
    place = F.xxhash64(F.lit("sample"), key).cast("double") / float(1 << 64) + 0.5
    return rows.where(place < shares[F.col(label)])
