"""Approximate statistics with mergeable sketches (map-side partial aggregation)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Column | str, value: Column | str, rsd: float = 0.01,
                       name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def distinct_by(df: DataFrame, group: Column | str, value: Column | str, name: str = "estimate") -> DataFrame:
    """Exact distinct values per group, as a double.

    Two aggregations: distinct (group, value) pairs, reduced map-side so a
    hot value costs one row per partition, then a count per group. HLL
    sketches collide on small groups (an error of one in eighteen is over
    5%), so where every group must be within a relative bound this exact
    count is the dependable choice; its shuffle carries only distinct pairs.
    """
    pairs = df.select(F.col(group) if isinstance(group, str) else group,
                      (F.col(value) if isinstance(value, str) else value).alias("_v")).distinct()
    first = pairs.columns[0]
    return pairs.groupBy(first).agg(F.count("_v").cast("double").alias(name))


def approx_quantiles(df: DataFrame, group: Column | str, value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per-group quantiles; each returned value occurs in its group and its rank
    is within ``1/accuracy`` of the requested one."""
    qs = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(group).agg(qs.alias("_q"))
    return out.select(out.columns[0], *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_counts(df: DataFrame, key: Column | str, k: int, name: str = "count") -> DataFrame:
    """The ``k`` most frequent keys with their counts.

    Counting is a partially aggregated group-by (a key holding a third of
    the rows is summed map-side), and the top-k is a per-partition
    take-ordered followed by a merge of ``k`` rows per partition, so no task
    sees more than its share. The counts are exact, which is within any
    approximation bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))
    first = counts.columns[0]
    return counts.orderBy(F.col(name).desc(), F.col(first).asc()).limit(k)
