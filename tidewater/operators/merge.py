"""Merges into current-state and insert-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_scd1(target: DataFrame, source: DataFrame, keys: Sequence[str], version_col: str,
               valid_col: str | None = None) -> DataFrame:
    """Type-1 upsert: the whole new table.

    A source key absent from the target is inserted; a key in both takes the
    whole source row (NULL attributes included) only when its ``version_col``
    is strictly greater, else the target row stays; target keys absent from
    the source stay. Nothing is deleted. The source must hold one row per key
    (``latest_per_key`` output, whose partitioning the check reuses); a second
    one fails the merge. One full outer join then chooses a whole-row struct,
    so attributes are never mixed between versions.

    ``valid_col`` names a boolean source column; a source row where it is not
    true is ignored, exactly as if the source had been filtered first. Folding
    the check into the join keeps an expensive validity expression (one that
    parses documents) from being duplicated into a pushed-down filter.
    """
    keys = list(keys)
    cols = target.columns
    t = target.select(*keys, F.struct(*cols).alias("_t"))
    s_cols = [*keys, F.struct(*[F.col(c) for c in cols]).alias("_s")]
    if valid_col is not None:
        s_cols.append(F.coalesce(F.col(valid_col), F.lit(False)).alias("_sv"))
    s = source.select(*s_cols)
    twice = F.raise_error(F.concat(F.lit("merge source holds a key twice: "), F.to_json(F.struct(*keys))))
    s = s.groupBy(*keys).agg(*(F.any_value(c).alias(c) for c in s.columns if c not in keys), F.count("*").alias("_rows"))
    s = s.where(F.when(F.col("_rows") > 1, twice.cast("boolean")).otherwise(True)).drop("_rows")
    joined = t.join(s, keys, "full_outer")
    usable = F.col("_s").isNotNull() if valid_col is None else F.col("_s").isNotNull() & F.col("_sv")
    newer = F.col("_t").isNull() | (F.col(f"_s.{version_col}") > F.col(f"_t.{version_col}"))
    chosen = F.when(usable & newer, F.col("_s")).otherwise(F.col("_t"))
    out = joined.select(chosen.alias("_row"))
    if valid_col is not None:
        out = out.filter(F.col("_row").isNotNull())
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New rows only: source rows whose key is absent from the target.

    Existing rows never change; several source rows sharing a new key are all
    inserted. Append the result to the target table.
    """
    return source.join(target.select(*keys), list(keys), "left_anti")


def merge_insert_only_table(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The whole table after an insert-only merge (target plus new rows)."""
    return target.unionByName(merge_insert_only(target, source, keys).select(*target.columns))
