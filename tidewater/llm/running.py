"""Running totals and positions over ordered rows, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import fresh_name

#: Rows that one slice of an order holds on average.
SLICE_ROWS = 10_000


def slices_for(rows: int, slice_rows: int = SLICE_ROWS) -> int:
    return max(1, -(-rows // slice_rows))


def running_total(df: DataFrame, within: list[str], part: Column, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows of the group up to this row, ties included.

    ``part`` cuts each group's order into ranges: rows of a lower part come
    first. Sums are made per part, then a window over the few parts of a group
    says where each begins, so a group of any size is spread over many tasks.
    """
    slot = fresh_name(df, "_slice")
    cut = df.withColumn(slot, part)
    group = [*within, slot]
    sums = cut.groupBy(*group).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*within).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(group)), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    own = F.sum(amount).over(Window.partitionBy(*group).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                             if len(order) == 1 else Window.partitionBy(*group).orderBy(*order))
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(group)]
    joined = cut.withColumn(out, own).join(starts, same, "left")
    return joined.withColumn(out, F.col(out) + F.col("_start")).drop(slot, "_start", *(f"_{i}" for i in range(len(group))))
