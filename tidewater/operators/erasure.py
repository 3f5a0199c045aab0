"""Erasing the personal data of customers who were deleted at the source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import canonical_json
from tidewater.operators.dedup import latest_changes

#: Document id of events whose subject names no document.
NO_DOCUMENT = "unknown"


def is_delete(data: str = "data") -> Column:
    """Whether a document's new state is the empty object, which a delete leaves."""
    return F.coalesce(canonical_json(data) == "{}", F.lit(False))


def deleted_customers(log: DataFrame) -> DataFrame:
    """Ids (``customer_id``) whose newest event is a delete; customers written again since are not among them."""
    return latest_changes(log).where(is_delete() & (F.col("document_id") != NO_DOCUMENT)).select(F.col("document_id").alias("customer_id"))


@dataclass(frozen=True)
class Holding:
    """Where a table keeps customers' data: rows with the customer's id in ``key`` for which ``holds`` is true.

    Their column ``empties`` becomes null; without one, the rows are removed.
    """

    key: str
    holds: Column
    empties: str | None = None


def holdings() -> dict[str, Holding]:
    """The platform's tables with data of customers that outlives a delete."""
    return {
        "customer_changes": Holding("document_id", F.col("data").isNotNull() & ~is_delete(), "data"),
        "customer_state": Holding("customer_id", F.lit(True)),
        "rejections": Holding("record_key", (F.col("table_name") == "customers") & F.col("rejected_payload").isNotNull(), "rejected_payload"),
    }


def erase(rows: DataFrame, holding: Holding, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without the customers' data, and ``rows_erased`` for each customer who had any in it."""
    gone = customers.select(F.col("customer_id").alias("_gone"))
    on = rows[holding.key] == gone["_gone"]
    counts = rows.where(holding.holds).join(gone, on, "left_semi").groupBy(F.col(holding.key).alias("customer_id")).agg(F.count("*").alias("rows_erased"))
    if holding.empties is None:
        return rows.join(gone, on & holding.holds, "left_anti"), counts
    kept = F.when(~(F.col("_gone").isNotNull() & holding.holds), F.col(holding.empties)).alias(holding.empties)
    return rows.join(gone, on, "left").select(*(kept if c == holding.empties else rows[c] for c in rows.columns)), counts
