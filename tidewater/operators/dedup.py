"""Newest-row-per-key selection (change logs and raw order versions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws
from tidewater.operators.conform import keep_positive


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest on ``order_by`` (in order).

    Written as a ``max`` over a struct whose leading fields are the ordering
    columns, so the choice is an aggregate with a map-side partial step: a
    key holding a large share of the rows is reduced before the shuffle
    instead of landing whole in one window task. NULLs rank lowest; rows
    equal on every column are interchangeable, so repeats count once.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_winner")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c) for c in df.columns])


def state_as_of(log: DataFrame, keys: Sequence[str], time_col: str, at, order_by: Sequence[str]) -> DataFrame:
    """Rebuild the newest row per key among rows with ``time_col <= at``."""
    from tidewater.functions.time import as_of_literal

    return latest_per_key(log.filter(F.col(time_col) <= as_of_literal(at)), keys, order_by)


# Ordering of competing change events: newest time, then greatest payload text.
CHANGE_ORDER = ("event_timestamp", "data")

# Ordering of competing raw order versions: greatest date text, then amount,
# customer and product.
ORDER_VERSION_ORDER = ("order_date", "amount", "customer_id", "product_id")


def latest_changes(log: DataFrame) -> DataFrame:
    """Newest change-log event of each document (raw columns)."""
    return latest_per_key(log, ["document_id"], CHANGE_ORDER)


def dedup_orders(raw: DataFrame) -> DataFrame:
    """One version per raw order id among positive-amount rows.

    The raw id is used as written, so ``ord-1`` and ``ORD-1`` stay apart.
    """
    return latest_per_key(keep_positive(raw), ["id"], ORDER_VERSION_ORDER)


def dedup_orders_normalized(raw: DataFrame) -> DataFrame:
    """One version per normalised order id (trimmed, upper-cased)."""
    with_id = keep_positive(raw).withColumn("order_id", F.upper(trim_ws("id")))
    out = latest_per_key(with_id, ["order_id"], list(ORDER_VERSION_ORDER) + ["id"])
    return out.select("order_id", "id", "customer_id", "product_id", "amount", "order_date")
