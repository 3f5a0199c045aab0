"""What became of every raw order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws
from tidewater.functions.time import parse_order_time
from tidewater.operators.dedup import dedup_orders
from tidewater.schemas import RAW_ORDERS


def order_outcomes(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """``month``, ``outcome``, ``lines`` and ``amount``: each raw line counts once, under the first outcome that applies.

    ``not_positive``: the amount is not above 0. ``superseded``: another
    version or copy of the same raw id is loaded instead. ``unknown_customer``
    and ``inactive_customer``: the loaded version's customer is not stored, or
    not active. ``sold``: all others. Equal lines are counted before anything is joined, and
    versions meet the loaded ones on all columns, so an id or day with very
    many lines is spread out.
    """
    columns = RAW_ORDERS.fieldNames()
    versions = raw.groupBy(*columns).agg(F.count("*").alias("copies"))
    known = customers.select(F.col("customer_id").alias("_known"), "is_active")
    status = (F.when(F.col("_known").isNull(), "unknown_customer").when(F.col("is_active"), "sold").otherwise("inactive_customer"))
    loaded = dedup_orders(raw).join(known, trim_ws("customer_id") == F.col("_known"), "left").select(*columns, status.alias("status"))
    part = lambda outcome, lines: F.struct(outcome.alias("outcome"), lines.alias("lines"))
    positive = (F.col("amount") > 0) & ~F.isnan("amount")
    parts = F.when(~positive, F.array(part(F.lit("not_positive"), F.col("copies")))).otherwise(F.array(
        part(F.col("status"), F.when(F.col("status").isNotNull(), F.lit(1).cast("long")).otherwise(0)),
        part(F.lit("superseded"), F.col("copies") - F.when(F.col("status").isNotNull(), 1).otherwise(0))))
    month = F.trunc(F.to_date(parse_order_time("order_date", on_error="null")), "month")
    lines = versions.join(loaded, columns, "left").select(month.alias("month"), F.nanvl("amount", F.lit(0.0)).alias("each"), F.inline(parts))
    return lines.where("lines > 0").groupBy("month", "outcome").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("each") * F.col("lines")).alias("amount"))
