"""Reporting aggregates over the reject table and the sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def platform_health(rejections: DataFrame) -> DataFrame:
    """Errors and last detection time per source table and reason (exact text)."""
    return rejections.groupBy("table_name", "error_reason").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.max("rejected_at").alias("last_error_detected"),
    )


def errors_by_reason(health: DataFrame) -> DataFrame:
    """Error count per reason across source tables."""
    return health.groupBy("error_reason").agg(F.sum("error_count").cast("bigint").alias("error_count"))


def health_by_day(rejections: DataFrame) -> DataFrame:
    """Rejections per UTC day, source table and reason."""
    return rejections.groupBy(F.to_date("rejected_at").alias("day"), "table_name", "error_reason").agg(
        F.count(F.lit(1)).alias("error_count")
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average ticket (revenue per distinct order)."""
    agg = sales.agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.select("revenue", "orders", F.try_divide(F.col("revenue"), F.col("orders")).alias("average_ticket"))


def sales_by(sales: DataFrame, col: str) -> DataFrame:
    """Revenue and distinct orders per value of ``col``."""
    return sales.groupBy(col).agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers (name, email) with the highest revenue, ranked 1..k.

    Ties on revenue are broken by name then email. The ordered limit runs as
    a per-partition top-k and one merge of k rows per partition; the k
    winners are then sorted once more as a k-element array to number them,
    instead of a window over a single global partition.
    """
    grouped = sales.groupBy("customer_name", "customer_email").agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    order = [F.col("revenue").desc(), F.col("customer_name").asc(), F.col("customer_email").asc()]
    top = grouped.orderBy(*order).limit(k)
    entry = F.struct((-F.col("revenue")).alias("_key"), "customer_name", "customer_email", "revenue", "orders")
    packed = top.agg(F.sort_array(F.collect_list(entry)).alias("_top"))
    ranked = packed.select(F.posexplode("_top").alias("_pos", "_r"))
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        "_r.customer_name", "_r.customer_email", "_r.revenue", "_r.orders",
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_date").agg(F.sum("amount").alias("revenue"))


def revenue_rolling(sales: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with a trailing ``days``-day total.

    Each day's total is spread to the ``days`` days it counts for and summed
    per target day, a grouped aggregate instead of one global window.
    """
    daily = daily_revenue(sales)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "order_date", "revenue"
    ).select(F.date_add("order_date", F.col("_k")).alias("order_date"), F.col("revenue").alias("_r"))
    rolled = spread.groupBy("order_date").agg(F.sum("_r").alias("revenue_7d"))
    return daily.join(rolled, "order_date", "inner").select("order_date", "revenue", "revenue_7d")


def product_rank_by_day(sales: DataFrame, top: int = 3) -> DataFrame:
    """Products of each day ranked by revenue (rank, ties kept), best ``top`` ranks."""
    per = sales.groupBy("order_date", "product_id").agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("order_date").orderBy(F.col("revenue").desc())
    return per.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top).select(
        "order_date", "product_id", "revenue", F.col("rank").cast("int").alias("rank")
    )


def customer_lifetime_sales(fact: DataFrame) -> DataFrame:
    """Per customer key: distinct orders, revenue, first and last order time."""
    return fact.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue, distinct orders and distinct buying customers."""
    return fact.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def preview(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in a stated order (so previews are reproducible)."""
    return df.orderBy(*order_by).limit(n)
