"""Order amount anomalies against learned per-product and per-customer baselines.

A baseline is the median and median absolute deviation (MAD) of log amounts
of positive orders in a group. An order is unusual for a group when its
robust z-score ``|log(amount) - median| / (1.4826 * MAD)`` exceeds the
threshold and the group has enough orders to trust. Non-positive and NaN
amounts are flagged as invalid. All statistics are mergeable sketches, and the
baselines, one row per group, are written out before orders are joined with
them, so that a product or customer with very many orders can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws
from tidewater.sources.store import written

MAD_SCALE = 1.4826


def _baseline(orders: DataFrame, key: Column, prefix: str, accuracy: int) -> DataFrame:
    keyed = orders.select(key.alias("_key"), F.log("amount").alias("_log"))
    med = keyed.groupBy("_key").agg(
        F.percentile_approx("_log", 0.5, accuracy).alias(f"{prefix}_median_log"),
        F.count(F.lit(1)).alias(f"{prefix}_orders"),
    )
    med = written(med, f"{prefix}-medians")
    dev = keyed.join(med, "_key").select("_key", F.abs(F.col("_log") - F.col(f"{prefix}_median_log")).alias("_dev"))
    mad = dev.groupBy("_key").agg(F.percentile_approx("_dev", 0.5, accuracy).alias(f"{prefix}_mad_log"))
    return written(med.join(mad, "_key"), f"{prefix}-baselines")


def learn_baselines(raw: DataFrame, accuracy: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """Per-product and per-customer baselines from positive, non-NaN amounts."""
    positive = raw.filter((F.col("amount") > 0) & ~F.isnan("amount"))
    product = _baseline(positive, F.upper(trim_ws("product_id")), "product", accuracy).withColumnRenamed("_key", "_product")
    customer = _baseline(positive, trim_ws("customer_id"), "customer", accuracy).withColumnRenamed("_key", "_customer")
    return product, customer


def flag_anomalies(raw: DataFrame, threshold: float = 3.5, min_orders: int = 20, accuracy: int = 1_000) -> DataFrame:
    """Raw orders with an anomalous amount, with the reason and scores."""
    product, customer = learn_baselines(raw, accuracy)
    scored = (
        raw.withColumn("_product", F.upper(trim_ws("product_id")))
        .withColumn("_customer", trim_ws("customer_id"))
        .join(product, "_product", "left")
        .join(customer, "_customer", "left")
    )
    valid = (F.col("amount") > 0) & ~F.isnan("amount")
    log_amount = F.when(valid, F.log("amount"))

    def z(prefix: str) -> Column:
        spread = F.greatest(F.col(f"{prefix}_mad_log") * MAD_SCALE, F.lit(1e-9))
        trusted = F.col(f"{prefix}_orders") >= min_orders
        return F.when(trusted, F.abs(log_amount - F.col(f"{prefix}_median_log")) / spread)

    scored = scored.withColumn("product_score", z("product")).withColumn("customer_score", z("customer"))
    reason = (
        F.when(F.isnan("amount"), F.lit("amount_not_a_number"))
        .when(F.col("amount") <= 0, F.lit("amount_not_positive"))
        .when(F.col("product_score") > threshold, F.lit("unusual_for_product"))
        .when(F.col("customer_score") > threshold, F.lit("unusual_for_customer"))
    )
    return scored.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "id", "customer_id", "product_id", "amount", "order_date", "reason",
        F.exp("product_median_log").alias("typical_product_amount"),
        "product_score", "customer_score",
    )
