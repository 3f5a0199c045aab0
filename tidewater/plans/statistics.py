"""Approximate statistics and anomaly detection over raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws
from tidewater.functions.time import parse_order_time
from tidewater.operators import anomaly, approx
from tidewater.operators.conform import keep_positive
from tidewater.plans.inputs import Inputs


def approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordering customers per order day (all raw orders), within 5% of exact."""
    raw = Inputs(spark, folder).raw_orders
    day = F.to_date(parse_order_time("order_date")).alias("day")
    return approx.distinct_by(raw, day, trim_ws("customer_id"), "customers_estimate")


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive amounts per product."""
    raw = keep_positive(Inputs(spark, folder).raw_orders)
    product = F.upper(trim_ws("product_id")).alias("product_id")
    return approx.approx_quantiles(raw, product, "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most frequently ordered products by raw order lines."""
    raw = Inputs(spark, folder).raw_orders
    return approx.top_counts(raw, F.upper(trim_ws("product_id")).alias("product_id"), k, "lines_estimate")


def order_amount_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders whose amount is anomalous for their product or customer."""
    return anomaly.flag_anomalies(Inputs(spark, folder).raw_orders)
