"""Star schema: the customer dimension, the sales fact and the sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import as_of_literal


def build_dimension(customers: DataFrame, as_of) -> DataFrame:
    """Active customers only (false and NULL flags leave), stamped with the rebuild time."""
    return customers.filter(F.col("is_active") == F.lit(True)).select(
        F.col("customer_id").alias("customer_key"),
        F.col("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("signup_date"),
        as_of_literal(as_of).alias("ingestion_timestamp"),
    )


def build_fact(orders: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Orders of customers in the dimension, with order time and its UTC day.

    A semi join, so a customer key never multiplies fact rows.
    """
    keys = dim.select(F.col("customer_key").alias("customer_id"))
    return orders.join(keys, "customer_id", "left_semi").select(
        F.col("order_id"),
        F.col("customer_id").alias("customer_key"),
        F.col("product_id"),
        F.col("amount"),
        F.col("order_date").alias("order_timestamp"),
        F.to_date("order_date").alias("order_date"),
        as_of_literal(as_of).alias("ingestion_timestamp"),
    )


def sales_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Sales joined with the customer's name and email (inner join on the key)."""
    names = dim.select("customer_key", "customer_name", "customer_email")
    return fact.join(names, "customer_key").select(
        "order_id", "product_id", "amount", "order_date", "customer_name", "customer_email"
    )


def sales_of_orders(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """The sales view straight from conformed orders: one join, which also leaves out unknown and inactive customers.

    Equal to ``sales_performance`` over ``build_fact``, as the dimension holds
    one row per customer.
    """
    keyed = orders.withColumnRenamed("customer_id", "customer_key").withColumn("order_date", F.to_date("order_date"))
    return sales_performance(keyed, dim)


def scan_fact(fact: DataFrame, start, end, product: str | None = None, customer: str | None = None) -> DataFrame:
    """Fact rows of a date range (inclusive) and optionally one product or customer.

    Over the day-partitioned, sorted fact these filters prune partitions and
    skip row groups by their min/max statistics.
    """
    cond = (F.col("order_date") >= F.lit(str(start)).cast("date")) & (F.col("order_date") <= F.lit(str(end)).cast("date"))
    if product is not None:
        cond = cond & (F.col("product_id") == F.lit(product))
    if customer is not None:
        cond = cond & (F.col("customer_key") == F.lit(customer))
    return fact.filter(cond)


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly."""
    return df.filter(F.col(key) == F.lit(value))
