"""Order-side queries over the raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import dedup_orders, dedup_orders_normalized
from tidewater.operators.merge import merge_insert_only_table
from tidewater.operators.outcomes import order_outcomes
from tidewater.operators.quality import orphans
from tidewater.operators.reports import preview
from tidewater.operators.temporal import version_at
from tidewater.plans import pipeline, refresh
from tidewater.plans.customers import accepted_versions
from tidewater.plans.inputs import Inputs
from tidewater.session import new_run_dir


def orders_full_load(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Replace the stored orders by all positive-amount raw orders, conformed."""
    i = Inputs(spark, folder)
    store = refresh.open_store(spark, new_run_dir(spark, "full-load"), i.customer_state, i.rejections)
    store.replace("orders", pipeline.orders_full_load(i.raw_orders, as_of))
    return store.read("orders")


def orders_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One version per raw order id among positive-amount rows."""
    return dedup_orders(Inputs(spark, folder).raw_orders)


def orders_dedup_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """One version per normalised order id."""
    return dedup_orders_normalized(Inputs(spark, folder).raw_orders)


def order_version_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ids that arrived in several versions, and the version the load keeps."""
    raw = Inputs(spark, folder).raw_orders
    per_version = raw.groupBy("id", "customer_id", "product_id", "amount", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
    ).filter(F.col("versions") > 1)
    kept = dedup_orders(raw).select("id", F.col("order_date").alias("kept_order_date"))
    return per_id.join(kept, "id", "left").select("id", "lines", "versions", "kept_order_date")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders whose customer id (as stored) has no stored customer."""
    i = Inputs(spark, folder)
    return orphans(i.raw_orders, i.customer_state.select("customer_id"), "customer_id")


def quarantine_orders(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Append new order rejections to the reject table, after the customer merge, and return them."""
    return refresh.refresh_step(spark, folder, "quarantine_orders", as_of)


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only merge of all conformed orders into an earlier orders table."""
    raw = Inputs(spark, folder).raw_orders
    cut = "2026-01-01 00:00:00"
    target = pipeline.orders_full_load(raw, cut).filter(F.col("order_date") < F.lit(cut).cast("timestamp"))
    source = pipeline.orders_full_load(raw, pipeline.AS_OF)
    return merge_insert_only_table(target, source, ["order_id"])


def orders_incremental(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Append orders of known customers to an empty orders table, after the merge and the audits, and return them."""
    return refresh.refresh_step(spark, folder, "orders_incremental", as_of)


def order_customer_then(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Each loaded order with its customer's details as they stood when it was placed."""
    orders = refresh.refresh_step(spark, folder, "orders_incremental", as_of)
    versions = accepted_versions(Inputs(spark, folder).changes, as_of)
    then = version_at(orders, versions, key="customer_id", at="order_date", since="ingestion_timestamp")
    return then.select("order_id", "customer_id", "amount", F.col("order_date").alias("ordered_at"), F.col("version.name").alias("customer_name"),
                       F.col("version.email").alias("customer_email"), F.col("version.is_active").alias("was_active"),
                       F.col("version.ingestion_timestamp").alias("version_from"))


def raw_orders_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first raw order lines by id (then the other columns)."""
    raw = Inputs(spark, folder).raw_orders
    return preview(raw, n, ["id", "customer_id", "product_id", "order_date", F.col("amount").asc()])


def positive_amount_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines with a positive, non-NaN amount (others are dropped unrecorded)."""
    from tidewater.operators.conform import keep_positive

    return keep_positive(Inputs(spark, folder).raw_orders)


def referential_semi_join(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Deduplicated, conformed orders whose trimmed customer id is a refreshed customer."""
    i = Inputs(spark, folder)
    customers = pipeline.customers_incremental(i.customer_state, i.changes, as_of)
    return pipeline.order_source(i.raw_orders, customers, as_of)


def raw_order_outcomes(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Every raw order line accounted for per month: sold, or why it is missing from the sales fact."""
    i = Inputs(spark, folder)
    return order_outcomes(i.raw_orders, pipeline.customers_incremental(i.customer_state, i.changes, as_of))
