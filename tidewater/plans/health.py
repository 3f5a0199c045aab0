"""Data-health queries over the reject table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import has_email_shape, trim_ws
from tidewater.functions.time import as_of_literal
from tidewater.operators import reports
from tidewater.operators.conform import customer_columns, extract_customer_fields
from tidewater.plans import pipeline
from tidewater.plans.inputs import Inputs


def platform_health(spark: SparkSession, folder: str) -> DataFrame:
    """Errors and last detection per source table and reason."""
    return reports.platform_health(Inputs(spark, folder).rejections)


def errors_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per reason across source tables."""
    return reports.errors_by_reason(reports.platform_health(Inputs(spark, folder).rejections))


def health_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejections per day, source table and reason."""
    return reports.health_by_day(Inputs(spark, folder).rejections)


def resolved_rejections(rejections: DataFrame, customers: DataFrame) -> DataFrame:
    """Rejections whose key has since been loaded into the customers table."""
    known = customers.select(F.col("customer_id").alias("_k"))
    cust = rejections.filter(F.col("table_name") == "customers").withColumn("_k", F.col("record_key"))
    payload_customer = F.from_json("rejected_payload", "customer_id string")["customer_id"]
    orders = rejections.filter(F.col("table_name") == "orders").withColumn("_k", trim_ws(payload_customer))
    cols = ["table_name", "record_key", "error_reason", "rejected_at"]
    return cust.unionByName(orders).join(known, "_k", "left_semi").select(*cols)


def rejections_resolved(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Recorded rejections already fixed by the current refresh."""
    i = Inputs(spark, folder)
    customers = pipeline.customers_incremental(i.customer_state, i.changes, as_of)
    return resolved_rejections(i.rejections, customers)


def signup_in_future_release(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Customers rejected only for a future signup that ``as_of`` now lets through."""
    r = Inputs(spark, folder).rejections.filter(
        (F.col("table_name") == "customers") & (F.col("error_reason") == "signup_in_future")
    )
    parsed = extract_customer_fields(r, "rejected_payload").select("record_key", "rejected_at", "_doc", *customer_columns())
    ok = (
        F.col("_doc").isNotNull()
        & F.col("name").isNotNull() & (F.col("name") != "")
        & F.coalesce(has_email_shape("email"), F.lit(False))
        & (F.col("signup_date") <= as_of_literal(as_of))
    )
    return parsed.filter(ok).select("record_key", "rejected_at", "signup_date")


def quarantine_union(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """All rejections one refresh adds: customer rule violations and orphan orders."""
    from tidewater.operators.quality import union_rejections

    i = Inputs(spark, folder)
    new_customers = pipeline.quarantine_customers(i.changes, i.rejections, as_of)
    customers = pipeline.customers_incremental(i.customer_state, i.changes, as_of)
    seen = i.rejections.unionByName(new_customers)
    return union_rejections(new_customers, pipeline.quarantine_orders(i.raw_orders, customers, seen, as_of))
