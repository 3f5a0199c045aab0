"""Star-schema queries: dimension, fact, the sales view and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import model, reports
from tidewater.operators.conform import conform_orders
from tidewater.operators.dedup import dedup_orders
from tidewater.plans import pipeline
from tidewater.plans.inputs import Inputs
from tidewater.schemas import DIM_CUSTOMERS, FACT_SALES
from tidewater.session import new_run_dir
from tidewater.sources.store import TableStore

FACT_PARTITION = ["order_date"]
FACT_CLUSTER = ["product_id", "customer_key"]
FACT_BLOOM = ["customer_key"]


def star(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> tuple[DataFrame, DataFrame]:
    """Dimension and fact of one refresh from the stored state (in memory).

    Customers of the dimension are known customers, so orders meet them in one
    join, in which adaptive execution splits a customer with very many orders.
    """
    dim, orders = _dimension_and_orders(spark, folder, as_of)
    return dim, model.build_fact(orders, dim, as_of)


def _dimension_and_orders(spark: SparkSession, folder: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    i = Inputs(spark, folder)
    customers = pipeline.customers_incremental(i.customer_state, i.changes, as_of)
    return model.build_dimension(customers, as_of), conform_orders(dedup_orders(i.raw_orders), as_of)


def _gold_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, schemas={"dim_customers": DIM_CUSTOMERS, "fact_sales": FACT_SALES})


def gold_dim_customers(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Rebuild and replace the active-customer dimension."""
    dim, _ = star(spark, folder, as_of)
    store = _gold_store(spark, new_run_dir(spark, "gold"))
    store.replace("dim_customers", dim)
    return store.read("dim_customers")


def gold_fact_sales(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Rebuild and replace the day-partitioned, product-then-customer ordered fact."""
    _, fact = star(spark, folder, as_of)
    store = _gold_store(spark, new_run_dir(spark, "gold"))
    store.replace("fact_sales", fact, partition_by=FACT_PARTITION, cluster_by=FACT_CLUSTER, bloom_by=FACT_BLOOM)
    return store.read("fact_sales")


def sales_view(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """The sales view of one in-memory refresh."""
    dim, orders = _dimension_and_orders(spark, folder, as_of)
    return model.sales_of_orders(orders, dim)


def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting view: sales with the active customer's name and email."""
    return sales_view(spark, folder)


def fact_pruned_scan(spark: SparkSession, folder: str, start: str = "2026-03-01", end: str = "2026-03-31",
                     product: str = "PROD-01") -> DataFrame:
    """Fact rows of one product over a date range, read from the written fact."""
    fact = gold_fact_sales(spark, folder)
    return model.scan_fact(fact, start, end, product=product)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders and average ticket over the sales view."""
    return reports.sales_kpis(sales_view(spark, folder))


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct orders per order day."""
    return reports.sales_by(sales_view(spark, folder), "order_date")


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct orders per product."""
    return reports.sales_by(sales_view(spark, folder), "product_id")


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers(sales_view(spark, folder), k)


def revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with a trailing seven-day total."""
    return reports.revenue_rolling(sales_view(spark, folder), 7)


def product_rank_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products of each day, ties kept."""
    return reports.product_rank_by_day(sales_view(spark, folder), 3)


def customer_lifetime_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per active customer: orders, revenue, first and last order time."""
    _, fact = star(spark, folder)
    return reports.customer_lifetime_sales(fact)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and distinct buying customers."""
    _, fact = star(spark, folder)
    return reports.revenue_by_month(fact)


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day from raw inputs (the flagship report)."""
    return reports.daily_revenue(sales_view(spark, folder))
