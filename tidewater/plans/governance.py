"""Governance queries: tags, role-based reads and masked reporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import governance
from tidewater.operators.erasure import deleted_customers, erase, holdings
from tidewater.plans import gold
from tidewater.plans.inputs import Inputs
from tidewater.schemas import CHANGE_LOG, CUSTOMERS, REJECTIONS
from tidewater.session import new_run_dir
from tidewater.sources.store import TableStore, written

CUSTOMERS_TABLE = "silver.customers"
SALES_VIEW = "gold.sales_performance"


def column_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers with their personal-data columns tagged from the policies."""
    i = Inputs(spark, folder)
    df = i.customer_state
    return governance.tag_columns(df, governance.tags_from_policies(i.column_policies, CUSTOMERS_TABLE, df.columns))


def policy_read(spark: SparkSession, folder: str, role: str = "analyst") -> DataFrame:
    """Stored customers as ``role`` reads them (fails for a denied column)."""
    i = Inputs(spark, folder)
    return governance.read_with_policy(i.customer_state, CUSTOMERS_TABLE, role, i.column_policies)


def masked_sales_performance(spark: SparkSession, folder: str, role: str = "dashboard_viewer") -> DataFrame:
    """The sales view as dashboard viewers read it (emails masked)."""
    i = Inputs(spark, folder)
    return governance.read_with_policy(gold.sales_view(spark, folder), SALES_VIEW, role, i.column_policies)


def mask_rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Reject rows with clear-text emails inside customer payloads masked."""
    r = Inputs(spark, folder).rejections
    masked = governance.mask_payload_email(F.col("rejected_payload"), F.col("table_name") == "customers")
    return r.select("table_name", "record_key", "error_reason", masked.alias("rejected_payload"), "rejected_at")


#: Schemas of the tables that an erasure writes.
ERASED = {"customer_changes": CHANGE_LOG, "customer_state": CUSTOMERS, "rejections": REJECTIONS}


def erase_deleted_customers(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the tables without the data of deleted customers to ``store``; returns the rows erased by table and customer.

    Nothing that is written, on the way either, holds erased data. The tables
    given are not touched: their owner drops them once the new ones are in use.
    """
    gone, counts = written(deleted_customers(tables["customer_changes"]), "deleted-customers"), []
    for name, holding in holdings().items():
        clean, erased = erase(tables[name], holding, gone)
        store.replace(name, clean)
        counts.append(erased.select(F.lit(name).alias("table_name"), "customer_id", "rows_erased"))
    return reduce(DataFrame.unionAll, counts)


def deleted_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Rows erased from the change log, the customers and the reject table for customers deleted at the source."""
    i = Inputs(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "erasure"), schemas=ERASED)
    return erase_deleted_customers({name: i.table(name) for name in holdings()}, store)
