"""Refreshes that read only what is new.

A full refresh reads the whole change log and all raw orders again, because old
rows can still matter: an order loads once its customer arrives, a signup once
its date has come, and an old event never wins over a newer one that is invalid.
Here two small tables remember exactly those rows: the newest event of each
customer, and the newest version of each order that is not loaded. A refresh
reads them and the new rows, and leaves the same tables as a full one.

Audits need no such memory. A violation can only disappear as time passes, and a
customer once known stays known, so an old row that is not yet in the reject
table never has to go there later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws
from tidewater.operators import model
from tidewater.operators.dedup import dedup_orders, latest_changes
from tidewater.plans import pipeline
from tidewater.plans.gold import FACT_BLOOM, FACT_CLUSTER
from tidewater.plans.inputs import Inputs
from tidewater.plans.refresh import TWO_RUNS, Refresh, open_store, table_keys
from tidewater.schemas import CHANGE_LOG, FACT_SALES, RAW_ORDERS
from tidewater.session import new_run_dir
from tidewater.sources.days import day_list, read_days, replace_days
from tidewater.sources.store import TableStore

DAY, STAMP = "order_date", "ingestion_timestamp"
#: Tables that only these refreshes keep.
MEMORY = {"newest_changes": CHANGE_LOG, "open_orders": RAW_ORDERS, "fact_sales_days": day_list(DAY, STAMP)}


def open_incremental_store(spark: SparkSession, root: str, customer_state: DataFrame, rejections: DataFrame) -> TableStore:
    """Layer tables under ``root`` with room for what the next refresh must remember."""
    store = open_store(spark, root, customer_state, rejections)
    store.schemas |= MEMORY
    return store


class IncrementalRefresh(Refresh):
    """A refresh over the rows that no earlier refresh of the store has read.

    The first one of a store takes all rows there are. Rows given again, say
    because a refresh broke off and is repeated, change nothing. Of the fact, only
    days whose rows changed are written; ``sales`` reads it.
    """

    def customers_incremental(self) -> DataFrame:
        newest = latest_changes(self.store.read("newest_changes", before=self.run).unionByName(self.log.select(*CHANGE_LOG.fieldNames())))
        held = self.store.read("customers", before=self.run)
        return self._replace("customers", pipeline.customers_incremental(held, self._replace("newest_changes", newest), self.as_of))

    def orders_incremental(self) -> DataFrame:
        loaded = self.store.read_appended("orders", before=self.run)
        versions = dedup_orders(self.store.read("open_orders", before=self.run).unionByName(self.raw.select(*RAW_ORDERS.fieldNames())))
        waiting = versions.withColumn("order_id", F.upper(trim_ws("id"))).join(loaded.select("order_id"), "order_id", "left_anti")
        waiting = self._replace("open_orders", waiting.drop("order_id"))  # those that load now leave it at the next refresh
        return self._append("orders", pipeline.order_source(waiting, self._own("customers"), self.as_of), self.label)

    def gold_fact_sales(self) -> DataFrame:
        fact = model.build_fact(self.store.read_appended("orders", before=self.run + 1), self._own("dim_customers"), self.as_of)
        replace_days(self.store, "fact_sales", fact, self.run, self.as_of, day=DAY, stamp=STAMP, cluster_by=FACT_CLUSTER, bloom_by=FACT_BLOOM)
        return sales(self.store, self.run)


def sales(store: TableStore, run: int | None = None) -> DataFrame:
    """The sales fact as the newest incremental refresh, or refresh ``run``, left it."""
    return read_days(store, "fact_sales", day=DAY, version=run)


def _two_refreshes(spark: SparkSession, folder: str) -> TableStore:
    i, (first, second) = Inputs(spark, folder), TWO_RUNS
    store = open_incremental_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    IncrementalRefresh(store, *pipeline.visible_before(i.changes, i.raw_orders, first[0]), first[0], 1).until()
    IncrementalRefresh(store, *pipeline.visible_since(i.changes, i.raw_orders, first[0]), second[0], 2).until()
    return store


def refresh_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and times in all tables after two refreshes, of which the second read only rows dated after the first."""
    store = _two_refreshes(spark, folder)
    return table_keys(store, sales(store))


def sales_days_rewritten(spark: SparkSession, folder: str) -> DataFrame:
    """Each day of the sales fact after two refreshes: its rows, and whether the second one had to write it again."""
    days = _two_refreshes(spark, folder).read("fact_sales_days")
    return days.select("order_date", "n_rows", (F.col("kept_in") == 2).alias("rewritten"))
