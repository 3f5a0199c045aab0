"""Named views over the tables of a store, for SQL users and dashboards.

A view is SQL text over the store's folder: it looks up the newest run that has
finished and reads the tables as that run left them. So every session that has
the views, in this application or another, sees each later refresh without
being told, and never one that is half done or tables of two runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewater.sources.store import COMMITS, TableStore

#: View name by table; appended tables show the rows of all runs up to the newest.
REPLACED = {"customers": "silver_customers", "dim_customers": "gold_dim_customers", "fact_sales": "gold_fact_sales"}
APPENDED = {"orders": "silver_orders", "rejections": "quarantine_invalid_records"}

REPORTS = {
    "gold_sales_performance": """
        SELECT order_id, product_id, amount, order_date, customer_name, customer_email
        FROM {fact_sales} JOIN {dim_customers} USING (customer_key)""",
    "gold_platform_health": """
        SELECT table_name, error_reason, count(*) AS error_count, max(rejected_at) AS last_error_detected
        FROM {rejections} GROUP BY table_name, error_reason""",
}


def view_texts(store: TableStore) -> dict[str, str]:
    """SQL text by view name."""
    newest = "(SELECT run FROM newest)"
    at = lambda table: f"parquet.`{store.path(table)}`"
    columns = lambda table: ", ".join(store.schema(table).fieldNames())
    tables = {t: f"(SELECT {columns(t)} FROM {at(t)} WHERE v = {newest})" for t in REPLACED}
    tables |= {t: f"(SELECT {columns(t)} FROM {at(t)} WHERE CAST(split_part(run, '-', 1) AS INT) <= {newest})" for t in APPENDED}
    if store.versions("fact_sales_days"):  # the fact is kept by day
        tables["fact_sales"] = f"""(SELECT {columns("fact_sales")} FROM parquet.`{store.path("fact_sales")}_rows`
            JOIN (SELECT order_date AS day, kept_in AS holder, ingestion_timestamp FROM {at("fact_sales_days")} WHERE v = {newest})
            ON order_date <=> day AND kept_in = holder)"""
    selects = {view: f"SELECT * FROM {tables[t]}" for t, view in (REPLACED | APPENDED).items()}
    selects |= {view: text.format(**tables) for view, text in REPORTS.items()}
    return {view: f"WITH newest AS (SELECT max(run) AS run FROM {at(COMMITS)}) {text}" for view, text in selects.items()}


def connect(spark: SparkSession, store: TableStore) -> list[str]:
    """Give the session the views of a store that has been published; returns their names."""
    texts = view_texts(store)
    for view, text in texts.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text}")
    return sorted(texts)


def publish_layers(spark: SparkSession, store: TableStore) -> list[str]:
    """Publish the silver, quarantine and gold tables and the two report views, once; returns their names.

    The store needs a finished refresh. Rows of earlier runs that lie outside
    the store are copied into it, so that other sessions find them.
    """
    for table in APPENDED:
        store.keep_seed(table)
    return connect(spark, store)
