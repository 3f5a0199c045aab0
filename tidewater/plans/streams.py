"""Streaming queries run to completion over the stored tables.

Each query streams a table's files through its job with a fresh checkpoint,
processes everything available, and returns what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.inputs import Inputs
from tidewater.schemas import CHANGE_LOG, RAW_ORDERS, REJECTIONS
from tidewater.session import configure, new_run_dir
from tidewater.streaming import jobs
from tidewater.streaming.common import parquet_stream, read_batches


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def change_capture_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw change events streamed into change-log rows."""
    configure(spark)
    root = new_run_dir(spark, "cdc-stream")
    schema = Inputs(spark, folder).doc_events.schema
    jobs.stream_changes(parquet_stream(spark, _table(folder, "doc_events"), schema), root, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/customer_changes", CHANGE_LOG)


def typed_event_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Events of any registered message type streamed into JSON rows."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "typed-stream")
    events = parquet_stream(spark, _table(folder, "typed_events"), i.table("typed_events").schema)
    jobs.stream_typed_events(events, i.table("message_schemas"), root, f"{root}/_checkpoint")
    return jobs.typed_events(spark, root)


def order_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order uploads streamed into raw order rows."""
    configure(spark)
    root = new_run_dir(spark, "upload-stream")
    schema = Inputs(spark, folder).order_files.schema
    jobs.stream_uploads(parquet_stream(spark, _table(folder, "order_files"), schema), f"{root}/orders_raw",
                        f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/orders_raw", RAW_ORDERS)


def stream_quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rejections recorded while streaming the change log."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "quarantine-stream")
    jobs.stream_quarantine(parquet_stream(spark, _table(folder, "customer_changes"), i.changes.schema),
                           i.rejections, f"{root}/rejections", f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/rejections", REJECTIONS)


def stream_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customers after merging each streamed micro-batch of change-log rows."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "upsert-stream")
    jobs.stream_upsert(parquet_stream(spark, _table(folder, "customer_changes"), i.changes.schema),
                       f"{root}/customers", f"{root}/_checkpoint", state=i.customer_state)
    return jobs.current_customers(spark, f"{root}/customers", i.customer_state)


def stream_orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders of unknown customers flagged as they stream in."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "orphan-stream")
    jobs.stream_orphans(parquet_stream(spark, _table(folder, "orders_raw"), i.raw_orders.schema),
                        i.customer_state, f"{root}/alerts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def stream_held_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders held for an unknown customer and released once that customer appeared."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "held-stream")
    jobs.stream_held_orders(parquet_stream(spark, _table(folder, "orders_raw"), i.raw_orders.schema),
                            parquet_stream(spark, _table(folder, "customer_changes"), i.changes.schema), i.customer_state, root, f"{root}/_checkpoint")
    return jobs.released_orders(spark, root)


def stream_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Running intake of positive raw orders per order day."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "revenue-stream")
    jobs.stream_revenue_by_day(parquet_stream(spark, _table(folder, "orders_raw"), i.raw_orders.schema),
                               f"{root}/out", f"{root}/_checkpoint")
    return jobs.revenue_by_day_result(spark, f"{root}/out")


def change_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Change events and distinct documents per hour of event time."""
    i = Inputs(spark, folder)
    root = new_run_dir(spark, "volume-stream")
    jobs.stream_change_volume(parquet_stream(spark, _table(folder, "customer_changes"), i.changes.schema),
                              f"{root}/out", f"{root}/_checkpoint")
    return jobs.change_volume_result(spark, f"{root}/out")
