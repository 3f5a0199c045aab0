"""The whole platform in one run: capture and uploads into the raw tables, then the refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import cdc
from tidewater.plans import pipeline
from tidewater.plans.inputs import Inputs
from tidewater.plans.refresh import next_run, open_store, refresh, run_label
from tidewater.schemas import CHANGE_LOG, RAW_ORDERS
from tidewater.session import new_run_dir
from tidewater.sources.uploads import load_uploads


def sources_to_sales(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF, root: str | None = None) -> DataFrame:
    """Capture document changes, load order uploads, refresh everything and return the rebuilt fact.

    Captured rows join the stored change log and uploaded rows the stored raw
    orders, both of which are read in place. Events that cannot be used are
    set aside with their reason; malformed files add nothing.
    """
    i = Inputs(spark, folder)
    store = open_store(spark, root or new_run_dir(spark, "sources"), i.customer_state, i.rejections)
    store.seeds |= {"customer_changes": i.changes, "orders_raw": i.raw_orders}
    store.schemas |= {"customer_changes": CHANGE_LOG, "orders_raw": RAW_ORDERS}
    run = next_run(store)

    def set_aside(events: DataFrame) -> None:
        store.schemas["events_set_aside"] = events.schema
        store.append("events_set_aside", events, run=run_label(run))

    cdc.capture(i.doc_events, lambda rows: store.append("customer_changes", rows, run=run_label(run)), set_aside)
    store.append("orders_raw", load_uploads(i.order_files), run=run_label(run))
    return refresh(store, store.read_appended("customer_changes"), store.read_appended("orders_raw"), as_of, run)
