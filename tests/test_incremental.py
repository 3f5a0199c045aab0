"""Refreshes over new rows only leave the tables of full refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.plans import refresh
from tidewater.plans.incremental import IncrementalRefresh, open_incremental_store, sales
from tidewater.plans.inputs import Inputs
from tidewater.schemas import FACT_SALES
from tidewater.session import configure
from tidewater.sources.days import day_list, read_days, replace_days
from tidewater.sources.store import TableStore
from tidewater.sources.views import connect, publish_layers

TIMES = ["2026-01-01 00:00:00", "2026-07-01 00:00:00"]


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_refreshes_of_new_rows_equal_full_ones(spark, small, scratch):
    """Rows arrive in an order of their own, so old events and order versions turn up after newer ones."""
    i = Inputs(spark, small)
    log = i.changes.withColumn("arrival", F.pmod(F.xxhash64("document_id", "event_timestamp", "data"), F.lit(2))).persist()
    raw = i.raw_orders.withColumn("arrival", F.pmod(F.xxhash64(*i.raw_orders.columns), F.lit(2))).persist()
    full = refresh.open_store(spark, f"{scratch}/full", i.customer_state, i.rejections)
    own = open_incremental_store(spark, f"{scratch}/own", i.customer_state, i.rejections)
    for n, as_of in enumerate(TIMES):
        refresh.refresh(full, log.where(f"arrival <= {n}").drop("arrival"), raw.where(f"arrival <= {n}").drop("arrival"), as_of, n + 1)
        run = IncrementalRefresh(own, log.where(f"arrival = {n}").drop("arrival"), raw.where(f"arrival = {n}").drop("arrival"), as_of, n + 1)
        if n == 1:  # breaks off late, and is repeated
            run.until("gold_dim_customers")
        run.until()
        for table in ("customers", "dim_customers"):
            assert same(full.read(table), own.read(table)), (n, table)
        for table in ("orders", "rejections"):
            assert same(full.read_appended(table), own.read_appended(table)), (n, table)
        assert same(full.read("fact_sales"), sales(own)), n

    publish_layers(spark, own)
    other = configure(spark.newSession())
    connect(other, TableStore(other, f"{scratch}/own", schemas=refresh.SCHEMAS))
    assert other.table("gold_fact_sales").count() == other.table("gold_sales_performance").count() == sales(own).count() > 0


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch, schemas={"sales": FACT_SALES, "sales_days": day_list("order_date", "ingestion_timestamp")})


def test_only_changed_days_are_written(spark, store):
    row = lambda order, day, amount: (order, "c", "p", amount, None, day and dt.date(2026, 1, day), None)  # made-up sales

    def write(run, *rows):
        replace_days(store, "sales", spark.createDataFrame(rows, FACT_SALES), run, f"2026-02-0{run} 00:00:00", day="order_date",
                     stamp="ingestion_timestamp", cluster_by=["product_id"])
        got = read_days(store, "sales", day="order_date").collect()
        assert sorted(r[:4] for r in got) == sorted(r[:4] for r in rows)
        assert {r.ingestion_timestamp for r in got} <= {dt.datetime(2026, 2, run)}
        return {r.order_date and r.order_date.day for r in store.read("sales_days").where(f"kept_in = {run}").collect()}

    assert write(1, row("a", 1, 1.0), row("a", 1, 1.0), row("b", 2, 2.0), row("c", 3, 3.0), row("d", None, 4.0)) == {1, 2, 3, None}
    assert write(2, row("a", 1, 1.0), row("b", 2, 2.0), row("e", 4, 5.0), row("d", None, 4.0)) == {1, 4}  # a copy and a day are gone
    assert write(3, row("d", None, 4.0), row("e", 4, 5.0), row("b", 2, 2.0), row("a", 1, 1.0)) == set()
    assert write(4) == set()
