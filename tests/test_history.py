"""Runs counted in closed form, order lines accounted for, and everything run from the sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators.merge import merge_scd1
from tidewater.plans import gold, history, orders, pipeline, refresh, sources
from tidewater.plans.inputs import Inputs


def test_history_equals_real_daily_refreshes(spark, small, scratch):
    first, last = "2026-05-02 00:00:00", "2026-05-04 00:00:00"
    i = Inputs(spark, small)
    store, day, want = refresh.open_store(spark, scratch, i.customer_state, i.rejections), dt.datetime(2026, 5, 2), []
    for run in (1, 2, 3):
        before = store.read("customers").select("customer_id", F.col("ingestion_timestamp").alias("held"))
        held = before.count()
        refresh.refresh(store, *pipeline.visible_before(i.changes, i.raw_orders, str(day)), str(day), run)
        now, label = store.read("customers"), refresh.run_label(run)
        added = lambda table, name: store.read_appended(table, runs=[name]).count()
        want.append((day, now.count() - held, now.join(before, "customer_id").where("ingestion_timestamp > held").count(),
                     added("rejections", f"{label}-customers"), added("rejections", f"{label}-orders"), added("orders", label),
                     store.read("dim_customers").count(), store.read("fact_sales").count()))
        day += dt.timedelta(days=1)
    got = history.scheduled_run_history(spark, small, first, last, root=f"{scratch}/history").orderBy("run_at").collect()
    assert [tuple(r) for r in got] == want
    for table in ("orders", "rejections"):
        kept = spark.read.parquet(f"{scratch}/history/{table}")
        columns = [c for c in kept.columns if c not in ("run", "rejected_payload")]
        runs = store.runs(table)
        real = store.read_appended(table, runs=runs)
        assert kept.select(columns).exceptAll(real.select(columns)).count() == 0 and kept.count() == real.count()


def test_every_raw_order_has_one_outcome(spark, small):
    outcomes = orders.raw_order_outcomes(spark, small).toPandas()
    assert outcomes["lines"].sum() == Inputs(spark, small).raw_orders.count()
    _, fact = gold.star(spark, small)
    sales = fact.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).toPandas()
    sold = outcomes[outcomes["outcome"] == "sold"]
    assert dict(zip(sold["month"], sold["lines"])) == dict(zip(sales["month"], sales["n"]))
    assert dict(zip(sold["month"], sold["amount"].round(2))) == dict(zip(sales["month"], sales["amount"].round(2)))


def test_running_from_the_sources_adds_their_orders(spark, small, scratch):
    fact = sources.sources_to_sales(spark, small, root=scratch)
    i = Inputs(spark, small)
    store = refresh.open_store(spark, scratch, i.customer_state, i.rejections)
    assert fact.count() == store.read("fact_sales").count() > gold.star(spark, small)[1].count()
    assert store.description("fact_sales").startswith("Orders of active customers") and store.description("orders") is None


def test_merge_refuses_a_source_with_a_repeated_key(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, version int")
    with pytest.raises(Exception, match="holds a key twice"):
        merge_scd1(rows.limit(0), rows, ["k"], "version").collect()
