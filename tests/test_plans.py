"""Physical plans: pruning reaches the scan, no nested-loop or cartesian
joins, skew-prone steps use partial aggregation."""

from tidewater.operators import model
from tidewater.plans import customers, gold, orders, refresh


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_days_and_pushes_product_filter(spark, small):
    fact = gold.gold_fact_sales(spark, small)
    text = model.scan_fact(fact, "2026-03-01", "2026-03-31", product="PROD-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in text
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,PROD-01)]" in text


def test_no_nested_loop_or_cartesian_joins(spark, small):
    for df in (customers.customers_incremental(spark, small), orders.orders_incremental(spark, small),
               gold.sales_performance(spark, small), refresh.daily_refresh_replay(spark, small)):
        text = plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_latest_per_key_aggregates_before_the_shuffle(spark, small):
    text = plan(customers.latest_customer_event(spark, small))
    assert "partial_max" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(orders.orphan_orders(spark, small))
    assert "ReadSchema: struct<customer_id:string>" in text


def test_no_window_over_one_global_partition(spark, small):
    import re

    for df in (gold.top_customers(spark, small), gold.revenue_rolling_7d(spark, small),
               gold.product_rank_by_day(spark, small), refresh.daily_refresh_replay(spark, small)):
        assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan(df))
