"""Adaptive execution splits customers and products with very many orders. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import anomaly, model
from tidewater.operators.quality import orphans

LOWERED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def low_thresholds(spark):
    before = {key: spark.conf.get(key, None) for key in LOWERED}
    for key, value in LOWERED.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_customer_is_split_in_the_sales_view(spark, low_thresholds):
    customer = F.when(F.col("id") % 3 > 0, F.concat(F.lit("c"), F.col("id") % 500)).otherwise("c1")
    orders = spark.range(0, 60_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), customer.alias("customer_id"),
                                   F.lit("P").alias("product_id"), F.lit(1.0).alias("amount"), F.lit("2026-01-01").cast("timestamp").alias("order_date"))
    dim = spark.range(500).select(F.concat(F.lit("c"), "id").alias("customer_key"), F.lit("n").alias("customer_name"), F.lit("e").alias("customer_email"))
    view = model.sales_of_orders(orders, dim)
    assert len(view.collect()) == 60_000
    assert split_joins(view) == 1


def split_joins(df):
    """Joins of the executed plan in which a hot key was split."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("SortMergeJoin(skew=true)")


def raw_orders(spark):
    """Two thirds of the lines belong to one customer, and two thirds to one product."""
    hot = lambda n, name, many: F.when(F.col("id") % 3 == n, F.concat(F.lit(name), F.col("id") % many)).otherwise(f"{name}1")
    return spark.range(0, 60_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"), hot(0, "c", 500).alias("customer_id"), hot(1, "P", 400).alias("product_id"),
        F.when(F.col("id") == 7, 1e9).otherwise(10.0 + F.col("id") % 5).alias("amount"), F.lit("2026-01-01 00:00:00").alias("order_date"))


def test_hot_customer_and_product_are_split_in_the_anomaly_report(spark, low_thresholds):
    found = anomaly.flag_anomalies(raw_orders(spark))
    assert [r.amount for r in found.collect()] == [1e9]
    assert split_joins(found) >= 2


def test_hot_customer_is_split_among_orphans(spark, low_thresholds):
    known = spark.range(100).select(F.concat(F.lit("c"), "id").alias("customer_id")).where("customer_id <> 'c1'")
    alone = orphans(raw_orders(spark), known, "customer_id")
    assert len(alone.collect()) > 40_000
    assert split_joins(alone) == 1


def test_hot_customer_is_split_before_grouping_by_customer(spark, low_thresholds):
    customers = spark.range(500).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.lit(1).alias("one"))
    totals = raw_orders(spark).join(customers, "customer_id").groupBy("customer_id").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    assert sum(r.n for r in totals.collect()) == 60_000
    assert split_joins(totals) == 1
