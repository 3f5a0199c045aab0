"""Layer tables on disk: versions, run-keyed appends, clustered fact, views."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import pipeline, refresh
from tidewater.schemas import CUSTOMERS, REJECTIONS
from tidewater.sources.views import publish_layers


def test_refresh_publishes_views_and_sorted_day_files(spark, small, scratch):
    from tidewater.plans.inputs import Inputs

    i = Inputs(spark, small)
    store = refresh.open_store(spark, scratch, i.customer_state, i.rejections)
    fact = refresh.refresh(store, i.changes, i.raw_orders, pipeline.AS_OF, 1)
    names = publish_layers(spark, store)
    assert "gold_sales_performance" in names
    n = spark.sql("SELECT count(*) FROM gold_sales_performance").collect()[0][0]
    assert n == fact.count()
    files = spark.read.parquet(store.path("fact_sales") + "/v=1").select(
        F.col("_metadata.file_path").alias("f"), "order_date", "product_id", "customer_key").toPandas()
    for _, part in files.groupby("f", sort=False):
        keys = list(zip(part.product_id, part.customer_key))
        assert keys == sorted(keys)
        assert part.order_date.nunique() == 1


def test_append_retry_replaces_its_own_run(spark, scratch):
    from tidewater.sources.store import TableStore

    store = TableStore(spark, scratch, schemas={"rejections": REJECTIONS, "customers": CUSTOMERS})
    row = [("orders", "ord-1", "customer_not_found", "{}", dt.datetime(2026, 1, 1))]
    store.append("rejections", spark.createDataFrame(row, REJECTIONS), run="0001")
    store.append("rejections", spark.createDataFrame(row, REJECTIONS), run="0001")
    assert store.read_appended("rejections").count() == 1
    store.replace("customers", spark.createDataFrame([], CUSTOMERS))
    store.replace("customers", spark.createDataFrame([("c", None, None, None, None, None)], CUSTOMERS))
    assert store.versions("customers") == [1, 2] and store.read("customers").count() == 1
    assert store.read("customers", version=1).count() == 0
