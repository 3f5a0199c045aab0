"""Tables that outlive failed writes and single runs, live views, strict values.

Rows and messages are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.time import parse_instant
from tidewater.operators import cdc, model
from tidewater.operators.conform import conform_customers
from tidewater.plans import customers, gold, pipeline, refresh
from tidewater.plans.inputs import Inputs
from tidewater.schemas import CUSTOMERS
from tidewater.sources.store import TableStore


def test_failed_write_leaves_the_last_version(spark, scratch):
    store = TableStore(spark, scratch, schemas={"customers": CUSTOMERS})
    row = spark.createDataFrame([("c", None, None, None, None, None)], CUSTOMERS)
    store.replace("customers", row)
    broken = row.withColumn("name", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        store.replace("customers", broken)
    assert store.versions("customers") == [1] and store.read("customers").count() == 1


def test_scheduled_refreshes_share_their_tables(spark, small, scratch):
    first = refresh.full_refresh(spark, small, "2026-01-01 00:00:00", scratch)
    second = refresh.full_refresh(spark, small, root=scratch)
    i = Inputs(spark, small)
    store = refresh.open_store(spark, scratch, i.customer_state, i.rejections)
    assert store.versions("fact_sales") == [1, 2] and refresh.next_run(store) == 3
    earlier, added = (store.read_appended("orders", runs=[run]) for run in ("0001", "0002"))
    assert earlier.count() > 0 and added.join(earlier, "order_id").count() == 0  # nothing loads twice
    assert first.count() <= second.count()


def test_run_log_adds_up(spark, small):
    log = {r.step: r for r in refresh.refresh_run_log(spark, small).collect()}
    i = Inputs(spark, small)
    assert [log[s].step_number for s in refresh.Refresh.STEPS] == [1, 2, 3, 4, 5, 6]
    assert log["quarantine_customers"].rows_after == i.rejections.count() + log["quarantine_customers"].rows_inserted
    assert log["quarantine_orders"].rows_after == log["quarantine_customers"].rows_after + log["quarantine_orders"].rows_inserted
    assert log["customers_incremental"].rows_after == i.customer_state.count() + log["customers_incremental"].rows_inserted
    diff = {r.change: r["count"] for r in customers.customer_change_diff(spark, small).groupBy("change").count().collect()}
    assert log["customers_incremental"].rows_updated == diff["updated"]


def test_published_view_shows_the_next_refresh(spark, small):
    seen = refresh.sales_view_after_refresh(spark, small)
    assert seen.count() == spark.table("gold_fact_sales").count() > 0


def test_sales_view_joins_customers_once_and_equals_the_star(spark, small):
    view = gold.sales_view(spark, small)
    dim, fact = gold.star(spark, small)
    want = model.sales_performance(fact, dim)
    assert view.exceptAll(want).count() == want.exceptAll(view).count() == 0
    plan = view._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # the customer merge, and orders with customers


def test_churn_matches_a_walk_through_each_customer(spark, small):
    log = Inputs(spark, small).changes
    events = {}
    rows = log.groupBy("document_id", "event_timestamp").agg(F.max("data").alias("data"))
    for r in pipeline.keep_valid(conform_customers(rows), pipeline.AS_OF).collect():
        events.setdefault(r.customer_id, []).append((r.ingestion_timestamp, bool(r.is_active)))
    left = {}
    for customer, own in events.items():
        own.sort()
        for (_, before), (at, now) in zip(own, own[1:]):
            if before and not now:
                left.setdefault(dt.date(at.year, at.month, 1), set()).add(customer)
    got = {r.month: r.customers_left for r in customers.customer_churn_by_month(spark, small).collect()}
    assert got == {m: len(c) for m, c in left.items()}


def test_only_json_strings_and_full_instants_count(spark):
    data = ['{"fields": {"name": {"stringValue": {"a": 1}}, "email": {"stringValue": "A@b.c "}, "signup_date": {"timestampValue": "2026"}}}',
            '{"fields": {"name": {"stringValue": " N "}, "signup_date": {"timestampValue": "2026-01-02T03:04:05.123456789Z"}}}']
    log = spark.createDataFrame([(str(i), d, None) for i, d in enumerate(data)], "document_id string, data string, event_timestamp timestamp")
    one, two = conform_customers(log).orderBy("customer_id").collect()
    assert (one.name, one.email, one.signup_date) == (None, "a@b.c", None)
    assert two.name == "N" and two.signup_date.microsecond == 123456
    texts = spark.createDataFrame([("T12:30:00Z",), ("2026",), ("2026-01-01",), ("2026-01-01T00:00:00+01:00",)], "t string")
    assert [r[0] is None for r in texts.select(parse_instant("t")).collect()] == [True, True, True, False]


def test_every_value_kind_is_decoded():
    event = cdc._event_message_class()()
    fields = event.value.fields
    fields["d"].double_value = 1.5
    fields["n"].double_value = float("nan")
    fields["r"].reference_value = "documents/x"
    fields["g"].geo_point_value.latitude = 2.0
    fields["b"].bytes_value = b"\x00\x01"
    fields["a"].array_value.values.add().map_value.fields["k"].string_value = "v"
    text = cdc.decode_body(event.SerializeToString())
    for part in ('"doubleValue": 1.5', '"doubleValue": "NaN"', '"referenceValue": "documents/x"', '"latitude": 2.0', '"bytesValue": "AAE="',
                 '"arrayValue": {"values": [{"mapValue": {"fields": {"k": {"stringValue": "v"}}}}]}'):
        assert part in text
    event.value.update_time.seconds = 10**14
    assert cdc.decode_body(event.SerializeToString()) is None
