"""Invariants of the customer merge and the star schema on generated change logs.

Documents and emails are generated for the test.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import model
from tidewater.plans import pipeline
from tidewater.schemas import CHANGE_LOG, CUSTOMERS, ORDERS, RAW_ORDERS

AS_OF = "2026-07-01 00:00:00"
BASE = dt.datetime(2026, 1, 1)

names = st.sampled_from(["Ann", "", "  ", "Bo", "Zoë"])
emails = st.sampled_from(["a@x.io", "bad", "B@Y.ORG ", None])
signups = st.sampled_from(["2025-01-01T00:00:00Z", "2099-01-01T00:00:00Z", None])
events = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 40), names, emails, st.booleans(), signups),
    min_size=1, max_size=25,
)


def to_log(spark, rows, partitions=1):
    out = []
    for cid, minute, name, email, active, signup in rows:
        fields = {"name": {"stringValue": name}, "active": {"booleanValue": active}}
        if email is not None:
            fields["email"] = {"stringValue": email}
        if signup is not None:
            fields["signup_date"] = {"timestampValue": signup}
        out.append((f"c{cid}", "doc.v1.written", BASE + dt.timedelta(minutes=minute), json.dumps({"fields": fields})))
    return spark.createDataFrame(out, CHANGE_LOG).repartition(partitions)


def table(df):
    return sorted(tuple(r) for r in df.collect())


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=events)
def test_rerun_changes_nothing(spark, rows):
    log = to_log(spark, rows)
    once = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log, AS_OF).cache()
    twice = pipeline.customers_incremental(once, log, AS_OF)
    assert table(once) == table(twice)
    once.unpersist()


@SETTINGS
@given(rows=events, parts=st.integers(1, 5))
def test_input_order_and_partitioning_do_not_matter(spark, rows, parts):
    empty = spark.createDataFrame([], CUSTOMERS)
    a = pipeline.customers_incremental(empty, to_log(spark, rows, 1), AS_OF)
    b = pipeline.customers_incremental(empty, to_log(spark, list(reversed(rows)), parts), AS_OF)
    assert table(a) == table(b)


@SETTINGS
@given(first=events, second=events)
def test_versions_never_decrease(spark, first, second):
    empty = spark.createDataFrame([], CUSTOMERS)
    before = pipeline.customers_incremental(empty, to_log(spark, first), AS_OF).cache()
    after = pipeline.customers_incremental(before, to_log(spark, second), AS_OF)
    old = {r["customer_id"]: r["ingestion_timestamp"] for r in before.collect()}
    for r in after.collect():
        if r["customer_id"] in old:
            assert r["ingestion_timestamp"] >= old[r["customer_id"]]
    assert set(old) <= {r["customer_id"] for r in after.collect()}
    before.unpersist()


@SETTINGS
@given(rows=events, orders=st.lists(st.tuples(st.integers(0, 6), st.integers(1, 3), st.floats(-5, 50)), max_size=20))
def test_every_fact_key_is_in_the_dimension(spark, rows, orders):
    customers = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), to_log(spark, rows), AS_OF)
    raw = spark.createDataFrame(
        [(f"ord-{i}-{v}", f"c{c}", "p", float(a), "2026-02-01 00:00:00") for i, (c, v, a) in enumerate(orders)], RAW_ORDERS)
    loaded = pipeline.orders_incremental(spark.createDataFrame([], ORDERS), raw, customers, AS_OF)
    dim = model.build_dimension(customers, AS_OF)
    fact = model.build_fact(loaded, dim, AS_OF)
    dim_keys = [r[0] for r in dim.select("customer_key").collect()]
    assert len(dim_keys) == len(set(dim_keys))
    assert {r[0] for r in fact.select("customer_key").collect()} <= set(dim_keys)
    assert fact.count() <= loaded.count()
