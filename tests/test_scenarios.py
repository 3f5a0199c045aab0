"""The platform's golden scenarios and edge cases on hand-built rows.

Customers, emails and orders here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from tidewater.functions import trim_ws
from tidewater.operators import model, quality, reports
from tidewater.operators.conform import conform_orders
from tidewater.operators.dedup import dedup_orders, dedup_orders_normalized
from tidewater.plans import pipeline
from tidewater.schemas import CHANGE_LOG, CUSTOMERS, ORDERS, RAW_ORDERS, REJECTIONS

AS_OF = "2026-07-01 00:00:00"
SIGNUP = "2026-06-12T12:00:00Z"


def doc(cid, name, email, active=True, signup=SIGNUP, extra=None):
    fields = {}
    if name is not None:
        fields["name"] = {"stringValue": name}
    if email is not None:
        fields["email"] = {"stringValue": email}
    if active is not None:
        fields["active"] = {"booleanValue": active}
    if signup is not None:
        fields["signup_date"] = {"timestampValue": signup}
    fields.update(extra or {})
    return json.dumps({"name": f"projects/p/databases/(default)/documents/customers/{cid}", "fields": fields})


def ts(text):
    return dt.datetime.fromisoformat(text)


def log_df(spark, rows):
    return spark.createDataFrame([(c, "doc.v1.written", ts(t), d) for c, t, d in rows], CHANGE_LOG)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


EVENTS = [
    ("cust-1001", "2026-06-12 12:00:01", doc("cust-1001", "Ana Prueba", "ana@example.com")),
    ("cust-1002", "2026-06-12 12:00:02", doc("cust-1002", "Bo Prueba", "bo@example.com")),
    ("cust-1001", "2026-06-12 12:00:03", doc("cust-1001", "Ana Prueba", "ana.new@example.com", active=False)),
    ("cust-1003", "2026-06-12 12:00:04", doc("cust-1003", "Cy Prueba", "bad-address")),
]
FILE_A = [
    ("ord-101", "cust-1001", "prod-88", 150.50, "2026-06-12 10:00:00"),
    ("ord-102", "cust-1001", "prod-12", 45.00, "2026-06-12 11:30:00"),
    ("ord-103", "cust-1002", "prod-05", 99.99, "2026-06-12 12:15:00"),
    ("ord-104", "cust-1003", "prod-99", 500.00, "2026-06-12 14:00:00"),
    ("ord-105", "cust-1004", "prod-43", 12.50, "2026-06-12 14:30:00"),
]
FILE_B = [("ord-999", "cust-9999", "prod-99", 800.00, "2026-06-12 15:00:00")]


def run_all(spark, events, orders):
    log, raw = log_df(spark, events), raw_df(spark, orders)
    empty_rej = spark.createDataFrame([], REJECTIONS)
    rej_c = pipeline.quarantine_customers(log, empty_rej, AS_OF)
    customers = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log, AS_OF)
    rej_o = pipeline.quarantine_orders(raw, customers, rej_c, AS_OF)
    loaded = pipeline.orders_incremental(spark.createDataFrame([], ORDERS), raw, customers, AS_OF)
    dim = model.build_dimension(customers, AS_OF)
    fact = model.build_fact(loaded, dim, AS_OF)
    return customers, rej_c.unionByName(rej_o), loaded, dim, fact


def keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_first_event_and_first_file(spark):
    customers, rej, loaded, dim, fact = run_all(spark, EVENTS[:1], FILE_A)
    assert keys(customers, "customer_id") == ["cust-1001"]
    assert keys(loaded, "order_id") == ["ORD-101", "ORD-102"]
    assert keys(rej, "record_key") == ["ord-103", "ord-104", "ord-105"]
    assert keys(dim, "customer_key") == ["cust-1001"]
    kpis = reports.sales_kpis(model.sales_performance(fact, dim)).collect()[0]
    assert kpis["revenue"] == pytest.approx(195.50) and kpis["orders"] == 2
    assert kpis["average_ticket"] == pytest.approx(97.75)


def test_every_event_and_both_files(spark):
    customers, rej, loaded, dim, fact = run_all(spark, EVENTS, FILE_A + FILE_B)
    rows = {r["customer_id"]: r for r in customers.collect()}
    assert sorted(rows) == ["cust-1001", "cust-1002"]
    assert rows["cust-1001"]["email"] == "ana.new@example.com" and rows["cust-1001"]["is_active"] is False
    assert keys(loaded, "order_id") == ["ORD-101", "ORD-102", "ORD-103"]
    assert keys(rej, "record_key") == ["cust-1003", "ord-104", "ord-105", "ord-999"]
    assert keys(dim, "customer_key") == ["cust-1002"]
    assert keys(fact, "order_id") == ["ORD-103"]
    health = {(r[0], r[1]): r[2] for r in reports.platform_health(rej).collect()}
    assert health == {("customers", "email_invalid"): 1, ("orders", "customer_not_found"): 3}


def test_invalid_newest_event_hides_older_valid_one(spark):
    events = [
        ("cust-1", "2026-01-01 00:00:00", doc("cust-1", "Dee", "dee@example.com")),
        ("cust-1", "2026-01-02 00:00:00", doc("cust-1", "", "dee@example.com")),
    ]
    log = log_df(spark, events)
    state = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log, AS_OF)
    assert state.count() == 0
    first = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log_df(spark, events[:1]), AS_OF)
    second = pipeline.customers_incremental(first, log, AS_OF)
    assert [r["name"] for r in second.collect()] == ["Dee"]


def test_missing_email_or_signup_is_neither_merged_nor_rejected(spark):
    events = [
        ("cust-1", "2026-01-01 00:00:00", doc("cust-1", "Eve", None)),
        ("cust-2", "2026-01-01 00:00:00", doc("cust-2", "Fay", "fay@example.com", signup=None)),
    ]
    log = log_df(spark, events)
    assert pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log, AS_OF).count() == 0
    assert pipeline.quarantine_customers(log, spark.createDataFrame([], REJECTIONS), AS_OF).count() == 0
    strict = quality.violations(pipeline.audited_changes(log), AS_OF, unknown="reject")
    assert strict.count() == 2


def test_delete_is_quarantined_and_keeps_silver_row(spark):
    events = [
        ("cust-1", "2026-01-01 00:00:00", doc("cust-1", "Gus", "gus@example.com")),
        ("cust-1", "2026-01-02 00:00:00", "{}"),
    ]
    state = pipeline.customers_incremental(spark.createDataFrame([], CUSTOMERS), log_df(spark, events[:1]), AS_OF)
    log = log_df(spark, events)
    after = pipeline.customers_incremental(state, log, AS_OF)
    assert [r["name"] for r in after.collect()] == ["Gus"]
    rej = pipeline.quarantine_customers(log, spark.createDataFrame([], REJECTIONS), AS_OF).collect()
    assert [(r["error_reason"], r["rejected_payload"]) for r in rej] == [("name_missing", "{}")]


def test_equal_or_older_event_does_not_update(spark):
    state = spark.createDataFrame(
        [("cust-1", "Old", "old@example.com", True, ts("2026-01-01 00:00:00"), ts("2026-03-01 00:00:00"))], CUSTOMERS)
    events = [
        ("cust-1", "2026-03-01 00:00:00", doc("cust-1", "Same Time", "same@example.com")),
        ("cust-1", "2026-02-01 00:00:00", doc("cust-1", "Older", "older@example.com")),
    ]
    after = pipeline.customers_incremental(state, log_df(spark, events), AS_OF).collect()
    assert after[0]["name"] == "Old"


def test_raw_id_case_variants_both_load(spark):
    raw = raw_df(spark, [
        ("ord-1", "cust-1", "prod-1", 10.0, "2026-01-01 00:00:00"),
        ("ORD-1", "cust-1", "prod-1", 10.0, "2026-01-01 00:00:00"),
    ])
    customers = spark.createDataFrame([("cust-1", "H", "h@example.com", True, None, None)], CUSTOMERS)
    loaded = pipeline.orders_incremental(spark.createDataFrame([], ORDERS), raw, customers, AS_OF)
    assert keys(loaded, "order_id") == ["ORD-1", "ORD-1"]
    assert dedup_orders_normalized(raw).count() == 1


def test_padded_customer_id_is_loaded_and_quarantined(spark):
    raw = raw_df(spark, [("ord-1", " cust-1", "prod-1", 10.0, "2026-01-01 00:00:00")])
    customers = spark.createDataFrame([("cust-1", "H", "h@example.com", True, None, None)], CUSTOMERS)
    loaded = pipeline.orders_incremental(spark.createDataFrame([], ORDERS), raw, customers, AS_OF)
    rej = pipeline.quarantine_orders(raw, customers, spark.createDataFrame([], REJECTIONS), AS_OF)
    assert loaded.count() == 1 and rej.count() == 1


def test_non_positive_amounts_are_dropped_silently(spark):
    raw = raw_df(spark, [
        ("ord-1", "cust-1", "p", 0.0, "2026-01-01 00:00:00"),
        ("ord-2", "cust-1", "p", -1.0, "2026-01-01 00:00:00"),
        ("ord-3", "cust-1", "p", float("nan"), "2026-01-01 00:00:00"),
    ])
    customers = spark.createDataFrame([("cust-1", "H", "h@example.com", True, None, None)], CUSTOMERS)
    assert pipeline.orders_incremental(spark.createDataFrame([], ORDERS), raw, customers, AS_OF).count() == 0
    assert pipeline.quarantine_orders(raw, customers, spark.createDataFrame([], REJECTIONS), AS_OF).count() == 0


def test_orphan_versions_recorded_once_per_run(spark):
    v1 = ("ord-9", "cust-x", "p", 1.0, "2026-01-01 00:00:00")
    v2 = ("ord-9", "cust-x", "p", 2.0, "2026-01-01 01:00:00")
    v3 = ("ord-9", "cust-x", "p", 3.0, "2026-01-01 02:00:00")
    none = spark.createDataFrame([], CUSTOMERS)
    first = pipeline.quarantine_orders(raw_df(spark, [v1, v2]), none, spark.createDataFrame([], REJECTIONS), AS_OF)
    assert first.count() == 2
    second = pipeline.quarantine_orders(raw_df(spark, [v1, v2, v3]), none, first, AS_OF)
    assert second.count() == 0


def test_key_order_never_creates_a_new_customer_rejection(spark):
    a = '{"fields": {"name": {"stringValue": ""}, "email": {"stringValue": "x@y.z"}}}'
    b = '{"fields": {"email": {"stringValue": "x@y.z"}, "name": {"stringValue": ""}}}'
    first = pipeline.quarantine_customers(log_df(spark, [("cust-1", "2026-01-01 00:00:00", a)]),
                                          spark.createDataFrame([], REJECTIONS), AS_OF)
    again = pipeline.quarantine_customers(log_df(spark, [("cust-1", "2026-01-02 00:00:00", b)]), first, AS_OF)
    assert first.count() == 1 and again.count() == 0


def test_blank_name_and_bad_email_give_one_rejection(spark):
    log = log_df(spark, [("cust-1", "2026-01-01 00:00:00", doc("cust-1", "  ", "bad"))])
    rej = pipeline.quarantine_customers(log, spark.createDataFrame([], REJECTIONS), AS_OF).collect()
    assert [r["error_reason"] for r in rej] == ["name_missing"]


def test_unparseable_order_date_fails_by_default(spark):
    raw = raw_df(spark, [("ord-1", "cust-1", "p", 1.0, "not a date")])
    with pytest.raises(Exception):
        pipeline.orders_full_load(raw, AS_OF).collect()
    from tidewater.operators.conform import conform_orders

    assert conform_orders(raw, AS_OF, on_error="null").collect()[0]["order_date"] is None


def test_null_parent_key(spark):
    child = spark.createDataFrame([("a",), ("b",)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert keys(quality.orphans(child, parent, "k"), "k") == ["b"]
    assert quality.orphans(child, parent, "k", null_aware=True).count() == 0


def test_inactive_customer_leaves_the_fact(spark):
    events = [
        ("cust-1", "2026-01-01 00:00:00", doc("cust-1", "Ida", "ida@example.com")),
        ("cust-1", "2026-02-01 00:00:00", doc("cust-1", "Ida", "ida@example.com", active=False)),
    ]
    orders = [("ord-1", "cust-1", "p", 5.0, "2026-01-05 00:00:00")]
    _, _, loaded, dim, fact = run_all(spark, events, orders)
    assert loaded.count() == 1 and dim.count() == 0 and fact.count() == 0


def test_unicode_whitespace_is_trimmed(spark):
    log = log_df(spark, [("cust-1", "2026-01-01 00:00:00", doc("cust-1", " \tJo  ", "  JO@Example.COM\t"))])
    row = pipeline.customers_full_load(log).collect()[0]
    assert row["name"] == "Jo" and row["email"] == "jo@example.com"


def test_latest_tie_breaks_by_payload_and_repeats_count_once(spark):
    t = "2026-01-01 00:00:00"
    a, b = doc("cust-1", "Aa", "a@example.com"), doc("cust-1", "Bb", "b@example.com")
    log = log_df(spark, [("cust-1", t, a), ("cust-1", t, b), ("cust-1", t, b), ("cust-1", t, None)])
    row = pipeline.latest_customer_event(log).collect()
    assert len(row) == 1 and row[0]["name"] == ("Bb" if b > a else "Aa")


def test_orders_dedup_tie_break(spark):
    raw = raw_df(spark, [
        ("ord-1", "cust-1", "p", 5.0, "2026-01-01 00:00:00"),
        ("ord-1", "cust-1", "p", 6.0, "2026-01-01 00:00:00"),
        ("ord-1", "cust-2", "p", 6.0, "2026-01-01 00:00:00"),
        ("ord-1", "cust-9", "p", 9.0, " 2025-01-01 00:00:00"),
    ])
    row = dedup_orders(raw).collect()
    assert [(r["customer_id"], r["amount"]) for r in row] == [("cust-2", 6.0)]


def test_edge_white_space_is_stripped_without_patterns(spark):
    """Every ASCII space and Unicode separator goes at both ends, and nothing else; each order date is parsed once."""
    edges = "\t\n\v\f\r \u00a0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    texts = [None, "", edges, f"{edges}a{edges}b{edges}", "\u200ba\u200b", "a \u0085"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    got = [r.t for r in rows.select("n", trim_ws("t").alias("t")).orderBy("n").collect()]
    assert got == [None, "", "", f"a{edges}b", "\u200ba\u200b", "a \u0085"]
    raw = spark.createDataFrame([], RAW_ORDERS)
    plan = conform_orders(raw, "2026-07-01 00:00:00")._jdf.queryExecution().analyzed().toString()
    assert "regexp" not in plan and plan.count("try_to_timestamp(") == 1


def test_audit_reads_each_customer_attribute_once(spark):
    """The rules see finished attributes, wherever the optimizer moves their filter."""
    log = log_df(spark, [("cust-1", "2026-01-01 00:00:00", doc("cust-1", " ", "ida@example.com"))])
    broken = quality.violations(pipeline.audited_changes(log), AS_OF)
    assert [r.error_reason for r in broken.collect()] == ["name_missing"]
    plan = broken._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("variant_get" in line for line in filters)
