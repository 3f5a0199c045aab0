"""Change-event decoding: exact round trips through the protobuf body."""

import json

from pyspark.sql import functions as F

from tidewater.operators import cdc


def _event(name="projects/p/databases/(default)/documents/customers/cust-1", **fields):
    cls = cdc._event_message_class()
    msg = cls()
    doc = msg.value
    doc.name = name
    for key, (kind, value) in fields.items():
        v = doc.fields[key]
        if kind == "string":
            v.string_value = value
        elif kind == "bool":
            v.boolean_value = value
        elif kind == "int":
            v.integer_value = value
        elif kind == "ts":
            v.timestamp_value.seconds, v.timestamp_value.nanos = value
        elif kind == "null":
            v.null_value = 0
    doc.create_time.seconds = 1_700_000_000
    doc.update_time.seconds, doc.update_time.nanos = 1_700_000_100, 123_456_789
    return msg


def test_round_trip_of_every_value_kind():
    msg = _event(name_=("string", "Zoë"), active=("bool", True), tier=("int", 3),
                 signup_date=("ts", (1_600_000_000, 500_000_000)), gone=("null", None))
    out = json.loads(cdc.decode_body(msg.SerializeToString()))
    assert out["name"].endswith("cust-1")
    assert out["fields"]["name_"] == {"stringValue": "Zoë"}
    assert out["fields"]["active"] == {"booleanValue": True}
    assert out["fields"]["tier"] == {"integerValue": "3"}
    assert out["fields"]["signup_date"] == {"timestampValue": "2020-09-13T12:26:40.500000000Z"}
    assert out["fields"]["gone"] == {"nullValue": None}
    assert out["createTime"] == "2023-11-14T22:13:20Z"
    assert out["updateTime"] == "2023-11-14T22:15:00.123456789Z"


def test_delete_decodes_to_empty_object_and_truncation_to_none():
    cls = cdc._event_message_class()
    deleted = cls()
    deleted.old_value.name = "x"
    assert cdc.decode_body(deleted.SerializeToString()) == "{}"
    full = _event(email=("string", "a@b.c")).SerializeToString()
    # A deliberately truncated body, made up for the test.
    assert cdc.decode_body(full[:-7]) is None
    assert cdc.decode_body(None) is None


def test_change_log_rows_filter_decode_and_set_aside(spark):
    good = _event(email=("string", "a@b.c")).SerializeToString()
    # Deliberately corrupted input, made up for the test.
    truncated = good[:-7]
    rows = [
        ("e1", "documents/customers/cust-1", "doc.v1.written", "2026-01-01T00:00:00.123456789Z", "(default)", good),
        ("e1", "documents/customers/cust-1", "doc.v1.written", "2026-01-01T00:00:00.123456789Z", "(default)", good),
        ("e2", "documents/customers/cust-2", "doc.v1.written", None, "(default)", good),
        ("e3", "documents/customers/cust-3", "doc.v1.written", "2026-01-01T00:00:00+00:00", "(default)", truncated),
        ("e4", "documents/customers/cust-4/addresses/a1", "doc.v1.written", "2026-01-01T00:00:00Z", "(default)", good),
        ("e5", "documents/carts/cust-5", "doc.v1.written", "2026-01-01T00:00:00Z", "(default)", good),
        ("e6", "documents/customers/cust-6", "doc.v1.written", "2026-01-01T00:00:00Z", "staging", good),
        ("e7", None, "doc.v1.written", "2026-01-01T00:00:00Z", "(default)", good),
    ]
    ev = spark.createDataFrame(rows, "event_id string, subject string, type string, time string, database string, body binary")
    log, aside = cdc.change_log_rows(cdc.captured_changes(ev))
    got = log.collect()
    assert [r["document_id"] for r in got] == ["cust-1", "cust-1"]
    assert str(got[0]["event_timestamp"]) == "2026-01-01 00:00:00.123456"
    assert sorted(r["reason"] for r in aside.collect()) == ["body_undecodable", "time_missing"]
    env = cdc.parse_envelope(ev).filter(F.col("event_id") == "e7").collect()[0]
    assert env["document_id"] == "unknown"


def test_field_profile_walks_maps_and_arrays(spark):
    message = cdc._event_message_class()()
    message.value.name = "projects/p/databases/(default)/documents/carts/c1"
    items = message.value.fields["items"].array_value.values
    items.add().map_value.fields["price"].double_value = 1.5
    items.add().string_value = "gift"
    message.value.fields["unset"].SetInParent()  # a value without a kind
    body = message.SerializeToString()
    events = [("e1", "2026-01-02T00:00:00Z", body), ("e1", "2026-01-02T00:00:00Z", body), ("e2", None, body), ("e3", "2026-01-01T00:00:00Z", b"\xff")]
    df = spark.createDataFrame(events, "event_id string, time string, body binary")
    got = {(r["field_path"], r["kind"]): r for r in cdc.profile_fields(df).collect()}
    assert set(got) == {("items", "array"), ("items[]", "map"), ("items[].price", "double"), ("items[]", "string")}
    assert {r["collection"] for r in got.values()} == {"carts"} and {r["events"] for r in got.values()} == {2}
    assert got["items", "array"]["first_seen"] == got["items", "array"]["last_seen"]
