"""Queries without reference SQL, checked against plain-Python versions
computed independently over the same tables."""

import datetime as dt
import hashlib
import json
import os
import re

import pandas as pd
import pytest

from tidewater.plans import customers, governance, orders, refresh, streams

AS_OF = dt.datetime(2026, 7, 1)
SCALES = ["sf0.001", "odd"]
WS = re.compile(r"^[\s\u0085   -     　]+|"
                r"[\s\u0085   -     　]+$")


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(scale, name):
    return pd.read_parquet(os.path.join(folder(scale), f"{name}.parquet"))


def trim(s):
    return None if s is None else WS.sub("", s)


def parse(text):
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return None


def canon(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def typed(doc, kind, name):
    if not isinstance(doc, dict):
        return None
    f = doc.get("fields")
    if not isinstance(f, dict) or not isinstance(f.get(name), dict):
        return None
    return f[name].get(kind)


def instant(text):
    if not isinstance(text, str):
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$", text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}")
    if m.group(4) != "Z":
        sign = 1 if m.group(4)[0] == "+" else -1
        hh, mm = int(m.group(4)[1:3]), int(m.group(4)[4:6])
        base -= sign * dt.timedelta(hours=hh, minutes=mm)
    return base


def reason(doc):
    name = trim(typed(doc, "stringValue", "name"))
    email = typed(doc, "stringValue", "email")
    email = None if email is None else trim(email).lower()
    signup = instant(typed(doc, "timestampValue", "signup_date"))
    if not name:
        return "name_missing"
    if email is not None and not re.search(r"@.*\.", email, re.S):
        return "email_invalid"
    if signup is not None and signup > AS_OF:
        return "signup_in_future"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_customers(spark, scale):
    log = table(scale, "customer_changes")
    rej = table(scale, "rejections")
    seen = {(k, canon(parse(p))) for t, k, p in zip(rej.table_name, rej.record_key, rej.rejected_payload)
            if t == "customers" and parse(p) is not None}
    want = set()
    for key, data in zip(log.document_id, log.data):
        doc = parse(data)
        r = reason(doc)
        if r is None:
            continue
        payload = None if doc is None else canon(doc)
        if (key, payload) not in seen:
            want.add((key, r, payload))
    got = customers.quarantine_customers(spark, folder(scale)).toPandas()
    got_set = {(k, r, None if p is None else canon(json.loads(p))) for k, r, p in
               zip(got.record_key, got.error_reason, got.rejected_payload)}
    assert len(got) == len(got_set) == len(want)
    assert got_set == want
    assert (got.table_name == "customers").all()


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_quarantine_orders(spark, scale):
    parent = {r[0] for r in customers.customers_incremental(spark, folder(scale)).select("customer_id").collect()}
    raw = table(scale, "orders_raw")
    rej = table(scale, "rejections")
    recorded = set(rej.record_key[rej.table_name == "orders"])
    want = set()
    for i, c, p, a, d in zip(raw.id, raw.customer_id, raw.product_id, raw.amount, raw.order_date):
        if c in parent or i in recorded:
            continue
        amount = "NaN" if a != a else a
        want.add((i, canon({"customer_id": c, "product_id": p, "amount": amount, "order_date": d})))
    got = orders.quarantine_orders(spark, folder(scale)).toPandas()
    got_set = {(k, canon(json.loads(p))) for k, p in zip(got.record_key, got.rejected_payload)}
    assert len(got) == len(want) and got_set == want
    assert set(got.error_reason) <= {"customer_not_found"}


# -- an independent reading of the protobuf wire format ----------------------

def varint(buf, i):
    shift = value = 0
    while True:
        if i >= len(buf):
            raise ValueError("truncated")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value, i


def fields_of(buf):
    i, out = 0, []
    while i < len(buf):
        tag, i = varint(buf, i)
        num, wire = tag >> 3, tag & 7
        if wire == 0:
            v, i = varint(buf, i)
        elif wire == 2:
            n, i = varint(buf, i)
            if i + n > len(buf):
                raise ValueError("truncated")
            v, i = buf[i:i + n], i + n
        elif wire == 1:
            v, i = buf[i:i + 8], i + 8
        elif wire == 5:
            v, i = buf[i:i + 4], i + 4
        else:
            raise ValueError("wire type")
        if i > len(buf):
            raise ValueError("truncated")
        out.append((num, v))
    return out


def stamp(buf):
    secs = nanos = 0
    for n, v in fields_of(buf):
        if n == 1:
            secs = v
        elif n == 2:
            nanos = v
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs, microseconds=nanos // 1000)


def value_of(buf):
    out = {}
    for n, v in fields_of(buf):
        if n == 1:
            out = {"booleanValue": bool(v)}
        elif n == 2:
            out = {"integerValue": str(v - (1 << 64) if v >= 1 << 63 else v)}
        elif n == 10:
            out = {"timestampValue": stamp(v)}
        elif n == 11:
            out = {"nullValue": None}
        elif n == 17:
            out = {"stringValue": v.decode("utf-8")}
    return out


def document(buf):
    out = {}
    for n, v in fields_of(buf):
        if n == 1:
            out["name"] = v.decode("utf-8")
        elif n == 2:
            entry = dict(fields_of(v))
            out.setdefault("fields", {})[entry.get(1, b"").decode("utf-8")] = value_of(entry.get(2, b""))
        elif n == 3:
            out["createTime"] = stamp(v)
        elif n == 4:
            out["updateTime"] = stamp(v)
    return out


def decode(body):
    try:
        value = None
        for n, v in fields_of(bytes(body)):
            if n == 1:
                value = document(v)
            elif n == 2:
                document(v)
        return {} if value is None else value
    except (ValueError, UnicodeDecodeError):
        return None


def normalise_times(obj):
    if isinstance(obj, dict):
        return {k: normalise_times(v) for k, v in obj.items()}
    if isinstance(obj, str) and re.match(r"^\d{4}-\d{2}-\d{2}T", obj):
        return instant(obj)
    return obj


def mask(email):
    if email is None:
        return None
    if email.count("@") == 1 and all(email.split("@")):
        return "XXXXX@" + email.split("@")[1]
    return hashlib.sha256(email.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("scale", SCALES)
def test_mask_rejected_payloads(spark, scale):
    rej = table(scale, "rejections")
    want = []
    for t, p in zip(rej.table_name, rej.rejected_payload):
        doc = parse(p)
        if doc is None:
            want.append(None)
            continue
        email = typed(doc, "stringValue", "email") if t == "customers" else None
        if isinstance(email, str):
            doc["fields"]["email"]["stringValue"] = mask(trim(email).lower())
        want.append(canon(doc))
    got = governance.mask_rejected_payloads(spark, folder(scale)).toPandas()
    got_payloads = [None if p is None else canon(json.loads(p)) for p in got.rejected_payload]
    assert sorted(map(str, got_payloads)) == sorted(map(str, want))


def test_refresh_rerun_changes_nothing(spark):
    assert refresh.refresh_rerun(spark, folder("sf0.001")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_rejections(spark, scale):
    log = table(scale, "customer_changes")
    want = set()
    for key, data in zip(log.document_id, log.data):
        doc = parse(data)
        r = reason(doc)
        if r is not None:
            want.add((key, r, None if doc is None else canon(doc)))
    got = customers.distinct_rejections(spark, folder(scale)).toPandas()
    got_set = {(k, r, None if p is None else canon(json.loads(p)))
               for k, r, p in zip(got.record_key, got.error_reason, got.rejected_payload)}
    assert len(got) == len(want) and got_set == want


def _rows(df):
    from tests.helpers import rows

    return sorted(rows(df.toPandas()), key=str)


def test_two_runs_equal_in_memory_composition(spark):
    from pyspark.sql import functions as F

    from tidewater.plans import pipeline
    from tidewater.plans.inputs import Inputs

    i = Inputs(spark, folder("sf0.001"))
    t1 = "2026-01-01 00:00:00"
    log1, raw1 = pipeline.visible_before(i.changes, i.raw_orders, t1)
    c1 = pipeline.customers_incremental(i.customer_state, log1, t1)
    c2 = pipeline.customers_incremental(c1, i.changes, pipeline.AS_OF)
    assert _rows(refresh.refresh_two_runs(spark, folder("sf0.001"))) == _rows(c2)

    r1c = pipeline.quarantine_customers(log1, i.rejections, t1)
    seen = i.rejections.unionByName(r1c)
    r1o = pipeline.quarantine_orders(raw1, c1, seen, t1)
    seen = seen.unionByName(r1o)
    r2c = pipeline.quarantine_customers(i.changes, seen, pipeline.AS_OF)
    seen = seen.unionByName(r2c)
    r2o = pipeline.quarantine_orders(i.raw_orders, c2, seen, pipeline.AS_OF)
    want = r1c.unionByName(r1o).unionByName(r2c).unionByName(r2o)
    got = refresh.quarantine_two_runs(spark, folder("sf0.001"))
    assert _rows(got) == _rows(want)
    assert got.filter(F.col("rejected_at") == F.lit(t1).cast("timestamp")).count() == r1c.count() + r1o.count()


def test_quarantine_union_is_both_audits(spark):
    from tidewater.plans import health

    got = health.quarantine_union(spark, folder("sf0.001"))
    c = customers.quarantine_customers(spark, folder("sf0.001"))
    o = orders.quarantine_orders(spark, folder("sf0.001"))
    assert _rows(got) == _rows(c.unionByName(o))


@pytest.mark.parametrize("scale", SCALES)
def test_streamed_audit_and_upsert_equal_batch(spark, scale):
    q_stream = streams.stream_quarantine_customers(spark, folder(scale)).drop("rejected_at")
    q_batch = customers.quarantine_customers(spark, folder(scale)).drop("rejected_at")
    assert _rows(q_stream) == _rows(q_batch)
    u_stream = streams.stream_customers_upsert(spark, folder(scale))
    u_batch = customers.customers_incremental(spark, folder(scale))
    assert _rows(u_stream) == _rows(u_batch)
