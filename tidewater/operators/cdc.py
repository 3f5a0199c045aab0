"""Change capture: event selection, envelope parsing and body decoding.

A document store emits one event per write. The envelope carries the
subject path, type, time and database; the binary body is a protobuf
``DocumentEventData {1: value Document, 2: old_value Document}`` with
``Document {1: name, 2: fields map<string, Value>, 3: create_time,
4: update_time}`` and ``Value`` using 1 boolean, 2 integer, 3 double,
5 reference, 6 map, 8 geo point, 9 array, 10 timestamp, 11 null, 17 string,
18 bytes. The decoded new state becomes the
change log's JSON ``data`` column (``{}`` for a delete).
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
from collections.abc import Callable

import pandas as pd
from google.protobuf.message import DecodeError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import parse_instant
from tidewater.schemas import CHANGE_LOG, enforce_schema

WRITTEN = "doc.v1.written"
DEFAULT_DATABASE = "(default)"


def select_changes(events: DataFrame, event_type: str = WRITTEN, database: str = DEFAULT_DATABASE,
                   collection: str = "customers") -> DataFrame:
    """Events of one type and database on ``documents/<collection>/<id>``.

    The id is exactly one non-empty path segment; nested paths, other
    collections and missing subjects are dropped. Matching is case-sensitive.
    """
    pattern = rf"^documents/{collection}/[^/]+$"
    return events.filter(
        (F.col("type") == F.lit(event_type))
        & (F.col("database") == F.lit(database))
        & F.col("subject").rlike(pattern)
    )


def document_id(subject: Column) -> Column:
    """Last ``/`` segment of the subject, or ``unknown`` without a slash."""
    return F.when(subject.contains("/"), F.substring_index(subject, "/", -1)).otherwise(F.lit("unknown"))


def parse_envelope(events: DataFrame) -> DataFrame:
    """Add document_id, event_type (``unknown`` when missing) and event_timestamp."""
    return events.withColumns({
        "document_id": document_id(F.col("subject")),
        "event_type": F.coalesce(F.col("type"), F.lit("unknown")),
        "event_timestamp": parse_instant("time"),
    })


# -- protobuf body ------------------------------------------------------------

_CLASS = None


def _event_message_class():
    """Message class of DocumentEventData, built from a descriptor in code."""
    global _CLASS
    if _CLASS is not None:
        return _CLASS
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FieldDescriptorProto
    f = descriptor_pb2.FileDescriptorProto(name="tidewater/document_event.proto", package="tidewater.cdc", syntax="proto3")

    ts = f.message_type.add(name="Timestamp")
    ts.field.add(name="seconds", number=1, type=fdp.TYPE_INT64, label=fdp.LABEL_OPTIONAL)
    ts.field.add(name="nanos", number=2, type=fdp.TYPE_INT32, label=fdp.LABEL_OPTIONAL)

    point = f.message_type.add(name="LatLng")
    point.field.add(name="latitude", number=1, type=fdp.TYPE_DOUBLE, label=fdp.LABEL_OPTIONAL)
    point.field.add(name="longitude", number=2, type=fdp.TYPE_DOUBLE, label=fdp.LABEL_OPTIONAL)
    array = f.message_type.add(name="ArrayValue")
    array.field.add(name="values", number=1, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_REPEATED, type_name=".tidewater.cdc.Value")

    def add_fields(message, number: int) -> None:
        """A map from field name to value."""
        entry = message.nested_type.add(name="FieldsEntry")
        entry.options.map_entry = True
        entry.field.add(name="key", number=1, type=fdp.TYPE_STRING, label=fdp.LABEL_OPTIONAL)
        entry.field.add(name="value", number=2, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_OPTIONAL, type_name=".tidewater.cdc.Value")
        message.field.add(name="fields", number=number, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_REPEATED,
                          type_name=f".tidewater.cdc.{message.name}.FieldsEntry")

    add_fields(f.message_type.add(name="MapValue"), 1)

    val = f.message_type.add(name="Value")
    val.oneof_decl.add(name="value_type")
    for name, number, typ, type_name in (
        ("boolean_value", 1, fdp.TYPE_BOOL, None),
        ("integer_value", 2, fdp.TYPE_INT64, None),
        ("double_value", 3, fdp.TYPE_DOUBLE, None),
        ("reference_value", 5, fdp.TYPE_STRING, None),
        ("map_value", 6, fdp.TYPE_MESSAGE, ".tidewater.cdc.MapValue"),
        ("geo_point_value", 8, fdp.TYPE_MESSAGE, ".tidewater.cdc.LatLng"),
        ("array_value", 9, fdp.TYPE_MESSAGE, ".tidewater.cdc.ArrayValue"),
        ("timestamp_value", 10, fdp.TYPE_MESSAGE, ".tidewater.cdc.Timestamp"),
        ("null_value", 11, fdp.TYPE_INT32, None),
        ("string_value", 17, fdp.TYPE_STRING, None),
        ("bytes_value", 18, fdp.TYPE_BYTES, None),
    ):
        fld = val.field.add(name=name, number=number, type=typ, label=fdp.LABEL_OPTIONAL, oneof_index=0)
        if type_name:
            fld.type_name = type_name

    doc = f.message_type.add(name="Document")
    doc.field.add(name="name", number=1, type=fdp.TYPE_STRING, label=fdp.LABEL_OPTIONAL)
    add_fields(doc, 2)
    doc.field.add(name="create_time", number=3, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_OPTIONAL,
                  type_name=".tidewater.cdc.Timestamp")
    doc.field.add(name="update_time", number=4, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_OPTIONAL,
                  type_name=".tidewater.cdc.Timestamp")

    ev = f.message_type.add(name="DocumentEventData")
    ev.field.add(name="value", number=1, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_OPTIONAL,
                 type_name=".tidewater.cdc.Document")
    ev.field.add(name="old_value", number=2, type=fdp.TYPE_MESSAGE, label=fdp.LABEL_OPTIONAL,
                 type_name=".tidewater.cdc.Document")

    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    _CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName("tidewater.cdc.DocumentEventData"))
    return _CLASS


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _rfc3339(ts) -> str:
    when = _EPOCH + dt.timedelta(seconds=ts.seconds)
    text = when.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.nanos:
        text += f".{ts.nanos:09d}"
    return text + "Z"


def _value(v) -> dict:
    kind = v.WhichOneof("value_type")
    if kind == "string_value":
        return {"stringValue": v.string_value}
    if kind == "boolean_value":
        return {"booleanValue": v.boolean_value}
    if kind == "integer_value":
        return {"integerValue": str(v.integer_value)}
    if kind == "timestamp_value":
        return {"timestampValue": _rfc3339(v.timestamp_value)}
    if kind == "null_value":
        return {"nullValue": None}
    if kind == "double_value":
        return {"doubleValue": v.double_value if math.isfinite(v.double_value) else str(v.double_value).replace("inf", "Infinity").replace("nan", "NaN")}
    if kind == "reference_value":
        return {"referenceValue": v.reference_value}
    if kind == "geo_point_value":
        return {"geoPointValue": {"latitude": v.geo_point_value.latitude, "longitude": v.geo_point_value.longitude}}
    if kind == "bytes_value":
        return {"bytesValue": base64.b64encode(v.bytes_value).decode()}
    if kind == "array_value":
        return {"arrayValue": {"values": [_value(x) for x in v.array_value.values]}}
    if kind == "map_value":
        return {"mapValue": {"fields": _fields(v.map_value.fields)}}
    return {}


def _fields(fields) -> dict:
    return {k: _value(fields[k]) for k in sorted(fields)}


def _document(d) -> dict:
    out: dict = {}
    if d.name:
        out["name"] = d.name
    if len(d.fields):
        out["fields"] = _fields(d.fields)
    if d.HasField("create_time"):
        out["createTime"] = _rfc3339(d.create_time)
    if d.HasField("update_time"):
        out["updateTime"] = _rfc3339(d.update_time)
    return out


def _state(body: bytes | None) -> dict | None:
    """The new document state, empty for a delete, None if undecodable."""
    if body is None:
        return None
    msg = _event_message_class()()
    try:
        msg.ParseFromString(bytes(body))
        return _document(msg.value) if msg.HasField("value") else {}
    except (DecodeError, OverflowError):  # malformed, or a time beyond the calendar
        return None


def decode_body(body: bytes | None) -> str | None:
    """JSON of the new document state, ``{}`` for a delete, None if undecodable."""
    state = _state(body)
    return None if state is None else json.dumps(state, ensure_ascii=False, separators=(", ", ": "))


#: Names of the value kinds by their key in the decoded document.
KINDS = {
    "booleanValue": "boolean", "integerValue": "integer", "doubleValue": "double", "referenceValue": "reference",
    "mapValue": "map", "geoPointValue": "geo_point", "arrayValue": "array", "timestampValue": "timestamp",
    "nullValue": "null", "stringValue": "string", "bytesValue": "bytes",
}
_FIELD_KINDS = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field_path", T.StringType()), T.StructField("kind", T.StringType())]))),
])


def field_kinds(body: bytes | None) -> tuple[str | None, list[tuple[str, str]]]:
    """A document's collection, and each path in it with the kinds of value found there.

    A map's entry adds ``.name`` to the path and an array's elements add ``[]``.
    """
    state, found = _state(body) or {}, set()

    def walk(path: str, value: dict) -> None:
        for key, inner in value.items():
            found.add((path, KINDS[key]))
            if key == "mapValue":
                for name, entry in inner["fields"].items():
                    walk(f"{path}.{name}", entry)
            elif key == "arrayValue":
                for element in inner["values"]:
                    walk(f"{path}[]", element)

    for name, value in state.get("fields", {}).items():
        walk(name, value)
    return ([None, *state.get("name", "").split("/")])[-2], sorted(found)


@F.pandas_udf(_FIELD_KINDS)
def _kinds_of_bodies(bodies: pd.Series) -> pd.DataFrame:
    found = [field_kinds(body) for body in bodies]
    return pd.DataFrame({
        "collection": pd.Series([c for c, _ in found], dtype=object),
        "fields": [[{"field_path": p, "kind": k} for p, k in fields] for _, fields in found],
    })


def profile_fields(events: DataFrame) -> DataFrame:
    """Events, first and last time by collection, field path and value kind.

    Shows new fields and changed kinds of the source. An event delivered
    more than once counts once.
    """
    from tidewater.session import ensure_importable

    ensure_importable(events.sparkSession)
    read = events.select("event_id", parse_instant("time").alias("seen"), _kinds_of_bodies.asNondeterministic()("body").alias("doc"))
    fields = read.select("event_id", "seen", "doc.collection", F.explode("doc.fields").alias("f"))
    once = fields.groupBy("collection", "f.field_path", "f.kind", "event_id").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    return once.groupBy("collection", "field_path", "kind").agg(
        F.count("*").alias("events"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


@F.pandas_udf(T.StringType())
def _decode_bodies(bodies: pd.Series) -> pd.Series:
    return bodies.map(decode_body)


def decode_changes(df: DataFrame, body_col: str = "body", out_col: str = "data") -> DataFrame:
    """Add the decoded JSON state of each body (NULL when it does not decode).

    Decoding runs in Arrow batches on the executors; everything around it
    stays in the JVM.
    """
    from tidewater.session import ensure_importable

    ensure_importable(df.sparkSession)
    # Non-deterministic to the planner, so that filters on the result don't decode a body again.
    return df.withColumn(out_col, _decode_bodies.asNondeterministic()(F.col(body_col)))


def captured_changes(events: DataFrame, collection: str = "customers") -> DataFrame:
    """Matching events with their envelope and decoded body."""
    return decode_changes(parse_envelope(select_changes(events, collection=collection)))


def change_log_rows(captured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(change-log rows, set-aside events) of ``captured_changes``.

    Events with a time and a decodable body become change-log rows (one per
    delivery), the others are set aside with their reason instead of failing
    the load.
    """
    good = F.col("event_timestamp").isNotNull() & F.col("data").isNotNull()
    rows = enforce_schema(captured.filter(good), CHANGE_LOG)
    reason = F.when(F.col("event_timestamp").isNull(), F.lit("time_missing")).otherwise(F.lit("body_undecodable"))
    aside = captured.filter(~good).select("event_id", "subject", "type", "time", "database", "body",
                                          reason.alias("reason"))
    return rows, aside


def capture(events: DataFrame, log: Callable[[DataFrame], None], aside: Callable[[DataFrame], None]) -> None:
    """Decode each matching event once, then hand change-log rows to ``log`` and the rest to ``aside``, which write them."""
    captured = captured_changes(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rest = change_log_rows(captured)
        log(rows)
        aside(rest)
    finally:
        captured.unpersist()
