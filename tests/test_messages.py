"""Messages of types that only their descriptors tell; all types and events are made up."""

import datetime as dt
import json

import pytest
from google.protobuf import descriptor_pb2

from tidewater.operators import messages
from tidewater.operators.messages import message_type

FIELD = descriptor_pb2.FieldDescriptorProto


def descriptors(*fields):
    """A descriptor set with one message ``shop.Note`` of the given (name, type) fields."""
    file = descriptor_pb2.FileDescriptorProto(name="note.proto", package="shop", syntax="proto3")
    note = file.message_type.add(name="Note")
    note.oneof_decl.add(name="choice")
    for number, (name, kind, *oneof) in enumerate(fields, start=1):
        note.field.add(name=name, number=number, type=kind, label=FIELD.LABEL_OPTIONAL, **({"oneof_index": 0} if oneof else {}))
    return descriptor_pb2.FileDescriptorSet(file=[file]).SerializeToString()


OLD = descriptors(("note_text", FIELD.TYPE_STRING), ("big_number", FIELD.TYPE_UINT64), ("picked", FIELD.TYPE_INT32, True))
NEW = descriptors(("total", FIELD.TYPE_STRING), ("raw", FIELD.TYPE_UINT64), ("picked", FIELD.TYPE_INT32, True))


def body(schema, **values):
    return message_type(schema, "shop.Note")[0](**values).SerializeToString()


def test_a_type_of_the_callers_own(spark):
    rows = [(1, body(OLD, note_text="é", big_number=2**63 + 1, picked=0)), (2, b"\x0a\xff"), (3, None), (4, b"")]
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in rows], "id int, body binary")
    got = {r.id: r.data for r in messages.decode_messages(df, OLD, "shop.Note").collect()}
    assert json.loads(got[1]) == {"noteText": "é", "bigNumber": str(2**63 + 1), "picked": 0}
    assert (got[2], got[3], got[4]) == (None, None, "{}")


@pytest.mark.parametrize("shared_bytes", [messages.SHARED_BYTES, 0])
def test_each_event_follows_its_own_schema(spark, shared_bytes):
    schemas = spark.createDataFrame([("v1", "shop.Note", bytearray(OLD)), ("v2", "shop.Note", bytearray(NEW)), ("bad", "shop.Note", bytearray(b"x")),
                                     ("none", "shop.Missing", bytearray(OLD))], "schema_id string, message_name string, descriptors binary")
    text = bytearray(body(OLD, note_text="a"))
    events = spark.createDataFrame([(s, text) for s in ("v1", "v2", "bad", "none", "unknown", None)], "schema_id string, body binary")
    got = {r.schema_id: r.data for r in messages.decode_registered(events, schemas, shared_bytes=shared_bytes).collect()}
    assert got == {"v1": '{"noteText":"a"}', "v2": '{"total":"a"}', "bad": None, "none": None, "unknown": None, None: None}
