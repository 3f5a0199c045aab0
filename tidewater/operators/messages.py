"""Decode protobuf messages of any type, from descriptors that come with the data or the caller.

Message classes are built on the executors from descriptor sets (what
``protoc --include_imports --descriptor_set_out`` writes), so a new type needs
no new code. Messages become protobuf's standard JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from google.protobuf import descriptor_pb2, descriptor_pool, json_format, message_factory
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_importable


@lru_cache(maxsize=1024)
def message_type(descriptors: bytes, message: str) -> tuple[type, descriptor_pool.DescriptorPool]:
    """The class of a message and the types it can refer to; imported files stand before those that import them.

    Each descriptor set is a world of its own, so two may define one name differently.
    """
    pool = descriptor_pool.DescriptorPool()
    for file in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
        pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(message)), pool


def message_json(body: bytes | None, descriptors: bytes | None, message: str | None) -> str | None:
    """Standard JSON of a message; None if the body, its type or its descriptors are missing or broken."""
    if body is None or descriptors is None or message is None:
        return None
    try:
        kind, pool = message_type(bytes(descriptors), message)
        value = json_format.MessageToDict(kind.FromString(bytes(body)), descriptor_pool=pool)
    except Exception:  # what broken bytes raise depends on where they break
        return None
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def decode_messages(df: DataFrame, descriptors: bytes, message: str, body_col: str = "body", out_col: str = "data") -> DataFrame:
    """Add the JSON of each body, a ``message`` of the given descriptor set; null where it does not decode."""
    ensure_importable(df.sparkSession)

    @F.pandas_udf("string")
    def decode(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: message_json(body, descriptors, message)).astype(object)

    return df.withColumn(out_col, decode.asNondeterministic()(F.col(body_col)))


#: Bytes of descriptors up to which a registry is sent to every executor once.
SHARED_BYTES = 64 << 20


def decode_registered(events: DataFrame, schemas: DataFrame, out_col: str = "data", shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Add the JSON of each event's ``body``, decoded as the message its ``schema_id`` stands for in ``schemas``.

    ``schemas`` has ``schema_id``, ``message_name`` and ``descriptors``. The result
    is null where the id is null or not registered, or the body does not decode.
    A registry of up to ``shared_bytes`` goes to the executors as a whole; a
    larger one is joined, and each row brings its own descriptors along.
    """
    spark = events.sparkSession
    ensure_importable(spark)
    size = schemas.agg(F.coalesce(F.sum(F.octet_length("descriptors")), F.lit(0))).first()[0]
    if size > shared_bytes:
        @F.pandas_udf("string")
        def decode_own(bodies: pd.Series, descriptors: pd.Series, names: pd.Series) -> pd.Series:
            return pd.Series(list(map(message_json, bodies, descriptors, names)), dtype=object)

        known = schemas.select(F.col("schema_id").alias("_schema"), F.col("message_name").alias("_message"), F.col("descriptors").alias("_descriptors"))
        joined = events.join(known, F.col("schema_id") == F.col("_schema"), "left")
        return joined.withColumn(out_col, decode_own.asNondeterministic()("body", "_descriptors", "_message")).drop("_schema", "_message", "_descriptors")

    registry = spark.sparkContext.broadcast({r.schema_id: (bytes(r.descriptors), r.message_name) for r in schemas.where(
        "schema_id IS NOT NULL AND descriptors IS NOT NULL AND message_name IS NOT NULL").collect()})

    @F.pandas_udf("string")
    def decode_known(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for bodies, ids in batches:
            yield pd.Series([message_json(body, *registry.value.get(i, (None, None))) for body, i in zip(bodies, ids)], dtype=object)

    return events.withColumn(out_col, decode_known.asNondeterministic()("body", "schema_id"))
