"""Tags, masks and role-based reads. Emails and names are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.functions.masking import mask_email
from tidewater.operators import governance


def test_email_mask_rules(spark):
    df = spark.createDataFrame([("ana@example.com",), ("bad",), (None,), ("",), ("a@b@c",)], "email string")
    got = [r[0] for r in df.select(mask_email("email")).collect()]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == ["XXXXX@example.com", sha("bad"), None, sha(""), sha("a@b@c")]


def policies(spark):
    return spark.createDataFrame([
        ("analyst", "t", "email", "pii_email", "masked"),
        ("analyst", "t", "name", "pii_name", "clear"),
        ("contractor", "t", "email", "pii_email", "denied"),
        ("viewer", "t", "name", "pii_name", "masked"),
    ], "role string, table_name string, column_name string, tag string, access string")


def test_roles(spark):
    df = spark.createDataFrame([("c1", "Ana", "ana@example.com")], "customer_id string, name string, email string")
    assert governance.read_with_policy(df, "t", "analyst", policies(spark)).collect()[0]["email"] == "XXXXX@example.com"
    assert governance.read_with_policy(df, "t", "viewer", policies(spark)).collect()[0]["name"] == "XXXXX"
    assert governance.read_with_policy(df, "t", "owner", policies(spark)).collect()[0]["email"] == "ana@example.com"
    with pytest.raises(governance.AccessDenied):
        governance.read_with_policy(df, "t", "contractor", policies(spark))


def test_tags_survive_parquet(spark, scratch):
    df = spark.createDataFrame([("c1", "ana@example.com")], "customer_id string, email string")
    tagged = governance.tag_columns(df, {"email": "pii_email"})
    tagged.write.parquet(f"{scratch}/t")
    assert governance.column_tags(spark.read.parquet(f"{scratch}/t")) == {"email": "pii_email"}


def test_payload_email_masked_in_place(spark):
    rows = [
        ("customers", '{"fields":{"email":{"stringValue":" Ana@Example.com "},"name":{"stringValue":"A"}}}'),
        ("customers", '{"fields":{"name":{"stringValue":"B"}}}'),
        ("orders", '{"customer_id":"c1","amount":1.5}'),
        ("customers", "not json"),
    ]
    df = spark.createDataFrame(rows, "table_name string, p string")
    out = df.select(governance.mask_payload_email(F.col("p"), F.col("table_name") == "customers").alias("m")).collect()
    import json

    assert json.loads(out[0][0])["fields"]["email"]["stringValue"] == "XXXXX@example.com"
    assert json.loads(out[1][0]) == json.loads(rows[1][1])
    assert json.loads(out[2][0]) == json.loads(rows[2][1])
    assert out[3][0] is None


def test_masking_keeps_nulls_and_nested_values(spark):
    import json

    doc = {"fields": {"email": {"stringValue": "ana@example.com", "other": None}, "gone": {"nullValue": None}, "list": [1, None, {"a": 1.5}]}, "z": None}
    df = spark.createDataFrame([(json.dumps(doc),)], "p string")
    doc["fields"]["email"]["stringValue"] = "XXXXX@example.com"
    assert json.loads(df.select(governance.mask_payload_email(F.col("p"), F.lit(True)).alias("m")).first()["m"]) == doc
