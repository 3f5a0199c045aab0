"""Table schemas of the platform (Spark DDL) and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_LOG = T.StructType([
    T.StructField("document_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("event_timestamp", T.TimestampType(), False),
    T.StructField("data", T.StringType(), True),
])

RAW_ORDERS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("amount", T.DoubleType(), False),
    T.StructField("order_date", T.StringType(), False),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("is_active", T.BooleanType(), True),
    T.StructField("signup_date", T.TimestampType(), True),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("order_date", T.TimestampType(), True),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

REJECTIONS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("record_key", T.StringType(), False),
    T.StructField("error_reason", T.StringType(), False),
    T.StructField("rejected_payload", T.StringType(), True),
    T.StructField("rejected_at", T.TimestampType(), False),
])

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("customer_name", T.StringType(), True),
    T.StructField("customer_email", T.StringType(), True),
    T.StructField("signup_date", T.TimestampType(), True),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

FACT_SALES = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_key", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("order_timestamp", T.TimestampType(), True),
    T.StructField("order_date", T.DateType(), True),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

# Typed-value document as stored in the change log's ``data`` column.
# Only the fields the customers table uses are declared; others are ignored.
CUSTOMER_DOCUMENT = T.StructType([
    T.StructField("fields", T.StructType([
        T.StructField("name", T.StructType([T.StructField("stringValue", T.VariantType())])),
        T.StructField("email", T.StructType([T.StructField("stringValue", T.VariantType())])),
        T.StructField("active", T.StructType([T.StructField("booleanValue", T.BooleanType())])),
        T.StructField("signup_date", T.StructType([T.StructField("timestampValue", T.VariantType())])),
    ])),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of a schema (a target table before its first load)."""
    return spark.createDataFrame([], schema)


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to ``schema`` and fail the query when a required column is NULL.

    The check sits in a filter so the optimizer cannot prune it away.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    if not required:
        return typed
    ok = None
    for name in required:
        ok = F.col(name).isNotNull() if ok is None else ok & F.col(name).isNotNull()
    return typed.filter(F.assert_true(ok, F.lit(f"required column is null: {', '.join(required)}")).isNull())
