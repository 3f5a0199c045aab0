"""Conform raw rows into typed Silver rows (no validation, no dedup)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import variant_text
from tidewater.functions.text import clean_email, trim_ws
from tidewater.functions.time import as_of_literal, parse_instant, parse_order_time
from tidewater.schemas import CUSTOMER_DOCUMENT


def extract_customer_fields(log: DataFrame, data_col: str = "data") -> DataFrame:
    """Parse the typed-value document once and add ``_doc`` (struct).

    The parse is the single element of a generated array: filters on fields
    of ``_doc`` then stay above the generator instead of being pushed below
    it, where each reference would parse the document again. One output row
    per input row (a NULL document stays a row with a NULL ``_doc``).
    """
    parsed = F.from_json(F.col(data_col), CUSTOMER_DOCUMENT)
    return log.select("*", F.explode(F.array(parsed)).alias("_doc"))


def customer_columns(doc: str = "_doc") -> list:
    """Conformed customer attributes taken from a parsed document column."""
    f = F.col(f"{doc}.fields")
    return [
        trim_ws(variant_text(f["name"]["stringValue"])).alias("name"),
        clean_email(variant_text(f["email"]["stringValue"])).alias("email"),
        f["active"]["booleanValue"].alias("is_active"),
        parse_instant(variant_text(f["signup_date"]["timestampValue"])).alias("signup_date"),
    ]


def conform_customers(log: DataFrame) -> DataFrame:
    """One typed customer row per change-log row.

    name is trimmed (Unicode spaces too), email trimmed and lower-cased,
    is_active and signup_date typed; missing fields, ``{}`` and NULL data
    give NULLs. ingestion_timestamp is the event time.
    """
    return extract_customer_fields(log).select(
        F.col("document_id").alias("customer_id"),
        *customer_columns(),
        F.col("event_timestamp").alias("ingestion_timestamp"),
    )


def conform_orders(raw: DataFrame, as_of, on_error: str = "fail") -> DataFrame:
    """Typed order rows: normalised ids, parsed order time, load stamp.

    order_id and product_id are trimmed and upper-cased, customer_id only
    trimmed; order_date must parse (``on_error``) and ingestion_timestamp
    is the run time ``as_of``.
    """
    return raw.select(
        F.upper(trim_ws("id")).alias("order_id"),
        trim_ws("customer_id").alias("customer_id"),
        F.upper(trim_ws("product_id")).alias("product_id"),
        F.col("amount").cast("double").alias("amount"),
        parse_order_time("order_date", on_error).alias("order_date"),
        as_of_literal(as_of).alias("ingestion_timestamp"),
    )


def keep_positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Drop rows whose amount is not a positive number (0, negatives, NaN)."""
    c = F.col(col)
    return df.filter((c > 0) & ~F.isnan(c))
