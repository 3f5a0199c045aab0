"""The customers/orders pipeline as DataFrame compositions (no I/O).

Steps, in the order a refresh runs them:

1. ``quarantine_customers``: audit every change event, record new violations.
2. ``customers_incremental``: newest event per customer, validated, type-1 merge.
3. ``quarantine_orders``: raw orders whose customer is unknown after the merge.
4. ``orders_incremental``: dedup, conform, keep known customers, insert-only.
5. ``build_dimension`` / ``build_fact``: rebuild the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import canonical_json
from tidewater.operators.conform import conform_customers, conform_orders, keep_positive
from tidewater.operators.dedup import dedup_orders, latest_changes
from tidewater.operators.merge import merge_insert_only, merge_scd1
from tidewater.operators.quality import (
    CUSTOMER_RULES,
    all_pass,
    keep_valid,
    quarantine_orphans,
    quarantine_rules,
    with_parent,
)
from tidewater.schemas import CUSTOMERS

# Reference run time of the published queries.
AS_OF = "2026-07-01 00:00:00"

ORDER_PAYLOAD = ("customer_id", "product_id", "amount", "order_date")


def customers_full_load(log: DataFrame) -> DataFrame:
    """Every change event as a typed customer row (no validation or dedup)."""
    return conform_customers(log)


def latest_customer_event(log: DataFrame) -> DataFrame:
    """Conformed newest event per document; ties by greater payload text."""
    return conform_customers(latest_changes(log))


def customer_source(log: DataFrame, as_of) -> DataFrame:
    """Merge source: newest event per customer first, validation second.

    An invalid newest event hides older valid ones, so that customer gets
    no update in this run.
    """
    return keep_valid(latest_customer_event(log), as_of)


def customers_incremental(state: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """The new customers table after a validated type-1 merge by event time.

    Same result as merging ``customer_source``; validity is evaluated once,
    next to the document parse, and applied inside the merge.
    """
    source = latest_customer_event(log).withColumn("_valid", all_pass(CUSTOMER_RULES, as_of))
    return merge_scd1(state.select(*CUSTOMERS.fieldNames()), source, ["customer_id"], "ingestion_timestamp",
                      valid_col="_valid")


def audited_changes(log: DataFrame, *more: str) -> DataFrame:
    """Change events conformed for auditing, keeping the document key, the payload and the columns ``more``.

    The customer's attributes come out of a generator too, so they are computed
    once for each event and not again in every rule that looks at them.
    """
    from tidewater.operators.conform import customer_columns, extract_customer_fields

    kept = ["document_id", "event_timestamp", "data", *more]
    customer = F.explode(F.array(F.struct(*customer_columns()))).alias("_customer")
    return extract_customer_fields(log).select(*kept, customer).select(*kept, "_customer.*")


def quarantine_customers(log: DataFrame, rejections: DataFrame, as_of, rejected_at=None) -> DataFrame:
    """New customer rejections: one per new (document, canonical payload)."""
    return quarantine_rules(
        audited_changes(log),
        rejections,
        table="customers",
        key="document_id",
        payload=canonical_json("data"),
        as_of=as_of,
        rejected_at=rejected_at,
    )


def quarantine_orders(raw: DataFrame, customers: DataFrame, rejections: DataFrame, as_of) -> DataFrame:
    """New order rejections: raw orders (any amount) whose raw customer id is unknown.

    The raw, untrimmed id is compared, so a padded id is an orphan here even
    though the load trims it and finds the customer.
    """
    return quarantine_orphans(
        raw,
        customers.select("customer_id"),
        rejections,
        table="orders",
        key="id",
        on="customer_id",
        payload_cols=ORDER_PAYLOAD,
        as_of=as_of,
    )


def orders_full_load(raw: DataFrame, as_of) -> DataFrame:
    """Every positive-amount raw order conformed (no dedup or customer check)."""
    return conform_orders(keep_positive(raw), as_of)


def order_source(raw: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Deduplicated, conformed orders of known customers (trimmed id match)."""
    return with_parent(conform_orders(dedup_orders(raw), as_of), customers.select("customer_id"), "customer_id")


def orders_incremental(target: DataFrame, raw: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Orders to append: known-customer orders whose order_id is new to the target."""
    return merge_insert_only(target, order_source(raw, customers, as_of), ["order_id"])


def visible_before(log: DataFrame, raw: DataFrame, t) -> tuple[DataFrame, DataFrame]:
    """Inputs a run at ``t`` sees: events before t, orders dated before t."""
    from tidewater.functions.time import as_of_literal, parse_order_time

    cut = as_of_literal(t)
    return (
        log.filter(F.col("event_timestamp") < cut),
        raw.filter(parse_order_time("order_date", on_error="null") < cut),
    )


def visible_since(log: DataFrame, raw: DataFrame, t) -> tuple[DataFrame, DataFrame]:
    """The inputs that a run at ``t`` does not see, orders without a readable date included."""
    from tidewater.functions.time import as_of_literal, parse_order_time

    cut = as_of_literal(t)
    return (
        log.filter(F.col("event_timestamp") >= cut),
        raw.filter(F.coalesce(parse_order_time("order_date", on_error="null") >= cut, F.lit(True))),
    )
