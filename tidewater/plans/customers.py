"""Customer-side queries: conforming, newest state, audits and reports
over the change log and the stored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.masking import mask_email
from tidewater.operators import quality
from tidewater.operators.dedup import CHANGE_ORDER, state_as_of
from tidewater.operators.conform import conform_customers
from tidewater.operators.merge import merge_scd1
from tidewater.operators.model import lookup
from tidewater.plans import pipeline, refresh
from tidewater.plans.inputs import Inputs
from tidewater.session import new_run_dir


def customers_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored customers by every change event as a typed customer row."""
    i = Inputs(spark, folder)
    store = refresh.open_store(spark, new_run_dir(spark, "full-load"), i.customer_state, i.rejections)
    store.replace("customers", pipeline.customers_full_load(i.changes))
    return store.read("customers")


def latest_customer_event(spark: SparkSession, folder: str) -> DataFrame:
    """Newest event of each document, conformed, without validation."""
    return pipeline.latest_customer_event(Inputs(spark, folder).changes)


def customers_as_of(spark: SparkSession, folder: str, at: str = "2026-01-01 00:00:00") -> DataFrame:
    """Each customer's latest known state at a past instant."""
    log = Inputs(spark, folder).changes
    return conform_customers(state_as_of(log, ["document_id"], "event_timestamp", at, CHANGE_ORDER))


def customer_history(spark: SparkSession, folder: str, document: str = "cust-1001") -> DataFrame:
    """Every recorded version of one document with its email and name as stored."""
    log = Inputs(spark, folder).changes.filter(F.col("document_id") == F.lit(document))
    doc = F.from_json("data", "fields struct<name struct<stringValue string>, email struct<stringValue string>>")
    return log.select(
        "event_timestamp",
        doc["fields"]["name"]["stringValue"].alias("name"),
        doc["fields"]["email"]["stringValue"].alias("email"),
        "data",
    ).orderBy(F.col("event_timestamp").desc())


def customer_lookup(spark: SparkSession, folder: str, key: str = "cust-1001") -> DataFrame:
    """The stored customer row of one key (zero or one row)."""
    return lookup(Inputs(spark, folder).customer_state, "customer_id", key)


def change_log_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The whole change log, newest event first, then by document id."""
    return Inputs(spark, folder).changes.orderBy(F.col("event_timestamp").desc(), F.col("document_id").asc())


def rule_first_failure(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Change events breaking a customer rule, labelled with the first broken."""
    audited = pipeline.audited_changes(Inputs(spark, folder).changes)
    return quality.violations(audited, as_of).select("document_id", "event_timestamp", "error_reason")


def silently_dropped_customers(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Events never merged nor rejected because email or signup is missing."""
    audited = pipeline.audited_changes(Inputs(spark, folder).changes)
    flagged = quality.first_failure(quality.CUSTOMER_RULES, as_of)
    missing = F.array_compact(F.array(
        F.when(F.col("email").isNull(), F.lit("email")),
        F.when(F.col("signup_date").isNull(), F.lit("signup_date")),
    ))
    return (
        audited.filter(flagged.isNull() & (F.col("email").isNull() | F.col("signup_date").isNull()))
        .select("document_id", "event_timestamp", missing.alias("missing"))
    )


def quarantine_customers(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Append new customer rejections to the reject table and return them."""
    return refresh.refresh_step(spark, folder, "quarantine_customers", as_of)


def merge_scd1_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers upserted with each document's newest event (no validation)."""
    i = Inputs(spark, folder)
    source = pipeline.latest_customer_event(i.changes)
    return merge_scd1(i.customer_state, source, ["customer_id"], "ingestion_timestamp")


def customers_incremental(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Record invalid events, then write the refreshed customers (validated type-1 merge) and return them."""
    return refresh.refresh_step(spark, folder, "customers_incremental", as_of)


def customer_change_diff(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """What a refresh changed per customer: inserted, updated or unchanged."""
    i = Inputs(spark, folder)
    after = pipeline.customers_incremental(i.customer_state, i.changes, as_of)
    before = i.customer_state.select(*[F.col(c).alias(f"_b_{c}") for c in i.customer_state.columns])
    j = after.join(before, after["customer_id"] == before["_b_customer_id"], "left")
    compared = ["email", "is_active", "name", "signup_date"]
    moved = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in compared
    ]))
    inserted = F.col("_b_customer_id").isNull()
    updated = ~F.col("ingestion_timestamp").eqNullSafe(F.col("_b_ingestion_timestamp"))
    change = F.when(inserted, F.lit("inserted")).when(updated, F.lit("updated")).otherwise(F.lit("unchanged"))
    empty = F.array().cast("array<string>")
    return j.select(
        "customer_id",
        change.alias("change"),
        F.when(~inserted & updated, moved).otherwise(empty).alias("changed_columns"),
    )


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change events no newer than the stored version (a merge ignores them)."""
    i = Inputs(spark, folder)
    held = i.customer_state.select(F.col("customer_id").alias("document_id"), F.col("ingestion_timestamp").alias("held_timestamp"))
    events = i.changes.select("document_id", "event_timestamp")
    return (
        events.join(held, "document_id")
        .filter(F.col("event_timestamp") <= F.col("held_timestamp"))
        .select("document_id", "event_timestamp", "held_timestamp")
    )


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change events delivered more than once (equal on all columns)."""
    log = Inputs(spark, folder).changes
    return (
        log.groupBy("document_id", "event_type", "event_timestamp", "data")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("document_id", "event_timestamp", "data", "copies")
    )


def email_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed emails of every change event, masked."""
    full = pipeline.customers_full_load(Inputs(spark, folder).changes)
    return full.select(
        F.col("customer_id").alias("document_id"),
        F.col("ingestion_timestamp").alias("event_timestamp"),
        mask_email("email").alias("email_masked"),
    )


def customers_valid_filter(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """The merge source: each document's newest event, conformed, kept only when valid."""
    return pipeline.customer_source(Inputs(spark, folder).changes, as_of)


def distinct_rejections(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Customer rule violations collapsed to one candidate per (document, payload)."""
    from tidewater.functions.json import canonical_json

    audited = pipeline.audited_changes(Inputs(spark, folder).changes).withColumn("_payload", canonical_json("data"))
    return quality.violations(audited, as_of).select(
        F.lit("customers").alias("table_name"), F.col("document_id").alias("record_key"), "error_reason",
        F.col("_payload").alias("rejected_payload"),
    ).distinct()


def accepted_versions(log: DataFrame, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Conformed events that a refresh would accept, one per document and instant."""
    events = log.groupBy("document_id", "event_timestamp").agg(F.max("data").alias("data"))
    return quality.keep_valid(conform_customers(events), as_of)


def customer_churn_by_month(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Distinct customers deactivated per month of event time.

    Only events that a refresh would accept count, one per document and
    instant. A document's events are compared within a month, and with the
    state in which the document left an earlier month, so that a document with
    very many events is spread over its months.
    """
    counted = accepted_versions(Inputs(spark, folder).changes, as_of).select(
        "customer_id", F.trunc("ingestion_timestamp", "month").alias("month"), F.col("ingestion_timestamp").alias("at"),
        F.coalesce("is_active", F.lit(False)).alias("active"))
    ends = counted.groupBy("customer_id", "month").agg(F.max_by("active", "at").alias("active"))
    carried = ends.select("customer_id", "month", F.lag("active").over(Window.partitionBy("customer_id").orderBy("month")).alias("carried"))
    before = F.lag("active").over(Window.partitionBy("customer_id", "month").orderBy("at"))
    left = counted.withColumn("before", before).join(carried, ["customer_id", "month"]).where(
        ~F.col("active") & F.coalesce("before", "carried"))
    return left.groupBy("month").agg(F.count_distinct("customer_id").alias("customers_left"))
