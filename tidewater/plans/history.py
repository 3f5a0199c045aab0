"""What a year of daily refreshes did, run by run.

Running 365 refreshes one after another would read the whole history 365
times. Instead, each row's effect is dated: from the run that first sees a row
and the run until which it stays the newest follows the run that writes it.
The results are tables of customers, orders and rejections with the run that
wrote each row, so the state that any run left to the next is the rows up to
that run. The history counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json import canonical_json
from tidewater.functions.text import trim_ws
from tidewater.functions.time import parse_order_time
from tidewater.operators.conform import conform_orders, keep_positive
from tidewater.operators.dedup import ORDER_VERSION_ORDER, latest_per_key
from tidewater.operators.quality import (
    CUSTOMER_NOT_FOUND, CUSTOMER_RULES, all_pass, first_failure, recorded_payloads, unseen,
)
from tidewater.plans import pipeline
from tidewater.plans.inputs import Inputs
from tidewater.plans.refresh import daily_winners, first_seen
from tidewater.schemas import CUSTOMERS, REJECTIONS
from tidewater.session import new_run_dir
from tidewater.sources.store import written

def _next_midnight(at: Column) -> Column:
    """``at`` itself at midnight, else the midnight after it."""
    day = F.date_trunc("day", at)
    return F.when(day == at, day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def customer_versions(state: DataFrame, log: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Every customer row that the runs write, with its ``run``; the given customers have none.

    ``until`` is the run that overwrites the row, null for the last version. A
    newest event that is not valid yet because its signup lies ahead is merged
    by the first run that it is valid in, if still the newest then.
    """
    merged_at = F.greatest("_run", _next_midnight(F.col("signup_date")))
    merges = daily_winners(log, first_run, last_run).withColumn("run", merged_at).where(
        (F.col("run") <= F.col("_until")) & all_pass(CUSTOMER_RULES, F.col("run"))).drop("_run", "_until")
    held = state.select(F.col("customer_id").alias("_id"), F.col("ingestion_timestamp").alias("_held"))
    newer = merges.join(held, F.col("customer_id") == F.col("_id"), "left").where("_held IS NULL OR ingestion_timestamp > _held").drop("_id", "_held")
    given = state.select(*CUSTOMERS.fieldNames(), F.lit(None).cast("timestamp").alias("run"))
    in_turn = Window.partitionBy("customer_id").orderBy("run")  # nulls first; one row a run at most
    return given.unionByName(newer.select(*given.columns)).withColumn("until", F.lead("run").over(in_turn)).withColumn(
        "version", F.row_number().over(in_turn))


def _visible(raw: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Raw orders with the first ``run`` that sees them."""
    run = first_seen(parse_order_time("order_date", on_error="null"), first_run)
    dated = raw.where(parse_order_time("order_date", on_error="null").isNotNull())
    return dated.withColumn("run", run).where(F.col("run") <= F.lit(last_run).cast("timestamp"))


def _in_first_run(rows: DataFrame, key: str) -> DataFrame:
    """Each key's rows of the first run that has any, however many they are."""
    rows = written(rows, "run-rows")
    first = rows.groupBy(F.col(key).alias("_key")).agg(F.min("run").alias("_first"))
    return rows.join(first, rows[key].eqNullSafe(first["_key"]) & (rows["run"] == first["_first"]), "left_semi")


def loaded_orders(raw: DataFrame, arrivals: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Every order that the runs append, with its ``run``.

    A raw id's newest version loads in the first run that knows its customer,
    unless an earlier run has loaded that order id.
    """
    newest = latest_per_key(keep_positive(_visible(raw, first_run, last_run)), ["id", "run"], ORDER_VERSION_ORDER)
    in_turn = Window.partitionBy("id").orderBy("run")
    version = F.struct(*ORDER_VERSION_ORDER)
    until = F.coalesce(F.lead("run").over(in_turn) - F.expr("INTERVAL 1 DAY"), F.lit(last_run).cast("timestamp"))
    spans = newest.select("id", "run", until.alias("until"), F.max(version).over(in_turn).alias("v")).select("id", "run", "until", "v.*")
    known = spans.join(arrivals.toDF("_id", "arrival"), trim_ws("customer_id") == F.col("_id")).withColumn(
        "run", F.greatest("run", "arrival")).where(F.col("run") <= F.col("until"))
    orders = known.withColumn("order_id", F.upper(trim_ws("id")))
    conformed = conform_orders(_in_first_run(orders, "order_id"), F.col("run"))
    return conformed.withColumn("run", F.col("ingestion_timestamp"))


def recorded_rejections(log: DataFrame, raw: DataFrame, arrivals: DataFrame, rejections: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Every rejection that the runs append; ``rejected_at`` is the run.

    Whatever breaks a rule does so in the first run that sees it or never, as
    signups only come nearer and customers only arrive.
    """
    seen = log.withColumn("_run", first_seen(F.col("event_timestamp"), first_run)).where(F.col("_run") <= F.lit(last_run).cast("timestamp"))
    audited = pipeline.audited_changes(seen, "_run").withColumn("error_reason", first_failure(CUSTOMER_RULES, F.col("_run")))
    broken = audited.where("error_reason IS NOT NULL").groupBy(F.col("document_id").alias("record_key"), canonical_json("data").alias("rejected_payload")).agg(
        F.min(F.struct(F.col("_run").alias("rejected_at"), "error_reason")).alias("_first"))
    customers = unseen(broken, recorded_payloads(rejections, "customers"), ["record_key", "rejected_payload"]).select(
        F.lit("customers").alias("table_name"), "record_key", "rejected_payload", "_first.*")

    versions = _visible(raw, first_run, last_run).distinct()
    unknown = versions.join(arrivals.toDF("_id", "arrival"), F.col("customer_id") == F.col("_id"), "left").where("arrival IS NULL OR arrival > run")
    recorded = rejections.where("table_name = 'orders'").select(F.col("record_key").alias("id"))
    fresh = _in_first_run(unknown.join(recorded, "id", "left_anti"), "id")
    orders = fresh.select(F.lit("orders").alias("table_name"), F.col("id").alias("record_key"), F.lit(CUSTOMER_NOT_FOUND).alias("error_reason"),
                          F.to_json(F.struct(*pipeline.ORDER_PAYLOAD), {"ignoreNullFields": "false"}).alias("rejected_payload"), F.col("run").alias("rejected_at"))
    return customers.select(*REJECTIONS.fieldNames()).unionByName(orders)


def run_history(versions: DataFrame, orders: DataFrame, rejections: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """One row per daily run with the rows it wrote and the size of the star schema it rebuilt."""
    spark, first = versions.sparkSession, F.lit(first_run).cast("timestamp")
    counts = ("customers_inserted", "customers_updated", "customers_rejected", "orders_rejected", "orders_inserted", "active_customers", "sales_rows")

    def effects(df: DataFrame, run: Column | str, **amounts: Column) -> DataFrame:
        return df.groupBy((F.col(run) if isinstance(run, str) else run).alias("run_at")).agg(
            *(F.sum(amounts.get(c, F.lit(0))).cast("long").alias(c) for c in counts))

    one = lambda condition: F.when(condition, 1).otherwise(0)
    active = versions.where("is_active").select("customer_id", F.coalesce("run", first).alias("from"), "until")
    sold = orders.groupBy("customer_id", "run").count().join(active, "customer_id").withColumn("from", F.greatest("run", "from")).where(
        "until IS NULL OR from < until")
    parts = [
        effects(versions.where("run IS NOT NULL"), "run", customers_inserted=one(F.col("version") == 1), customers_updated=one(F.col("version") > 1)),
        effects(rejections, "rejected_at", customers_rejected=one(F.col("table_name") == "customers"), orders_rejected=one(F.col("table_name") == "orders")),
        effects(orders, "run", orders_inserted=F.lit(1)),
        effects(active, "from", active_customers=F.lit(1)),
        effects(active.where("until IS NOT NULL"), "until", active_customers=F.lit(-1)),
        effects(sold, "from", sales_rows=F.col("count")),
        effects(sold.where("until IS NOT NULL"), "until", sales_rows=-F.col("count")),
        effects(spark.range(1).select(F.explode(F.sequence(first, F.lit(last_run).cast("timestamp"), F.expr("INTERVAL 1 DAY"))).alias("run_at")), "run_at"),
    ]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    so_far = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a run
    by_run = changes.groupBy("run_at").agg(*(F.sum(c).alias(c) for c in counts))
    return by_run.select("run_at", *counts[:5], *(F.sum(c).over(so_far).alias(c) for c in counts[5:]))


def scheduled_run_history(spark: SparkSession, folder: str, first_run: str = "2025-07-02 00:00:00", last_run: str = pipeline.AS_OF,
                          root: str | None = None) -> DataFrame:
    """What each of a year's daily refreshes changed; their customers, orders and rejections stay as tables under ``root``."""
    i, root = Inputs(spark, folder), root or new_run_dir(spark, "history")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    versions = kept("customers", customer_versions(i.customer_state, i.changes, first_run, last_run))
    arrivals = versions.where("version = 1").select("customer_id", F.coalesce("run", F.lit(first_run).cast("timestamp")))
    orders = kept("orders", loaded_orders(i.raw_orders, arrivals, first_run, last_run))
    rejections = kept("rejections", recorded_rejections(i.changes, i.raw_orders, arrivals, i.rejections, first_run, last_run))
    return run_history(versions, orders, rejections, first_run, last_run)
