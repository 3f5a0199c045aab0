"""The refresh procedure on disk, its rerun and multi-run variants, and
the replay of a year of daily refreshes.

A refresh runs, each step reading what the previous one wrote:
audit customers -> merge customers -> audit orders -> load orders ->
replace dimension -> replace the partitioned, clustered fact.
Every run re-reads all of Bronze, so orphans load once their customer
arrives and future signups load once time passes them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import model
from tidewater.operators.conform import customer_columns, extract_customer_fields
from tidewater.operators.dedup import CHANGE_ORDER, latest_per_key
from tidewater.operators.merge import merge_scd1
from tidewater.operators.quality import CUSTOMER_RULES, all_pass
from tidewater.operators.reports import sales_kpis
from tidewater.plans import pipeline
from tidewater.plans.gold import FACT_BLOOM, FACT_CLUSTER, FACT_PARTITION
from tidewater.plans.inputs import Inputs
from tidewater.schemas import CUSTOMERS, DIM_CUSTOMERS, FACT_SALES, ORDERS, REJECTIONS
from tidewater.session import configure, new_run_dir
from tidewater.sources.store import TableStore, run_label, run_number
from tidewater.sources.views import connect, publish_layers


SCHEMAS = {"customers": CUSTOMERS, "rejections": REJECTIONS, "orders": ORDERS, "dim_customers": DIM_CUSTOMERS, "fact_sales": FACT_SALES}


def open_store(spark: SparkSession, root: str, customer_state: DataFrame, rejections: DataFrame) -> TableStore:
    """Layer tables under ``root``, starting from earlier runs' customers and rejections."""
    return TableStore(
        spark,
        root,
        seeds={"customers": customer_state.select(*CUSTOMERS.fieldNames()),
               "rejections": rejections.select(*REJECTIONS.fieldNames())},
        schemas=SCHEMAS,
        descriptions={"dim_customers": "Active customers, one row each, rebuilt by every refresh.",
                      "fact_sales": "Orders of active customers by order day, rebuilt by every refresh."},
    )


class Refresh:
    """One refresh of a store's tables at ``as_of``, step by step.

    ``run`` numbers the refresh within the store, above all finished ones: it
    names the appended files and the new table versions. A step reads what
    earlier runs left and what the steps before it wrote, never its own output,
    so a refresh that broke off can be repeated with the same number, which
    rewrites its tables, or with the next one, which goes on from them. Each
    step writes its table and returns the rows it wrote.
    """

    STEPS = ("quarantine_customers", "customers_incremental", "quarantine_orders", "orders_incremental",
             "gold_dim_customers", "gold_fact_sales")
    TABLES = dict(zip(STEPS, ("rejections", "customers", "rejections", "orders", "dim_customers", "fact_sales")))

    def __init__(self, store: TableStore, log: DataFrame, raw: DataFrame, as_of, run: int):
        self.store, self.log, self.raw, self.as_of, self.run, self.label = store, log, raw, as_of, run, run_label(run)

    def until(self, last: str = "gold_fact_sales") -> DataFrame:
        """Do all steps up to ``last`` and return what it wrote."""
        for name in self.STEPS[: self.STEPS.index(last) + 1]:
            written = getattr(self, name)()
        if last == self.STEPS[-1]:
            self.store.commit(self.run)
        return written

    def _own(self, name: str) -> DataFrame:
        """A replaced table as an earlier step of this refresh wrote it."""
        return self.store.read(name, version=self.run)

    def _append(self, name: str, rows: DataFrame, run: str) -> DataFrame:
        self.store.append(name, rows, run=run)
        return self.store.read_appended(name, runs=[run])

    def _replace(self, name: str, rows: DataFrame, **layout) -> DataFrame:
        return self.store.read(name, version=self.store.replace(name, rows, version=self.run, **layout))

    def quarantine_customers(self) -> DataFrame:
        known = self.store.read_appended("rejections", before=self.run)
        return self._append("rejections", pipeline.quarantine_customers(self.log, known, self.as_of), f"{self.label}-customers")

    def customers_incremental(self) -> DataFrame:
        held = self.store.read("customers", before=self.run)
        return self._replace("customers", pipeline.customers_incremental(held, self.log, self.as_of))

    def quarantine_orders(self) -> DataFrame:
        known = self.store.read_appended("rejections", before=self.run)  # only rejections of orders matter
        rows = pipeline.quarantine_orders(self.raw, self._own("customers"), known, self.as_of)
        return self._append("rejections", rows, f"{self.label}-orders")

    def orders_incremental(self) -> DataFrame:
        held = self.store.read_appended("orders", before=self.run)
        return self._append("orders", pipeline.orders_incremental(held, self.raw, self._own("customers"), self.as_of), self.label)

    def gold_dim_customers(self) -> DataFrame:
        return self._replace("dim_customers", model.build_dimension(self._own("customers"), self.as_of))

    def gold_fact_sales(self) -> DataFrame:
        fact = model.build_fact(self.store.read_appended("orders", before=self.run + 1), self._own("dim_customers"), self.as_of)
        return self._replace("fact_sales", fact, partition_by=FACT_PARTITION, cluster_by=FACT_CLUSTER, bloom_by=FACT_BLOOM)


def refresh(store: TableStore, log: DataFrame, raw: DataFrame, as_of, run: int) -> DataFrame:
    """One whole refresh; returns the rebuilt fact as written."""
    return Refresh(store, log, raw, as_of, run).until()


def next_run(store: TableStore) -> int:
    """A number that no finished step of an earlier refresh has used."""
    done = [v for name in ("customers", "dim_customers", "fact_sales") for v in store.versions(name)]
    return max(done + [run_number(label) for name in ("rejections", "orders") for label in store.runs(name)], default=0) + 1


def refresh_step(spark: SparkSession, folder: str, last: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Refresh fresh tables up to the step ``last`` and return the rows it wrote."""
    i = Inputs(spark, folder)
    store = open_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    return Refresh(store, i.changes, i.raw_orders, as_of, 1).until(last)


def refresh_run_log(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Rows written and time taken by each step of one full refresh."""
    i = Inputs(spark, folder)
    store = open_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    run, log = Refresh(store, i.changes, i.raw_orders, as_of, 1), []
    for number, name in enumerate(Refresh.STEPS, start=1):
        table, before = Refresh.TABLES[name], store.read("customers").select("customer_id", F.col("ingestion_timestamp").alias("held"))
        started = dt.datetime.now(dt.timezone.utc)
        written = getattr(run, name)()
        seconds = (dt.datetime.now(dt.timezone.utc) - started).total_seconds()
        inserted, updated = written.count(), 0
        after = store.read_appended(table).count() if table in ("rejections", "orders") else inserted
        if table == "customers":  # a merge deletes nothing
            inserted -= before.count()
            updated = written.join(before, "customer_id").where("ingestion_timestamp > held").count()
        log.append((number, name, inserted, updated, after, started, seconds))
    return spark.createDataFrame(log, "step_number int, step string, rows_inserted bigint, rows_updated bigint, "
                                      "rows_after bigint, started_at timestamp, duration_seconds double")


def run_refreshes(spark: SparkSession, folder: str, runs: list[tuple[str, bool]]) -> TableStore:
    """Refreshes in order; each entry is (as_of, see_only_earlier_inputs)."""
    i = Inputs(spark, folder)
    store = open_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    for n, (as_of, cut) in enumerate(runs, start=1):
        log, raw = pipeline.visible_before(i.changes, i.raw_orders, as_of) if cut else (i.changes, i.raw_orders)
        refresh(store, log, raw, as_of, n)
    return store


def full_refresh(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF, root: str | None = None) -> DataFrame:
    """Run the whole refresh once and return the rebuilt fact.

    With ``root``, tables last there: each call goes on from what the last one
    left. Without it, the refresh starts from the folder's stored state.
    """
    i = Inputs(spark, folder)
    store = open_store(spark, root or new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    return refresh(store, i.changes, i.raw_orders, as_of, next_run(store))


def refresh_rerun(spark: SparkSession, folder: str, as_of: str = pipeline.AS_OF) -> DataFrame:
    """Rows a second identical refresh adds, removes or changes (empty when idempotent)."""
    store = run_refreshes(spark, folder, [(as_of, False), (as_of, False)])

    def keys(rows: DataFrame, name: str, key: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(key).alias("record_key"))

    # Appended tables keep each run's rows apart: those of the second run are all that it changed there.
    before, after = (store.read("customers", version=v).select("customer_id", F.struct(*CUSTOMERS.fieldNames()).alias(f"_v{v}")) for v in (1, 2))
    customers = before.join(after, "customer_id", "full_outer").where(~F.col("_v1").eqNullSafe(F.col("_v2")))
    label = run_label(2)
    rejections = store.read_appended("rejections", runs=[f"{label}-customers", f"{label}-orders"])
    return keys(rejections, "quarantine", "record_key").unionByName(keys(customers, "customers", "customer_id")).unionByName(
        keys(store.read_appended("orders", runs=[label]), "orders", "order_id"))


TWO_RUNS = [("2026-01-01 00:00:00", True), (pipeline.AS_OF, False)]


def refresh_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Customers after a refresh at 2026-01-01 (earlier inputs only) and one over everything."""
    return run_refreshes(spark, folder, TWO_RUNS).read("customers")


def sales_view_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The sales view, published after the first of two refreshes and read by name after the second."""
    i, (first, second) = Inputs(spark, folder), TWO_RUNS
    store = open_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    refresh(store, *pipeline.visible_before(i.changes, i.raw_orders, first[0]), first[0], 1)
    publish_layers(spark, store)
    refresh(store, i.changes, i.raw_orders, second[0], 2)
    return spark.table("gold_sales_performance")


def refresh_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and times in all tables after a second refresh that broke off after each of its steps before it got through."""
    i, (first, second) = Inputs(spark, folder), TWO_RUNS
    store = open_store(spark, new_run_dir(spark, "refresh"), i.customer_state, i.rejections)
    refresh(store, *pipeline.visible_before(i.changes, i.raw_orders, first[0]), first[0], next_run(store))
    for last in (*Refresh.STEPS, Refresh.STEPS[-1]):
        Refresh(store, i.changes, i.raw_orders, second[0], next_run(store)).until(last)
    return table_keys(store)


def table_keys(store: TableStore, fact: DataFrame | None = None) -> DataFrame:
    """``table_name``, ``record_key``, ``recorded_at`` and ``copies`` over all tables of a store; ``fact`` stands in for its stored fact."""
    tables = [("quarantine", store.read_appended("rejections"), "record_key", "rejected_at"),
              ("customers", store.read("customers"), "customer_id", "ingestion_timestamp"),
              ("orders", store.read_appended("orders"), "order_id", "ingestion_timestamp"),
              ("dimension", store.read("dim_customers"), "customer_key", "ingestion_timestamp"),
              ("fact", store.read("fact_sales") if fact is None else fact, "order_id", "ingestion_timestamp")]
    rows = [df.select(F.lit(name).alias("table_name"), F.col(key).alias("record_key"), F.col(at).alias("recorded_at")) for name, df, key, at in tables]
    return reduce(DataFrame.unionAll, rows).groupBy("table_name", "record_key", "recorded_at").agg(F.count("*").alias("copies"))


def dashboard_session_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures that a dashboard's own session reads from the views after each of two refreshes."""
    i, dashboard, cards = Inputs(spark, folder), configure(spark.newSession()), []
    root = new_run_dir(spark, "refresh")
    store = open_store(spark, root, i.customer_state, i.rejections)
    for run, (as_of, cut) in enumerate(TWO_RUNS, start=1):
        log, raw = pipeline.visible_before(i.changes, i.raw_orders, as_of) if cut else (i.changes, i.raw_orders)
        refresh(store, log, raw, as_of, run)
        if run == 1:
            publish_layers(spark, store)
            connect(dashboard, TableStore(dashboard, root, schemas=SCHEMAS))
        sales = sales_kpis(dashboard.table("gold_sales_performance")).first()
        health = dashboard.table("gold_platform_health").agg(F.sum("error_count"), F.max("last_error_detected")).first()
        cards.append((run, *sales, *health))
    return spark.createDataFrame(cards, "run int, revenue double, orders bigint, average_ticket double, rejections bigint, last_rejected_at timestamp")


def restated_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days before the first of two refreshes whose sales the second one changed."""
    store = run_refreshes(spark, folder, TWO_RUNS)
    return restated_days(store.read("fact_sales", version=1), store.read("fact_sales", version=2), TWO_RUNS[0][0])


def restated_days(before: DataFrame, after: DataFrame, until: str) -> DataFrame:
    """Days before ``until`` with sales rows in one fact that the other lacks; repeated rows count each time."""
    columns = [c for c in FACT_SALES.fieldNames() if c != "ingestion_timestamp"]
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    rows = both.where(F.col("order_date") < F.to_date(F.lit(until))).groupBy(*columns).agg(
        F.sum("_side").alias("more"), F.count_if(F.col("_side") < 0).alias("n_before"), F.count_if(F.col("_side") > 0).alias("n_after"))
    days = rows.groupBy("order_date").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"),
        F.sum(F.col("amount") * F.col("n_before")).alias("revenue_before"), F.sum(F.col("amount") * F.col("n_after")).alias("revenue_after"))
    return days.where("rows_added + rows_removed > 0")


def quarantine_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Reject rows added by the two refreshes of ``refresh_two_runs``."""
    store = run_refreshes(spark, folder, TWO_RUNS)
    labels = [f"{run_label(n)}-{part}" for n in (1, 2) for part in ("customers", "orders")]
    return store.read_appended("rejections", runs=labels)


def first_seen(at: Column, first_run: str) -> Column:
    """The first midnight run, not before ``first_run``, that sees something dated ``at``."""
    return F.greatest(F.date_trunc("day", at) + F.expr("INTERVAL 1 DAY"), F.lit(first_run).cast("timestamp"))


def daily_winners(log: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Conformed events that are some daily run's newest of their document, from ``_run`` until ``_until``."""
    last = F.lit(last_run).cast("timestamp")
    staged = log.withColumn("_run", first_seen(F.col("event_timestamp"), first_run)).filter(F.col("_run") <= last)
    winners = latest_per_key(staged, ["document_id", "_run"], CHANGE_ORDER)
    following = F.lead("_run").over(Window.partitionBy("document_id").orderBy("_run"))
    spans = winners.withColumn("_until", F.coalesce(following - F.expr("INTERVAL 1 DAY"), last))
    return extract_customer_fields(spans).select(
        F.col("document_id").alias("customer_id"), *customer_columns(),
        F.col("event_timestamp").alias("ingestion_timestamp"), "_run", "_until",
    )


def replay_customers(state: DataFrame, log: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Customers after daily refreshes at every midnight from first_run to last_run.

    Equivalent to running the customer merge once per day (events strictly
    before each midnight visible, validity judged at that midnight), without
    running it 365 times: the run at which an event first becomes visible is
    the first midnight after it, and within one such run only its newest
    event can ever be the newest of its document. So the log is reduced to
    one winner per (document, run) by a partial aggregate, and a window over
    those winners (at most one per run and document, so bounded however hot
    a document is) finds the last run at which each stays the newest. A
    winner is merged if valid at that run; the newest such winner is the
    final merge source, applied with the usual strictly-newer guard.
    """
    typed = daily_winners(log, first_run, last_run)
    # Newest winner that is valid at the last run it is newest in; the
    # ordering key is NULL for invalid winners, which rank lowest.
    valid_version = F.when(all_pass(CUSTOMER_RULES, F.col("_until")), F.col("ingestion_timestamp"))
    ranked = typed.withColumn("_valid_version", valid_version).drop("_run", "_until")
    source = latest_per_key(ranked, ["customer_id"], ["_valid_version"]).withColumn(
        "_valid", F.col("_valid_version").isNotNull())
    return merge_scd1(state.select(*CUSTOMERS.fieldNames()), source, ["customer_id"], "ingestion_timestamp",
                      valid_col="_valid")


def daily_refresh_replay(spark: SparkSession, folder: str, first_run: str = "2025-07-02 00:00:00",
                         last_run: str = pipeline.AS_OF) -> DataFrame:
    """Silver customers after a year of daily refreshes carrying state between runs."""
    i = Inputs(spark, folder)
    return replay_customers(i.customer_state, i.changes, first_run, last_run)
