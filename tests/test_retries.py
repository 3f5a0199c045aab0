"""Refreshes that break off and are repeated; views in sessions of their own."""

from tidewater.plans import pipeline, refresh
from tidewater.plans.inputs import Inputs
from tidewater.session import configure
from tidewater.sources.store import TableStore
from tidewater.sources.views import connect, publish_layers


def test_repeating_a_broken_refresh_with_its_number_changes_nothing(spark, small, scratch):
    i, (first, second) = Inputs(spark, small), refresh.TWO_RUNS
    store = refresh.open_store(spark, scratch, i.customer_state, i.rejections)
    refresh.refresh(store, *pipeline.visible_before(i.changes, i.raw_orders, first[0]), first[0], 1)
    run = refresh.Refresh(store, i.changes, i.raw_orders, second[0], 2)
    run.until()
    undisturbed = {tuple(r) for r in refresh.table_keys(store).collect()}
    appended = {r: store.read_appended(t, runs=[r]).count() for t, r in (("rejections", "0002-customers"), ("rejections", "0002-orders"), ("orders", "0002"))}
    assert min(appended.values()) > 0
    for last in refresh.Refresh.STEPS:
        run.until(last)
        assert {tuple(r) for r in refresh.table_keys(store).collect()} == undisturbed, last


def test_dashboard_session_sees_finished_refreshes_only(spark, small, scratch):
    i, (first, second) = Inputs(spark, small), refresh.TWO_RUNS
    store = refresh.open_store(spark, scratch, i.customer_state, i.rejections)
    early = pipeline.visible_before(i.changes, i.raw_orders, first[0])
    refresh.refresh(store, *early, first[0], 1)
    publish_layers(spark, store)
    other = configure(spark.newSession())
    connect(other, TableStore(other, scratch, schemas=refresh.SCHEMAS))

    def seen():
        return [other.table(v).count() for v in ("gold_fact_sales", "gold_sales_performance", "silver_orders", "quarantine_invalid_records", "silver_customers")]

    def stored():
        fact = store.read("fact_sales").count()
        return [fact, fact, store.read_appended("orders").count(), store.read_appended("rejections").count(), store.read("customers").count()]

    before = seen()
    assert before == stored()
    run = refresh.Refresh(store, i.changes, i.raw_orders, second[0], 2)
    run.until("gold_dim_customers")
    assert seen() == before != stored()
    run.until()
    assert seen() == stored() != before
    publish_layers(spark, store)  # publishing again copies nothing twice
    assert seen() == stored()


def test_restated_days_count_repeated_rows(spark):
    import datetime as dt

    row = lambda order, day, amount: (order, "c", "p", amount, None, dt.date(2025, 12, day), None)  # made-up sales
    frame = lambda rows: spark.createDataFrame(rows, refresh.FACT_SALES)
    before = frame([row("a", 1, 2.0), row("a", 1, 2.0), row("b", 2, 3.0), row("c", 3, 1.0)])
    after = frame([row("a", 1, 2.0), row("b", 2, 3.0), row("d", 3, 5.0), row("c", 3, 1.0), row("e", 31, 1.0)])
    got = sorted(tuple(r)[0:5] for r in refresh.restated_days(before, after, "2025-12-31 00:00:00").collect())
    assert got == [(dt.date(2025, 12, 1), 0, 1, 4.0, 2.0), (dt.date(2025, 12, 3), 1, 0, 1.0, 6.0)]
