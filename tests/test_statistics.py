"""Sketch accuracy against exact answers, and anomaly recall on held-out outliers."""

import os

import duckdb
import pandas as pd

from tidewater.operators import anomaly
from tidewater.plans import statistics
from tidewater.schemas import RAW_ORDERS


def test_distinct_estimates_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = statistics.approx_distinct_customers_by_day(spark, folder).toPandas()
    exact = duckdb.sql(f"""
        SELECT CAST(strptime(trim(order_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS d, count(DISTINCT trim(customer_id)) AS n
        FROM '{folder}/orders_raw.parquet' GROUP BY 1""").df()
    got["day"] = pd.to_datetime(got["day"])
    exact["d"] = pd.to_datetime(exact["d"])
    m = got.merge(exact, left_on="day", right_on="d")
    assert len(m) == len(exact) == len(got)
    assert ((m.customers_estimate - m.n).abs() <= 0.05 * m.n).all()


def test_quantiles_within_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = statistics.approx_amount_quantiles(spark, folder).toPandas().set_index("product_id")
    raw = pd.read_parquet(f"{folder}/orders_raw.parquet")
    raw = raw[(raw.amount > 0) & raw.amount.notna()]
    raw["pid"] = raw.product_id.str.strip().str.upper()
    for pid, grp in raw.groupby("pid"):
        values = grp.amount.to_numpy()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[pid, col]
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values < v).sum() <= (q + 0.01) * n


def test_anomalies_find_injected_outliers(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(2000):
        rows.append((f"ord-{i}", f"cust-{i % 50}", f"prod-{i % 5}", round(rng.lognormvariate(3.5, 0.3), 2), "2026-01-01 00:00:00"))
    outliers = {f"out-{k}" for k in range(10)}
    for k, oid in enumerate(sorted(outliers)):
        rows.append((oid, f"cust-{k}", f"prod-{k % 5}", 50_000.0 + k, "2026-01-01 00:00:00"))
    rows.append(("neg-1", "cust-1", "prod-1", -3.0, "2026-01-01 00:00:00"))
    flagged = anomaly.flag_anomalies(spark.createDataFrame(rows, RAW_ORDERS)).toPandas()
    found = set(flagged.id)
    assert outliers <= found and "neg-1" in found
    assert len(found - outliers - {"neg-1"}) <= 0.01 * len(rows)
