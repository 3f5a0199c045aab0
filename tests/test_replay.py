"""The closed-form daily replay equals running the refresh day by day.

All customers and events are made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import rows
from tidewater.plans import pipeline
from tidewater.plans.refresh import replay_customers
from tidewater.schemas import CHANGE_LOG, CUSTOMERS


def doc(name, email, signup="2026-01-01T00:00:00Z"):
    return json.dumps({"fields": {"name": {"stringValue": name}, "email": {"stringValue": email},
                                  "active": {"booleanValue": True}, "signup_date": {"timestampValue": signup}}})


def test_replay_matches_day_by_day_loop(spark, scratch):
    t = dt.datetime
    events = [
        ("c1", t(2026, 1, 1, 5), doc("A", "a@x.io")),
        ("c1", t(2026, 1, 2, 5), doc("", "a@x.io")),          # invalid newest for one day
        ("c1", t(2026, 1, 3, 5), doc("A2", "a2@x.io")),
        ("c2", t(2026, 1, 1, 1), doc("B", "b@x.io", "2026-01-04T00:00:00Z")),  # future until Jan 4
        ("c3", t(2026, 1, 2, 0), doc("C", "bad")),
        ("c3", t(2026, 1, 2, 0), doc("C", "c@x.io")),         # same time, greater payload wins
        ("c4", t(2025, 12, 1), doc("D", "d@x.io")),           # older than the stored row
        ("c5", t(2026, 1, 6, 0), doc("E", "e@x.io")),         # exactly at midnight of the last run
        ("c6", t(2026, 1, 3, 23, 59), doc("F", "f@x.io")),
        ("c6", t(2026, 1, 4, 0, 1), doc("F", "nope")),
    ]
    log = spark.createDataFrame([(c, "doc.v1.written", ts, d) for c, ts, d in events], CHANGE_LOG)
    state = spark.createDataFrame([("c4", "Dee", "dee@x.io", True, t(2025, 1, 1), t(2025, 12, 15))], CUSTOMERS)
    first, last = t(2026, 1, 2), t(2026, 1, 6)

    fast = replay_customers(state, log, str(first), str(last))

    current, day, n = state, first, 0
    while day <= last:
        visible = log.filter(F.col("event_timestamp") < F.lit(str(day)).cast("timestamp"))
        path = f"{scratch}/v{n}"
        pipeline.customers_incremental(current, visible, str(day)).write.parquet(path)
        current = spark.read.parquet(path)
        day, n = day + dt.timedelta(days=1), n + 1

    assert sorted(rows(fast.toPandas()), key=str) == sorted(rows(current.toPandas()), key=str)
