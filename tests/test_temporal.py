"""Versions in force at a time, against a walk through each key's versions; all rows are made up."""

import datetime as dt
import random

from tidewater.operators.temporal import version_at


def test_the_version_of_the_time(spark):
    rng, start = random.Random(4), dt.datetime(2026, 1, 1)
    when = lambda: start + dt.timedelta(hours=6 * rng.randrange(60))
    versions = sorted({(f"c{rng.randrange(4)}", when()) for _ in range(60)})
    rows = [(i, f"c{rng.randrange(5)}", when()) for i in range(300)] + [(300, None, start), (301, "c1", None), (302, "c1", when())] * 2
    names = spark.createDataFrame([(k, t, f"{k} {t}") for k, t in versions], "k string, since timestamp, name string")
    asked = spark.createDataFrame(rows, "id int, k string, at timestamp")
    got = version_at(asked, names, key="k", at="at", since="since").collect()
    want = [(i, max((t for key, t in versions if key == k and t <= at), default=None) if at else None) for i, k, at in rows]
    assert sorted(((r.id, r.version and r.version.since) for r in got), key=str) == sorted(want, key=str)
