"""Joins with the version of a record that held at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.store import written


def version_at(rows: DataFrame, versions: DataFrame, *, key: str, at: str, since: str, out: str = "version") -> DataFrame:
    """Add a struct column ``out``: the version of ``key`` that held at the time ``at``, null before the first.

    A version holds from ``since``, that instant included, until the next one;
    ``versions`` has one row per key and instant. Each key's rows and versions
    are lined up day by day, and a day starts with the version that earlier days
    left, so a key with very many of them is spread over its days.
    """
    held = written(versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*versions.columns).alias("_version")), "versions")
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(held, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    # a version comes before the rows of its instant
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined_up = both.withColumn("_own", F.last("_version", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    days = asked.select("_key", F.to_date("_at").alias("_day")).distinct().unionByName(
        held.groupBy("_key", F.to_date("_at").alias("_day")).agg(F.max_by("_version", "_at").alias("_last")), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(F.any_value("_last", ignoreNulls=True).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = lined_up.join(carried, ["_key", "_day"], "left")
    return joined.select("_row.*", F.when(F.col("_at").isNotNull(), F.coalesce("_own", "_carried")).alias(out))
