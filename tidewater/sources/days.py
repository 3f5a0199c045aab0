"""A table stored by day, of which a refresh rewrites only the days that changed.

Two tables of a store hold it. ``<name>_rows`` has a folder for each run, with
the whole content of the days which that run rewrote. ``<name>_days`` is a
versioned list of the days: the run whose folder holds the day, and the number
and digest of its rows, by which the next run knows whether the day changed.
The list is written last, so readers see all of a refresh or nothing of it.
Folders that no list names any more may be dropped once nobody reads an old
version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import as_of_literal
from tidewater.schemas import enforce_schema
from tidewater.sources.clustered import write_clustered
from tidewater.sources.store import TableStore, written


def day_list(day: str, stamp: str) -> T.StructType:
    """Columns of the list of days; ``stamp`` is when a refresh last found the day's rows right."""
    return (T.StructType().add(day, T.DateType()).add("kept_in", T.IntegerType()).add("n_rows", T.LongType())
            .add("digest", T.DecimalType(38, 0)).add(stamp, T.TimestampType()))


def replace_days(store: TableStore, name: str, rows: DataFrame, run: int, as_of, *, day: str, stamp: str,
                 cluster_by: Sequence[str] = (), bloom_by: Sequence[str] = ()) -> None:
    """Make ``rows`` the content of the table, writing only days that differ from what earlier runs left.

    The column ``stamp`` is not compared: it is ``as_of`` for every row, as after a
    full rebuild. Repeated rows count, and rows without a day are a day of their own.
    """
    schema = T.StructType([f for f in store.schema(name).fields if f.name != stamp])
    rows = enforce_schema(rows, schema)
    marks = rows.groupBy(day).agg(F.count("*").alias("n_rows"), F.sum(F.xxhash64(*schema.fieldNames()).cast("decimal(20, 0)")).cast("decimal(38, 0)").alias("digest"))
    held = store.read(f"{name}_days", before=run).select(*(F.col(c).alias(f"_{c}") for c in (day, "n_rows", "digest", "kept_in")))
    same = marks[day].eqNullSafe(held[f"_{day}"]) & (marks["n_rows"] == held["_n_rows"]) & (marks["digest"] == held["_digest"])
    days = marks.join(held, same, "left").select(
        day, F.coalesce("_kept_in", F.lit(run)).alias("kept_in"), "n_rows", "digest", as_of_literal(as_of).alias(stamp))
    days = written(days, f"{name}-days")
    changed = F.broadcast(days.where(F.col("kept_in") == run).select(F.col(day).alias("_day")))  # one short row a day
    write_clustered(rows.join(changed, rows[day].eqNullSafe(changed["_day"]), "left_semi"),
                    f"{store.path(name)}_rows/kept_in={run}", [day], list(cluster_by), bloom_by=bloom_by)
    store.replace(f"{name}_days", days, version=run)


def read_days(store: TableStore, name: str, *, day: str, version: int | None = None) -> DataFrame:
    """The table as the newest run, or run ``version``, left it; only folders that hold current days are opened."""
    schema = store.schema(name)
    days = store.read(f"{name}_days", version=version)
    stamp = next(f.name for f in days.schema.fields if f.name in schema.fieldNames() and f.name != day)
    runs = [r.kept_in for r in days.select("kept_in").distinct().collect()]  # at most one for each day
    if not runs:
        return store.spark.createDataFrame([], schema)
    root = f"{store.path(name)}_rows"
    stored = T.StructType([*(f for f in schema.fields if f.name != stamp), T.StructField("kept_in", T.IntegerType())])
    rows = store.spark.read.schema(stored).option("basePath", root).parquet(*(f"{root}/kept_in={r}" for r in runs))
    current = F.broadcast(days.select(F.col(day).alias("_day"), F.col("kept_in").alias("_kept_in"), stamp))
    return rows.join(current, rows[day].eqNullSafe(current["_day"]) & (rows["kept_in"] == current["_kept_in"])).select(*schema.fieldNames())
