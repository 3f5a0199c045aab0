"""Parquet tables of the pipeline's layers, without a table format.

Plain Parquet has no MERGE and a table cannot be overwritten while it is
being read, so:

* append tables (reject table, Silver orders) add files under
  ``<table>/run=<label>/``; a retried write of the same label replaces
  only its own folder, so a retry never duplicates rows;
* replaced tables (Silver customers, dimension, fact) are written to a new
  ``<table>/v=<n>/`` folder and readers take the highest version.

Readers see only folders whose write has committed (Spark then leaves a
``_SUCCESS`` file), so a failed write changes nothing for them.

A table may start from a seed (an existing table from earlier runs), which
is read in place, or copied once by ``keep_seed`` for readers that know only
this folder. What is written has the table's column types, and a null in a
required column fails the write. Runs are numbered, and their numbers begin the labels of appended
files; ``commit`` notes that all of a run's tables are written. One writer per
table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import enforce_schema
from tidewater.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the cluster's shared folder.

    This cuts the lineage: a lost executor costs the work since this point
    only, and several readers share one computation. Joins with the table also
    start from a scan, whose hot keys adaptive execution can split; it can't
    where one side comes straight from an aggregate on the same key.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Table of finished runs: ``run`` and ``committed_at``.
COMMITS = "commits"
#: Label of a seed's rows once they are kept in the store.
SEED_RUN = "0000"


def run_label(n: int) -> str:
    return f"{n:04d}"


def run_number(label: str) -> int:
    return int(label.split("-")[0])


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None,
                 schemas: dict[str, T.StructType] | None = None, descriptions: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.schemas = dict(schemas or {})
        self.descriptions = dict(descriptions or {})

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _children(self, path: str, prefix: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        done = lambda folder: fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and done(s.getPath())]
        return [n[len(prefix):] for n in names if n.startswith(prefix)]

    def versions(self, name: str) -> list[int]:
        return sorted(int(v) for v in self._children(self.path(name), "v="))

    def runs(self, name: str) -> list[str]:
        return sorted(self._children(self.path(name), "run="))

    # -- reads -------------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        if name in self.schemas:
            return self.schemas[name]
        return self.seeds[name].schema

    def read(self, name: str, version: int | None = None, before: int | None = None) -> DataFrame:
        """Content of a replaced table: the latest version (below ``before``, if given), else its seed."""
        versions = [v for v in self.versions(name) if before is None or v < before]
        if version is not None or versions:
            v = version if version is not None else versions[-1]
            schema = self.schema(name)
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}/v={v}").select(*schema.fieldNames())
        if name in self.seeds:
            return self.seeds[name]
        return self.spark.createDataFrame([], self.schema(name))

    def read_appended(self, name: str, runs: list[str] | None = None, with_run: bool = False, before: int | None = None) -> DataFrame:
        """Seed rows plus rows appended by runs (all runs, those numbered below ``before``, or those listed)."""
        schema = self.schema(name)
        present = self.runs(name)
        seed = None if SEED_RUN in present else self.seeds.get(name)
        if before is not None:
            present = [r for r in present if run_number(r) < before]
        wanted = present if runs is None else [r for r in runs if r in present]
        out = None
        if wanted:
            full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
            out = self.spark.read.schema(full).parquet(self.path(name)).filter(F.col("run").isin(wanted))
            if not with_run:
                out = out.drop("run")
        if seed is not None and runs is None:
            seed = seed.select(*schema.fieldNames())
            if with_run:
                seed = seed.withColumn("run", F.lit(None).cast("string"))
            out = seed if out is None else seed.unionByName(out)
        if out is None:
            out = self.spark.createDataFrame([], schema)
            if with_run:
                out = out.withColumn("run", F.lit(None).cast("string"))
        return out

    # -- writes ------------------------------------------------------------
    def append(self, name: str, df: DataFrame, run: str) -> None:
        """Add rows as the files of run ``run`` (a retry replaces them)."""
        enforce_schema(df, self.schema(name)).write.mode("overwrite").parquet(f"{self.path(name)}/run={run}")

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, version: int | None = None,
                bloom_by: list[str] | None = None) -> int:
        """Write a new version of a table; returns its number."""
        from tidewater.sources.clustered import write_clustered

        versions = self.versions(name)
        v = version if version is not None else (versions[-1] + 1 if versions else 1)
        target = f"{self.path(name)}/v={v}"
        df = enforce_schema(df, self.schema(name))
        if partition_by or cluster_by:
            write_clustered(df, target, partition_by or [], cluster_by or [], bloom_by=bloom_by or ())
        else:
            df.write.mode("overwrite").parquet(target)
        if name in self.descriptions:
            self._describe(name)
        return v

    def keep_seed(self, name: str) -> None:
        """Copy the seed of an appended table into the store, unless it is there."""
        if name in self.seeds and SEED_RUN not in self.runs(name):
            self.append(name, self.seeds[name], run=SEED_RUN)

    def commit(self, run: int) -> None:
        """Note that every table of run ``run`` is written."""
        self.spark.range(1).select(F.current_timestamp().alias("committed_at")).write.mode("overwrite").parquet(f"{self.path(COMMITS)}/run={run}")

    # -- descriptions ------------------------------------------------------
    def _describe(self, name: str) -> None:
        """Keep the table's description beside its versions, in a file that table readers skip."""
        path, fs = self._fs(f"{self.path(name)}/_description")
        out = fs.create(path, True)
        out.write(bytearray(self.descriptions[name].encode()))
        out.close()

    def description(self, name: str) -> str | None:
        """What a stored table holds, as written with its latest version."""
        path = f"{self.path(name)}/_description"
        p, fs = self._fs(path)
        return self.spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(fs.open(p)).decode() if fs.exists(p) else None
