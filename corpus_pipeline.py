"""From raw documents to training shards.

Each stage works on the whole table that the one before it kept: low-quality
documents go, one document of each group of near copies stays, documents with
benchmark passages go, the sources are mixed to their target weights, and the
result is dealt over shards.

Every stage takes null texts, sources and ids, repeated rows, an empty table
and further columns of any name, and keeps the columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, mixing, quality, samples, sharding, simhash
from tidewater.llm.text import fresh_name
from tidewater.sources.store import written

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from two thirds of the labels.

    Null and empty texts have a score like any other text; equal texts share one, so they stay or go together.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(samples.folds("doc_id", 3) != 1)
    score = fresh_name(docs, "_score")
    return quality.scored(docs, quality.fit(docs, labels), out=score).where(F.col(score) >= 0.5).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, and of repeated rows one.

    Texts without words are copies of each other. A document without an id stays only where its group has none with one.
    """
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages; null and empty texts have none. Repeated rows share their fate."""
    found = fresh_name(docs, "_passages")
    judged = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=13, out=found)
    return judged.where(~decontaminate.is_contaminated(F.col(found))).drop(found)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    A null source is a source of its own. Texts without words are left out; repeated rows are taken together.
    """
    return mixing.mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their position there. Repeated ids, and rows without one, share a shard but no position."""
    return sharding.with_slots(sharding.sharded(docs, sharding.layout(SHARDS)), "shard", ["doc_id"], rows=docs.count())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
