"""The published text-corpus queries: one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontaminate, language, licenses, mixing, quality, repetition, samples, sharding, simhash, tokens, vectors, wrappers,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark passages of 13 words, and in which items'."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, folder, "benchmark"), window=13).withColumn(
        "contaminated", decontaminate.is_contaminated(F.col("passages")))
    items = F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    targets = mixing.source_targets(sizes)
    taken = mixing.copies_taken(sizes, mixing.fair_mix(sizes, targets), place=F.col("place"))
    of = targets.withColumnRenamed("source", "of")
    return taken.join(of, taken.source.eqNullSafe(of.of)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its position there, and its shard once there is one more."""
    docs = _table(spark, folder, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    rows = sharding.sharded(sharding.sharded(rows, sharding.layout(24)), sharding.layout(25), out="grown_shard")
    slots = sharding.with_slots(rows, "shard", ["doc_id", "text_crc32", "size"], rows=docs.count())
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by a model that never saw a fifth of them."""
    docs = _table(spark, folder, "documents")
    held_out = samples.folds("doc_id", 5) == 0
    model = language.fit(docs.where(~held_out))
    judged = language.identified(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.sure")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    count = tokens.token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counted = _table(spark, folder, "documents").select("doc_id", count("text").alias("counts"))
    return counted.select("doc_id", "counts.*", tokens.is_over(F.col("counts"), 2048).alias("over_limit"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or stated in each document."""
    scanned = _table(spark, folder, "documents").select("doc_id", licenses.license_scan(spark)("text").alias("found"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return scanned.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word", labels("found.base_labels").alias("base_labels"),
        labels("found.base_labels", "found.templates").alias("labels"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return wrappers.main_text(pages).select("page_id", "url", "main.text", "main.n_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document by a model that never saw a third of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = samples.folds("doc_id", 3) == 1
    model = quality.fit(docs, labels.where(~held_out))
    return quality.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document repeats itself, and whether it is kept."""
    return _table(spark, folder, "documents").select("doc_id", repetition.repetition_rules(spark)("text").alias("found")).select("doc_id", "found.*")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and the group it belongs to."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.95)
