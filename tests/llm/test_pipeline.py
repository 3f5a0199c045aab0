"""Stages keep the columns of documents, and every decision takes effect."""

import corpus_pipeline as pipeline


def test_stages_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    result = pipeline.run(spark, folder)
    assert {"shard", "slot"} <= set(result.columns) and result.where("shard NOT BETWEEN 0 AND 23").count() == 0


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_odd_documents_and_columns(spark, folder, documents, odd_texts):
    """Nulls in every column, ties, repeated and very long texts, and columns named like the stages' own."""
    rows = [(i, text, "en", source) for i, text in enumerate(odd_texts) for source in ("web", None)] + [(None, "no id here", None, None)] * 2
    names = ("_score", "_passages", "_copies", "_source", "_ends", "_hash", "_key", "_id", "_rows", "_slice", "_sum", "_start", "_0")
    odd = documents(rows)
    for name in names:
        odd = odd.withColumn(name, odd.n_chars)
    for name, stage in pipeline.STAGES:
        kept = stage(spark, odd, folder)
        taken = {(r.doc_id, r.text) for r in kept.collect()}
        assert taken <= {row[:2] for row in rows}, name
        assert set(odd.columns) <= set(kept.columns), name
        if name == "shards":
            assert kept.count() == len(rows) == kept.select("shard", "slot").distinct().count()
        if name == "near duplicates":
            assert len([t for _, t in taken if not (t or "").strip()]) == 1
        if name == "source mix":
            assert all(t and t.strip() for _, t in taken)
