"""Preparing text corpora for language-model training.

Ten operators over a table of documents (or web pages): benchmark
decontamination, source mixing, language identification, token counts,
licence scans, main-text extraction, quality ranking, near-duplicate
groups, sharding and repetition rules. ``queries`` holds one function
``(spark, folder) -> DataFrame`` for each.
"""
