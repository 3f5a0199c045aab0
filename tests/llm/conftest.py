import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) rows; all texts here are made up for the tests."""
    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build


@pytest.fixture()
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def odd_texts():
    """Null, empty, blank, repeated, very long and non-ASCII texts."""
    return [None, "", " \n\t ", "one", "one", "a b", "Één ß word x", "same words here " * 3, "x" * 100_000, "lorem ipsum dolor " * 20_000, "!!! ### 123"]
