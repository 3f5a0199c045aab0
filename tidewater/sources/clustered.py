"""Partitioned, clustered Parquet writes (day folders, sorted files)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str],
                    mode: str = "overwrite", bloom_by: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``partition_by`` and sorted by ``cluster_by``.

    Rows are range-partitioned over (partition, cluster) columns rather than
    hashed by day, so a busy day is split across several tasks instead of
    one; each task sorts its slice, so every file holds a contiguous,
    ordered run of the cluster columns and its Parquet min/max statistics
    let readers skip row groups. Columns in ``bloom_by`` also get Parquet
    bloom filters, for point lookups on a column that is not the leading
    sort key (its min/max ranges overlap).
    """
    keys = list(partition_by) + list(cluster_by)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = ordered.write.mode(mode)
    for col in bloom_by:
        # Sized from the distinct values each file actually holds, not the 1 MB default.
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        writer = writer.option("parquet.bloom.filter.candidates.number", "8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
