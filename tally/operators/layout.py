"""Output layouts and input unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def sort_by_key(df: DataFrame, key: str | Sequence[str], single_file: bool = False) -> DataFrame:
    """Order rows by key bytes: globally (range-partitioned sort) or, with
    ``single_file``, as one partition sorted in one task."""
    keys = [key] if isinstance(key, str) else list(key)
    if single_file:
        return df.repartition(1).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def cluster_sorted(
    df: DataFrame, partition_by: str | Sequence[str], order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Secondary-sort layout: all rows of one ``partition_by`` value in the same
    partition, ordered by ``partition_by`` and then ``order_by`` inside it."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    re = df.repartition(num_partitions, *parts) if num_partitions else df.repartition(*parts)
    return re.sortWithinPartitions(*parts, *order_by)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of inputs with the same columns; repeated inputs stay repeated."""
    return reduce(DataFrame.unionByName, dfs)
